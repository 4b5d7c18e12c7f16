"""The corpus pipeline from end to end, on made-up documents with planted copies, benchmark passages and odd rows."""

import random

import corpus_pipeline as pipeline
from corpus_rows import WORDS, sentence
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, text string, shard string, target double"


def landed(spark, folder, rows, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def run_stages(spark, base):
    """Each stage's input and output ids, and the last result."""
    docs, seen = spark.read.parquet(f"{base}/documents.parquet"), []
    for name, stage in pipeline.STAGES:
        out = stage(spark, docs, base).cache()
        seen.append((name, [r[0] for r in docs.select("doc_id").collect()], [r[0] for r in out.select("doc_id").collect()]))
        assert name == "sharding" or out.columns == docs.columns
        docs = out
    return seen, docs


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(5)
    question = " ".join(f"item{k}" for k in range(20))
    texts = {i: sentence(rng, rng.randint(60, 200)) for i in range(60)}
    texts |= {100: texts[7], 101: texts[7], 102: sentence(rng, 40) + " " + question, 103: None, 104: "", 105: "123 !!",
              106: sentence(rng, 30_000), 107: " ".join(w[::-1].replace("e", "ж").replace("a", "щ") for w in sentence(rng, 200).split())}
    rows = [(i, None if i % 9 == 0 else f"src{i % 3}", None if i == 107 else "en", t, "clash", 1.0) for i, t in texts.items()]
    base = landed(spark, tmp_path, [*rows, rows[3]], [("q1", question), ("q2", None)])
    seen, result = run_stages(spark, base)
    gone = {name: set(before) - set(after) for name, before, after in seen}
    assert gone["language"] == {103, 104, 105, 107}
    assert len(gone["near_duplicates"] & {7, 100, 101}) == 2 and gone["near_duplicates"] <= {7, 100, 101}
    assert sorted(seen[1][2]).count(3) == 1
    assert gone["decontamination"] == {102}
    assert max(seen[3][2].count(i) for i in set(seen[3][2])) <= 3
    assert sorted(seen[4][1]) == sorted(seen[4][2])
    assert result.where(F.col("shard").isNull()).count() == 0


def test_unlabelled_documents_all_stay(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, "src", None, sentence(rng, 50), None, None) for i in range(len(WORDS))]
    base = landed(spark, tmp_path, rows, [("q1", "none of these words")])
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert pipeline.known_language(spark, docs, base).count() == len(rows)


def test_empty_tables(spark, tmp_path):
    assert pipeline.run(spark, landed(spark, tmp_path, [], [])).count() == 0
