import random

from corpus_rows import documents, sentence
from tractscope.llm.mixing import fair_queue, mix_documents


def water_fill(sizes, weights=(5, 2, 1), limit=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        share = {s: left * w[s] / sum(w[t] for t in free) for s in free}
        over = [s for s in free if share[s] > limit * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = limit * sizes[s]
            left -= fixed[s]


def table(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, rng.randint(1, 40)), rng.choice(["a", "b", "b", "b", "c", "d", None])) for i in range(2000)]
    rows += [(2000, None, "e"), (None, "x y", "e"), (5, "x y", "e"), (5, "x y", "e")]
    return rows, spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, target string")


def test_targets_are_met(spark):
    rows, df = table(spark)
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    got = fair_queue(df).collect()
    assert len(got) == len(rows)
    want, taken = water_fill(sizes), {}
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6 and 0 <= r["repeats"] <= 3
        taken[r["source"]] = taken.get(r["source"], 0) + r["repeats"] * r["size"]
    assert all(abs(taken[s] - want[s]) <= 20 for s in want)
    assert sorted(map(str, got)) == sorted(map(str, fair_queue(df.repartition(7)).collect()))


def test_mixed_rows_follow_the_queue(spark):
    _, df = table(spark)
    times = {}
    for r in fair_queue(df).collect():
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + r["repeats"]
    mixed, seen = mix_documents(df), {}
    for r in mixed.collect():
        seen[r["doc_id"]] = seen.get(r["doc_id"], 0) + 1
    assert mixed.columns == df.columns and seen == {k: v for k, v in times.items() if v}


def test_empty_and_blank_tables(spark):
    df = documents(spark, [None, " "])
    assert [r["repeats"] for r in fair_queue(df).collect()] == [1, 1] and mix_documents(df).count() == 2
    assert fair_queue(df.limit(0)).count() == 0 and mix_documents(df.limit(0)).count() == 0
