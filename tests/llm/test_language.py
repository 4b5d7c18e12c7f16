import random

import numpy as np
from corpus_rows import documents
from pyspark.sql import functions as F
from tractscope.llm import language
from tractscope.llm.language import identify_languages, keep_languages, language_samples, phrase_counts, suffix_automaton

SYLLABLES = {"aa": "ka lo mi nu re sa".split(), "bb": "gro tsch pfe ung lich ei".split(), "cc": "ção nho lha ões ei ar".split()}


def speech(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_phrases_are_longest_matches_across_pieces(monkeypatch):
    rng = random.Random(1)
    sample = bytes(rng.randrange(3) for _ in range(200))
    table = suffix_automaton(sample, 4)
    texts = [bytes(rng.randrange(3 + (rng.random() < 0.1)) for _ in range(n)) for n in (1, 50, 300, 7, 5_000)] + [sample * 3]

    def brute(t):
        i, n = 0, 1
        while i < len(t):
            j = i
            while j < len(t) and t[i:j + 1] in sample:
                j += 1
            if j == len(t):
                break
            n, i = n + 1, j + (t[j:j + 1] not in sample)  # an unknown letter belongs to the phrase it ends
        return n

    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    for piece in (4, 64, 512):
        monkeypatch.setattr(language, "PIECE", piece)
        assert phrase_counts(data, np.cumsum([len(t) for t in texts]), table).tolist() == [brute(t) for t in texts]


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(240)]
    texts = [speech(rng, lang, rng.randint(5, 80)) for lang in langs]
    df = spark.createDataFrame([(i, t, lang, "clash") for i, (t, lang) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, lang_pred string")
    samples = language_samples(df.where("doc_id % 3 <> 1"))
    assert set(samples) == set(SYLLABLES)
    got = {r["doc_id"]: r for r in identify_languages(df, samples).collect()}
    held = [i for i in range(240) if i % 3 == 1]
    assert sum(got[i]["lang_pred"] == langs[i] for i in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    odd = documents(spark, [None, "", "123 !?", "—…", "lo", speech(rng, "bb", 30_000), "\u4e16\u754c"], ids=[None, 1, 1, 2, 3, 4, 5])
    found = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(odd, samples).collect()]
    assert found[:4] == [(None, "und"), (1, "und"), (1, "und"), (2, "und")] and found[5] == (4, "bb") and found[6][1] != "und"
    kept = keep_languages(odd, samples)
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]


def test_languages_with_hardly_any_sample_take_no_other_texts(spark):
    rng = random.Random(4)
    texts = [speech(rng, lang, 40) for lang in ("aa", "bb", "cc") for _ in range(20)]
    langs = [lang for lang in ("aa", "bb", "cc") for _ in range(20)]
    rows = list(zip(range(62), ["", "qx", *texts], ["a0", "zz", *langs]))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_samples(df.where("doc_id % 2 = 0 or doc_id < 2"))
    assert set(samples) == {"a0", "zz", "aa", "bb", "cc"}
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(df, samples).collect()}
    assert [got[i + 2] for i in range(60)] == langs and got[1] == "zz"


def test_nothing_to_learn_from(spark):
    df = documents(spark, ["some text"]).withColumn("lang", F.lit(None).cast("string"))
    assert language_samples(df) == {}
    assert [tuple(r) for r in identify_languages(df, {}).collect()] == [(0, "und", 0.0)]
    assert keep_languages(df, {}).collect() == df.collect()
    assert keep_languages(df, {}, {"en"}).count() == 0


def test_texts_in_no_learned_language_go(spark):
    rng = random.Random(6)
    for learned in (["aa", "bb"], ["cc"]):
        rows = [(speech(rng, lang, n), lang if k % 2 else None) for lang in SYLLABLES for k, n in enumerate([60, 90, 3000] * 8)]
        df = spark.createDataFrame([(i, t, lang if lang in learned else None) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
        kept = {r["doc_id"] for r in keep_languages(df, language_samples(df)).collect()}
        assert kept == {i for i in range(len(rows)) if list(SYLLABLES)[i // 24] in learned}
