import random

from corpus_rows import documents, sentence
from test_license_scan import words
from tractscope.llm import decontaminate
from tractscope.llm.decontaminate import contaminated_words, drop_contaminated


def brute(text, items, size=13):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        b = words(t)
        for i in range(max(len(b) - size, 0) + 1 if b else 0):
            part = b[i:i + size]
            for j in range(len(w) - len(part) + 1):
                if w[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(item))
    return len(w), len(hit), len(found), sorted(found)


def cases():
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate([40, 13, 14, 5, 2, 1, 25])]
    items += [(20, items[0][1]), (21, items[0][1][30:]), (22, None), (23, "..."), (24, "the the the the the the the the the the the the the the")]
    words_of = items[0][1].split()
    texts = [None, "", items[0][1], sentence(rng, 100) + " " + items[0][1].upper() + "! " + sentence(rng, 50), " ".join(words_of[3:15]),
             " ".join(words_of[3:16]), items[1][1], items[2][1] + " " + items[2][1], items[3][1], sentence(rng, 3000), "the " * 40,
             sentence(rng, 400) + " " + " ".join(words_of[:13]), items[0][1], items[0][1][:60] + " x " + items[0][1][60:]]
    return items, texts


def test_matches_window_by_window_search(spark):
    items, texts = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated_words(documents(spark, texts, ids=[*range(len(texts) - 1), None]), bench).collect()
    want = {i if i < len(texts) - 1 else None: brute(t, items) for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items"]) for r in got} == want


def test_crowded_shingle_table_loses_nothing(spark, monkeypatch):
    items, texts = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert decontaminate.table_cells(10) == decontaminate.MIN_CELLS < decontaminate.table_cells(1_000_000)
    monkeypatch.setattr(decontaminate, "MIN_CELLS", 16)
    monkeypatch.setattr(decontaminate, "MAX_CELLS", 16)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items"]) for r in contaminated_words(documents(spark, texts), bench).collect()}
    assert got == {i: brute(t, items) for i, t in enumerate(texts)}


def test_filter_keeps_clean_rows_whole(spark):
    items, texts = cases()
    docs = documents(spark, texts)
    kept = drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    clean = [i for i, t in enumerate(texts) for n, hit, *_ in [brute(t, items)] if not (hit and 20 * hit >= n)]
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == clean


def test_empty_tables(spark):
    docs = documents(spark, ["amber basin"])
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in contaminated_words(docs, none).collect()] == [(2, 0, 0, [])]
    assert contaminated_words(docs.limit(0), none).count() == 0
