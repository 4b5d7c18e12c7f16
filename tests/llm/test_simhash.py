import random

import numpy as np
import pyarrow as pa
import xxhash
from corpus_rows import documents, sentence
from tractscope.llm import simhash
from tractscope.llm.simhash import drop_near_duplicates, fingerprint_links, fingerprints, near_duplicates


def slow_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").encode().split()
    grams = [b" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def slow_components(ids, fps):
    parent = {i: i for i in range(len(fps))}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 3:
                parent[root(i)] = root(j)
    groups = {}
    for i in range(len(fps)):
        groups.setdefault(root(i), []).append(ids[i])
    return [min((x for x in groups[root(i)] if x is not None), default=None) for i in range(len(fps))]


def test_fingerprints_match_definition():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one  TWO", "É é three", sentence(rng, 200), "a\x00b c d", sentence(rng, 90_000), "x y z x y z x y z"]
    assert [int(x) for x in fingerprints(pa.array(texts))] == [slow_fingerprint(t) for t in texts]


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    long = sentence(rng, 400).split()
    texts = [None, "", sentence(rng, 50), sentence(rng, 50)]
    for _ in range(60):
        copy = list(long)
        copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
        long = copy if rng.random() < 0.5 else long
    texts += [texts[2], texts[2].upper()]
    ids = [*range(10, 9 + len(texts)), None]
    got = near_duplicates(documents(spark, texts, ids)).collect()
    fps = [slow_fingerprint(t) for t in texts]
    want = dict(zip(ids, zip((f"{f:016x}" for f in fps), slow_components(ids, fps))))
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == want
    kept = drop_near_duplicates(documents(spark, texts, ids))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_crowded_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 5)
    rng = random.Random(3)
    fps = {0, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(12):
            fps.add(x)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
    fps = sorted(fps)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long"))
    found = simhash.connected_components(links)
    roots = {s: s for s in signed} | {r["node"]: r["root"] for r in found.collect()}
    want = slow_components(signed, fps)
    assert [roots[s] for s in signed] == want


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b c", "a b c", "a b c", None, None], ids=[1, 1, 2, None, None])
    assert sorted((str(r["doc_id"]), r["text"]) for r in drop_near_duplicates(docs).collect()) == [("1", "a b c"), ("None", None)]
    assert near_duplicates(docs.limit(0)).count() == 0 and drop_near_duplicates(docs.limit(0)).count() == 0
