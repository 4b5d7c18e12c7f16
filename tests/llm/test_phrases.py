import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from tractscope.llm import phrases
from tractscope.llm.phrases import Summary, collocations


def brute(rows, threshold, top):
    f, n = {}, {}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        c = f.setdefault(lang, Counter())
        lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] = n.get(lang, 0) + len(w)
            c.update(tuple(w[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(w) - k + 1))
    out = []
    for lang, c in f.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= threshold}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            s, k = min((2000000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-s, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def corpus(seed=1):
    rng = random.Random(seed)
    words = "Alpha beta  gamma delta\té straße \x1f\x00 zeta x' eta- 12 Q".split(" ")
    texts = []
    for i in range(300):
        parts = [rng.choice(words) for _ in range(rng.randrange(40))]
        parts += rng.choice([["new", "york", "city", "hall"], ["new", "york"], ["b.c", "new", "york,", "city"], []]) * rng.randrange(4)
        texts.append((rng.choice([" ", "  ", "\t "]).join(parts) + rng.choice(["", ".", "!\r\n"]), rng.choice(["en", "en", "de", None, ""])))
    return texts + [(None, "en"), ("", "fr"), ("...", "fr"), ("word " * 5000, "long")] + texts[:40]


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 200)
    rows = corpus()
    batch = pa.RecordBatch.from_arrays([pa.array([t for t, _ in rows]), pa.array([x for _, x in rows])], names=["t", "l"])
    got = {}
    for data, ends, langs in phrases.piece_blocks(iter([batch])):
        for i, j, lang in zip([0, *ends], ends, langs):
            assert data[j - 1] == 10 and (j - i <= 200 or b"\n" not in data[i + 199:j - 1])
            got.setdefault(lang, []).extend(p.split(b" ") for p in data[i:j].split(b"\n"))
    want = {}
    for text, lang in rows:
        want.setdefault("und" if lang is None else lang, []).extend(
            p.split(b" ") for p in (text or "").encode().translate(phrases.PIECE_TABLE).split(b"\n"))
    words = lambda pieces: [[w for w in p if w] for p in pieces if any(p)]
    assert {k: words(v) for k, v in got.items()} == {k: words(v) for k, v in want.items()}


def test_equals_counting_everything(spark):
    rows = corpus()
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, words int").repartition(5)
    got = sorted(tuple(r) for r in collocations(df, threshold=12, top=25).collect())
    assert got == brute(rows, 12, 25) and len(got) > 60


def test_nothing_to_find(spark):
    df = spark.createDataFrame([("a b", "en"), (None, None)], "text string, lang string")
    assert collocations(df).collect() == [] and collocations(df.limit(0)).collect() == []


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    stream = np.concatenate([rng.integers(0, 50_000, 200_000), np.repeat(np.arange(50), 40)]).astype(np.uint64)
    rng.shuffle(stream)
    summary = Summary(30, room=500)
    for part in np.array_split(stream, 37):
        summary.add(*np.unique(part, return_counts=True))
    keys, counts = np.unique(stream, return_counts=True)
    assert set(keys[counts >= 30]) <= set(summary.survivors()) and summary.taken > 0
    assert len(summary.keys) <= 0.7 * len(keys) and summary.mass == len(stream)
