import math
import random
from collections import Counter

import pytest
from corpus_rows import documents, sentence
from pyspark.sql import functions as F
from tractscope.llm import language_model
from tractscope.llm.language_model import DEPTH, score_texts


def normal(text):
    return " ".join("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()).encode() + b"\n"


def slow_score(text, training):
    """Partial matching with escapes and exclusion, byte by byte from plain counts."""
    counts = Counter()
    for t in training:
        padded = b"\n" * DEPTH + normal(t)
        for i in range(DEPTH, len(padded)):
            for d in range(DEPTH + 1):
                counts[padded[i - d:i], padded[i]] += 1
    follow = {}
    for (context, byte), n in counts.items():
        follow.setdefault(context, {})[byte] = n
    padded, total = b"\n" * DEPTH + normal(text), 0.0
    for i in range(DEPTH, len(padded)):
        left, out = 1.0, set()
        for d in range(DEPTH, -1, -1):
            seen = {b: n for b, n in follow.get(padded[i - d:i], {}).items() if b not in out}
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if padded[i] in seen:
                left *= seen[padded[i]] / whole
                break
            left *= len(seen) / whole
            out |= set(seen)
        else:
            left /= 256 - len(out)
        total += math.log10(left)
    return total


@pytest.mark.parametrize("share", [1 << 22, 20])
def test_scores_match_plain_counts(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "WORD_SHARE", share)
    rng = random.Random(6)
    texts = [sentence(rng, rng.randint(1, 30)) for _ in range(40)] + [None, " ", "Amber ÉTÉ été", "qqq zzz", sentence(rng, 5)]
    training = [t for i, t in enumerate(texts) if i % 7 != 2]
    words = Counter(w for t in training for w in [*normal(t).split(), None])
    n, v = sum(words.values()), len(words)
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 7 != 2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*normal(texts[r["doc_id"]]).split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in words for t in tokens), n)
        assert math.isclose(r["base_score"], sum(math.log10((words[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
        assert math.isclose(r["score"], slow_score(texts[r["doc_id"]], training), rel_tol=1e-4)


def test_contexts_seen_once_count_in_a_large_corpus(spark, monkeypatch):
    rng = random.Random(9)
    texts = [sentence(rng, 700) for _ in range(60)] + ["a quick brown fox jumps", "the quick brown fox hums", "quick brown qualms"]
    want = [slow_score(t, texts[:-2]) for t in texts[-3:]]
    assert sum(map(len, texts)) > 200_000
    for share in (None, 2_000):
        if share:  # most runs are looked up by the join then
            monkeypatch.setattr(language_model, "RUN_SHARE", share)
            monkeypatch.setattr(language_model, "STEP_RUNS", 50)
        got = {r["doc_id"]: r["score"] for r in score_texts(documents(spark, texts), F.col("doc_id") < len(texts) - 2).collect()}
        assert all(math.isclose(got[len(texts) - 3 + i], w, rel_tol=1e-6) for i, w in enumerate(want))


def test_no_training_rows_and_empty_tables(spark):
    docs = documents(spark, ["ab"])
    row = score_texts(docs, F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (2, 0, 0, 0) and math.isclose(row["score"], -3 * math.log10(256), rel_tol=1e-5)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
