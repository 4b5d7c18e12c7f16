import hashlib
import os
import random
from collections import Counter

import numpy as np
from corpus_rows import documents, sentence
from tractscope.llm import token_alignment
from tractscope.llm.token_alignment import align_tokenizers, common_ends, token_groups

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(text):
    """Groups of a text from both tokenizers' whole encodings, byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    if not text:
        return []
    table = token_alignment.byte_level_table()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    said_a = [bytes(table[c] for c in a.id_to_token(i)) for i in ids_a]
    said_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(said_a) == b"".join(said_b) == (" " + text).encode():
        return []
    groups, left, size = [], [[], []], [0, 0]
    ids_a, ids_b = list(zip(ids_a, said_a)), list(zip(ids_b, said_b))
    while ids_a or ids_b:
        side = 0 if size[0] <= size[1] else 1
        i, said = (ids_a, ids_b)[side].pop(0)
        left[side].append(i)
        size[side] += len(said)
        if size[0] == size[1]:
            groups.append(left)
            left = [[], []]
    return groups


def test_equals_plain_groups(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "a", "two  spaces", " leading", "trailing ", "tab\tand\nline \n breaks", "<|endoftext|> </s> <unk> <0x41>", "it's 12,345.67 o'clock",
             "naïve éèê straße 日本語 \U0001F600\U0001F680 x", "ﬁne \xa0nbsp", "▁ mark", "same words", "same words", "x\u0085y \x1c z"]
    texts += [sentence(rng, 12).replace("a", rng.choice("aA.,'1ü")) for _ in range(40)] + [sentence(rng, 20_000)]
    want = [plain(t) for t in texts]
    df = documents(spark, texts).repartition(3)
    got = {r.doc_id: r for r in token_groups(df, *PATHS).collect()}
    for i, groups in enumerate(want):
        cut = lambda ids, ends: [ids[x:y + 1] for x, y in zip([0, *(e + 1 for e in ends)], ends)]
        assert list(zip(cut(got[i].a, got[i].ends_a), cut(got[i].b, got[i].ends_b))) == [tuple(g) for g in groups], texts[i]
    counts = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    most = {b: max(f for (_, y), f in counts.items() if y == b) for _, b in counts}
    for r in align_tokenizers(df, *PATHS).collect():
        groups = want[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        said = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert tuple(r)[1:] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                                sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                                hashlib.sha256(said.encode()).hexdigest() if groups else "")


def test_counts_in_parts_give_the_same(spark, monkeypatch):
    rng = random.Random(7)
    df = documents(spark, [sentence(rng, 9) for _ in range(20)])
    whole = sorted(align_tokenizers(df, *PATHS).collect())
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 10)
    assert sorted(align_tokenizers(df, *PATHS).collect()) == whole and align_tokenizers(df.limit(0), *PATHS).collect() == []


def test_galloping_search_equals_a_plain_intersection():
    rng = np.random.default_rng(1)
    for sizes in [(0, 5), (1, 1), (3, 2000), (700, 900), (2000, 2000), (65, 64)]:
        a, b = (np.unique(rng.integers(0, 3000, n)) for n in sizes)
        want = np.intersect1d(a, b, return_indices=True)[1:]
        assert all(np.array_equal(x, y) for x, y in zip(common_ends(a, b), want))
        assert all(np.array_equal(x, y) for x, y in zip(common_ends(b, a), want[::-1]))
