"""Language identification by cross-parsing entropy.

A suffix automaton per language accepts every substring of that language's
sample.  A text is parsed into the longest phrases that the automaton
accepts, one after another; the more alike text and sample are, the fewer
phrases it takes.  Phrases times the bits that point into the sample, per
letter, estimate the cross entropy; the lowest wins.  A letter that a sample lacks costs
the same in every language, so a language with hardly any sample does not get cheap.

The samples are bounded (``SAMPLE_ROWS`` excerpts of ``EXCERPT`` characters per
language), so tasks get the text and build the automata themselves, once per Python worker.
Texts are parsed whole; pieces of ``PIECE`` bytes run side by side and are then joined to one parse.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractscope.llm.text import word_blocks

SAMPLE_ROWS = 64
EXCERPT = 512
PIECE = 512
#: A phrase costs no less than a letter written out.
LETTER_BITS = 8
#: Bits that a text may take beyond its language's limit; a few words prove no foreign language.
SHORT_TEXT_BITS = 96
UNKNOWN = "und"

#: Lower-cases A-Z and blanks every other ASCII byte that is no letter.
LETTER_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def language_samples(labelled: DataFrame, rows: int = SAMPLE_ROWS, excerpt: int = EXCERPT, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Sample text per language: ``rows`` labelled rows at most, in hash order, with an excerpt of each.

    Rows without a language or text are left out.
    """
    h = F.xxhash64(id_col)
    start = F.pmod(h, F.greatest(F.length(text_col) - excerpt, F.lit(1))).cast("int") + 1
    ranked = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), h.alias("h"), F.substring(text_col, start, F.lit(excerpt)).alias("part"))
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "part"))).where(F.col("n") <= rows))
    samples: dict[str, list[str]] = {}
    for r in ranked.orderBy("lang", "n").collect():
        samples.setdefault(r["lang"], []).append(r["part"])
    return {lang: "\n".join(parts) for lang, parts in samples.items()}


def suffix_automaton(text: bytes, letters: int) -> np.ndarray:
    """Transition table (state x letter) of the automaton of all substrings of ``text``; 0 means none, state 0 is the start."""
    table = np.zeros((2 * len(text) + 2, letters), dtype=np.int32)
    link, length, size, last = [-1] * len(table), [0] * len(table), 1, 0
    for c in text:
        new, size = size, size + 1
        length[new] = length[last] + 1
        p = last
        while p != -1 and not table[p, c]:
            table[p, c] = new
            p = link[p]
        if p == -1:
            link[new] = 0
        else:
            q = int(table[p, c])
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                twin, size = size, size + 1
                length[twin], link[twin] = length[p] + 1, link[q]
                table[twin] = table[q]
                while p != -1 and table[p, c] == q:
                    table[p, c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return table[:size]


@lru_cache(maxsize=2)
def _automata(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes, all languages' tables one after another, each one's first state, and bits per phrase."""
    texts = [b" ".join(s.encode().translate(LETTER_TABLE).split()) for _, s in samples]
    used = sorted(set(b"".join(texts)) | {32})
    codes = np.full(256, len(used), dtype=np.uint8)  # bytes of no sample share a letter without transitions
    codes[used] = np.arange(len(used))
    tables = [suffix_automaton(codes[np.frombuffer(t, dtype=np.uint8)].tobytes(), len(used) + 1) for t in texts]
    return codes, tables, np.log2([max(len(t), 1 << LETTER_BITS) for t in texts])


def phrase_counts(data: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How many longest-match phrases each text of a block takes; ``data`` holds letter codes.

    Pieces of a text are first parsed side by side, each as if a phrase began there.  Then each goes on
    from the state in which the piece before it ends, until both parses are in the same state;
    what follows is the same for both.
    """
    begins = np.concatenate(([0], ends[:-1]))
    pieces = -(-(ends - begins) // PIECE)
    text = np.repeat(np.arange(len(ends)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = begins[text] + number * PIECE
    left = np.minimum(ends[text] - start, PIECE)
    order = np.argsort(-left, kind="stable")  # long pieces first, so that those still running are a prefix
    place = np.argsort(order)
    before = np.where(number > 0, np.roll(place, 1), -1)[order]
    after = np.where(np.roll(number, -1) > 0, np.roll(place, -1), -1)[order]
    start, left, text = start[order], left[order], text[order]
    running = np.searchsorted(-left, -np.arange(PIECE), side="left")
    letters, flat = table.shape[1], table.ravel()
    state, count = np.zeros(len(start), dtype=np.int64), np.zeros(len(start), dtype=np.int64)
    trail = np.empty((int(left[0]) if len(left) else 0, len(start)), dtype=np.int32)  # state, and whether a phrase ended

    def step(state: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        to = flat[state * letters + c]
        ended = to == 0
        return np.where(ended, table[0][c], to).astype(np.int64), ended

    for i in range(len(trail)):
        n = running[i]
        state[:n], ended = step(state[:n], data[start[:n] + i])
        count[:n] += ended
        trail[i, :n] = state[:n] * 2 + ended
    redo = np.flatnonzero(before >= 0)
    while len(redo):
        live, now, i, changed = redo, state[before[redo]], 0, []
        while len(live):
            now, ended = step(now, data[start[live] + i])
            old = trail[i, live]
            count[live] += ended.astype(np.int64) - (old & 1)
            trail[i, live] = now * 2 + ended
            differs, i = now != old >> 1, i + 1
            over = differs & (left[live] == i)
            state[live[over]] = now[over]
            changed.append(after[live[over]])
            live, now = live[differs & ~over], now[differs & ~over]
        redo = np.concatenate(changed)
        redo = redo[redo >= 0]
    return 1 + np.bincount(text, weights=count, minlength=len(ends))


def phrase_costs(letters: np.ndarray, ends: np.ndarray, tables: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Bits that each text of a block takes in each language."""
    begins, cost = np.concatenate(([0], ends[:-1])), []
    for table, b in zip(tables, bits):
        # the phrase that a text opens with and those that end in a letter without match cost the same everywhere
        fixed = 1 + np.add.reduceat((table[0] == 0)[letters].astype(np.int64), begins)
        cost.append(fixed * bits.max() + (phrase_counts(letters, ends, table) - fixed) * b)
    return np.array(cost)


def language_limits(samples: dict[str, str]) -> np.ndarray:
    """Bits per letter above which a text isn't in the language, for each language of ``samples``.

    Half of a sample is learned, and the excerpts of the other half are parsed forwards and backwards.  Read backwards
    they are text of no language, with the same letters; the limit lies halfway between that and what
    nine in ten excerpts take at most.
    """
    automata = _automata(tuple((lang, s[:len(s) // 2]) for lang, s in samples.items()))
    limits = []
    for i, s in enumerate(samples.values()):
        rest = s[len(s) // 2:]
        parts = [rest[at:at + EXCERPT] for at in range(0, max(len(rest), 1), EXCERPT)]
        forwards, backwards = (np.concatenate([cost[i] / size for _, _, cost, size in _block_costs(pa.array(texts), automata)])
                               for texts in (parts, [t[::-1] for t in parts]))
        limits.append((np.quantile(forwards, 0.9) + np.median(backwards)) / 2)
    return np.array(limits)


def _block_costs(texts: pa.Array, automata: tuple) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row (excluded) of each block of texts, their bits in each language and their letters."""
    codes, tables, bits = automata
    for first, last, data, ends in word_blocks(texts, LETTER_TABLE):
        yield first, last, phrase_costs(codes[np.frombuffer(data, dtype=np.uint8)], ends, tables, bits), np.diff(ends, prepend=0)


def predict(texts: pa.Array, samples: dict[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each text's language in ``samples``, a score (how far the second language is behind, 0 to 1), and
    the bits per letter that it takes beyond the first ``SHORT_TEXT_BITS``."""
    best, score, rate = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts)), np.zeros(len(texts))
    for first, last, cost, size in _block_costs(texts, _automata(tuple(samples.items()))):
        ranked = np.sort(cost, axis=0)
        best[first:last] = cost.argmin(axis=0)
        score[first:last] = 1 - ranked[0] / ranked[1] if len(cost) > 1 else 1.0
        rate[first:last] = (ranked[0] - SHORT_TEXT_BITS) / size
    return best, score, rate


def _letters(text_col: str):
    """Whether a text has a letter of any alphabet."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``lang_pred`` and ``score``.

    Texts that are null or have no letter, and all texts if there are no samples, get ``und`` and 0.
    Other input columns play no part.
    """
    names = list(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            best, score, _ = predict(b.column(1), samples)
            known = b.column(2).to_numpy(zero_copy_only=False)
            langs = [names[i] if k else UNKNOWN for i, k in zip(best.tolist(), known)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(langs, pa.string()), pa.array(np.where(known, score, 0.0))],
                                             names=[id_col, "lang_pred", "score"])

    rows = docs.select(id_col, F.col(text_col).alias("_text"), _letters(text_col).alias("_letters"))
    if not names:
        return rows.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")


def keep_languages(docs: DataFrame, samples: dict[str, str], wanted: set[str] | None = None, text_col: str = "text") -> DataFrame:
    """The input rows, unchanged, whose text is in a ``wanted`` language (any learned one by default); the rest is rejected.

    A text that takes more bits per letter than :func:`language_limits` allows is in no learned language.  Short texts
    get the benefit of the doubt.  Null texts and texts without letters go.  If no language is learned, all
    other texts stay, unless some are ``wanted``.  Repeated rows are judged each on its own.
    """
    lettered = docs.where(_letters(text_col))
    if not samples:
        return lettered if wanted is None else docs.limit(0)
    at = docs.columns.index(text_col)
    limits = language_limits(samples)
    accepted = np.array([wanted is None or lang in wanted for lang in samples])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            best, _, rate = predict(b.column(at), samples)
            yield b.filter(pa.array(accepted[best] & (rate <= limits[best])))

    return lettered.mapInArrow(run, docs.schema)
