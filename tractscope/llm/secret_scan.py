"""Secret scan with a random forest that removes false positives.

Candidates are long unbroken runs of token characters, keys with a known prefix, and
whatever is assigned to a word such as password or token.  Most are no secrets but
digests or identifiers, so a random forest, trained on labelled findings, judges
each by its length, how often its characters change kind, how much of it is made of
dictionary words, the path it was found under and the words beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.llm.text import stored

#: 16 or more token characters, a digit among them.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/\-]{16,}")
DIGIT = re.compile(r"[0-9]")
#: Keys that their issuers mark by a prefix; they need no digit.
PREFIXED = re.compile(r"(?<![A-Za-z0-9])(?:A[KS]IA|AIza|gh[oprsu]_|github_pat_|glpat-|[prs]k[-_]|xox[a-z]-|hf_|npm_|pypi-|SG\.|ya29\.|eyJ)[\w+/.\-]{7,}[\w+/\-]", re.ASCII)
SIGN = re.compile(r"[:=]")
#: A sign that assigns, and the value: quoted, or up to the next space, without closing punctuation.
ASSIGNED = re.compile(r"""[:=][=>]?[ \t]*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|([^\s"'`]*[^\s"'`;,.)\]}>]))""")
#: What stands before that sign if the value may be a secret, looked for in so many characters.
NAMED = re.compile(r"""(?:pass|pwd|secret|token|key|credential|auth)[\w.\-]*["'`\])]*[ \t]*$""", re.IGNORECASE)
NAME = 60
WORD = re.compile(r"\w+")
#: Words on either side that the forest sees, looked for in so many characters.
BESIDE, AROUND = 3, 80
#: Numbers that describe a candidate's shape.
NUMBERS = 5
#: Labelled findings that the forest is fitted on, about, if there are more; picked by hash.
TRAINING_ROWS = 50_000
#: A dictionary word holds at least this share of all word places, so there are 20,000 at most.
WORD_SHARE = 1 / 20_000
HASHED_WORDS = 64
TREES, TREE_DEPTH = 40, 8


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order; one may lie in another."""
    found = {m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])}
    found.update(m.span() for m in PREFIXED.finditer(text))
    for sign in SIGN.finditer(text):
        if NAMED.search(text[max(0, sign.start() - NAME):sign.start()]) and (m := ASSIGNED.match(text, sign.start())):
            found.add(m.span(m.lastindex))
    return sorted(found)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: ``id_col``, ``path``, ``start`` (in characters), ``candidate``, ``before`` and ``after`` (words).

    Null texts have no candidates; repeated rows repeat theirs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, start, found, before, after = [], [], [], [], []
            for i, text in enumerate(b.column(2).to_pylist()):
                for begin, end in candidate_spans(text or ""):
                    row.append(i)
                    start.append(begin)
                    found.append(text[begin:end])
                    before.append(WORD.findall(text[max(0, begin - AROUND):begin].lower())[-BESIDE:])
                    after.append(WORD.findall(text[end:end + AROUND].lower())[:BESIDE])
            at, words = pa.array(row, pa.int64()), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0).take(at), b.column(1).take(at), pa.array(start, pa.int64()), pa.array(found, pa.string()),
                                              pa.array(before, words), pa.array(after, words)], names=["_id", "path", "start", "candidate", "before", "after"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(path_col).cast("string").alias("_path"), F.col(text_col).alias("_text"))
            .mapInArrow(run, f"_id {kind}, path string, start long, candidate string, before array<string>, after array<string>")
            .withColumnRenamed("_id", id_col))


def dictionary(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Common words of the corpus with four letters or more, lower-cased."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where((F.length("word") >= 4) & (F.col("n") >= total * WORD_SHARE))
    return sorted(r["word"] for r in common.collect())


def coverage(text: str, words: set[str], longest: int) -> int:
    """Characters that the longest dictionary words cover, read from the left."""
    at = covered = 0
    while at < len(text):
        size = next((n for n in range(min(longest, len(text) - at), 3, -1) if text[at:at + n] in words), 0)
        covered, at = covered + size, at + max(size, 1)
    return covered


def shape(candidate: str, words: set[str], longest: int) -> list[float]:
    """Length, changes of character kind, shares of digits and of distinct characters, and dictionary coverage."""
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "_" for c in candidate]
    n = len(candidate)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return [float(n), changes / n, kinds.count("0") / n, len(set(candidate)) / n, coverage(candidate.lower(), words, longest) / n]


def _described(findings: DataFrame, words: list[str]) -> DataFrame:
    """Findings with ``shape`` (numbers) and ``around`` (path and neighbouring words as terms)."""
    known, longest = findings.sparkSession.sparkContext.broadcast(set(words)), max(map(len, words), default=0)

    @F.pandas_udf("array<double>")
    def shapes(candidates: pd.Series) -> pd.Series:
        return candidates.map(lambda c: shape(c, known.value, longest))

    terms = F.concat(F.transform("before", lambda w: F.concat(F.lit("<"), w)), F.transform("after", lambda w: F.concat(F.lit(">"), w)),
                     F.array(F.concat(F.lit("path:"), F.coalesce("path", F.lit("")))))
    return findings.withColumns({"shape": shapes("candidate"), "around": terms})


def train_forest(labelled: DataFrame, words: list[str], seed: int = 7) -> PipelineModel | None:
    """Fit the forest on ``labelled`` findings: the columns of :func:`find_candidates` and ``secret`` (true or false).

    None if they aren't of both kinds.
    """
    labelled = stored(labelled.where("candidate is not null and secret is not null"), "labelled-findings")
    n, kinds = labelled.agg(F.count("*"), F.count_distinct("secret")).first()
    if kinds < 2:
        return None
    place = F.pmod(F.xxhash64("candidate", "before", "after"), F.lit(1 << 20))
    rows = labelled if n <= TRAINING_ROWS else labelled.where(place < (1 << 20) * TRAINING_ROWS / n)
    rows = _described(rows, words).withColumns({"label": F.col("secret").cast("double"), "numbers": array_to_vector("shape")})
    return Pipeline(stages=[HashingTF(numFeatures=HASHED_WORDS, inputCol="around", outputCol="terms"),
                            VectorSizeHint(inputCol="numbers", size=NUMBERS), VectorAssembler(inputCols=["numbers", "terms"], outputCol="features"),
                            RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=seed)]).fit(stored(rows, "training-findings"))


def scan_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text with the forest's verdict.

    Columns: ``id_col``, ``start``, ``candidate``, ``probability`` of a secret, and ``is_secret``
    (one half or more).  Texts without candidates, null ones included, have no
    rows.  Where ``labelled`` hasn't findings of both kinds, nothing can be learned and both verdicts are null.
    """
    words = dictionary(docs, text_col)
    model = train_forest(labelled, words)
    found = _described(find_candidates(docs, id_col, text_col, path_col), words).withColumn("numbers", array_to_vector("shape"))
    if model is None:
        return found.select(id_col, "start", "candidate", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("is_secret"))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(found).select(id_col, "start", "candidate", chance.alias("probability"), (chance >= 0.5).alias("is_secret"))
