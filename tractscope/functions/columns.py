"""Scalar column functions used across the jobs.

Each helper returns a built-in Spark ``Column`` expression, so the work stays in
whole-stage codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either is NULL or the divisor is 0 (no ANSI error)."""
    return F.try_divide(col_(num), F.nullif(col_(den), F.lit(0.0)))


def share_of_total(columns: list[str], total: str, prefix: str = "prop_") -> dict[str, Column]:
    """``{prefix+c: c / total}`` for each column, guarded by :func:`safe_div`."""
    return {f"{prefix}{c}": safe_div(c, total) for c in columns}


def normalize_label(c: Column | str) -> Column:
    """Label text to a snake-case name: ``!!`` and blank runs become ``_``, lower case."""
    out = F.regexp_replace(col_(c), r"!!", "_")
    out = F.regexp_replace(out, r"\s+", "_")
    out = F.lower(out)
    return F.regexp_replace(out, r"estimate", "est")


def strip_pattern(c: Column | str, pattern: str, first_only: bool = False) -> Column:
    """Remove every match of ``pattern`` (or only the first one)."""
    if first_only:
        return F.regexp_replace(col_(c), rf"^(.*?)(?:{pattern})", "$1")
    return F.regexp_replace(col_(c), pattern, "")


def trimmed(c: Column | str) -> Column:
    """Text without outer white space; unlike ``trim`` this includes tabs and line breaks."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def bracket_upper_bound(label: Column | str, open_top: float = 500000.0) -> Column:
    """Upper dollar bound of an income-bracket label.

    The last dollar amount in the label, digits only ('Less than $10,000' gives
    10000, '$10,000 to $14,999' gives 14999); an open top bracket ('... or more')
    gets ``open_top``.  A label without a dollar amount gives NULL.
    """
    lab = col_(label)
    last_amount = F.regexp_extract(lab, r".*\$([0-9,]+)", 1)
    digits = F.regexp_replace(last_amount, r"[^0-9]", "")
    value = F.nullif(digits, F.lit("")).try_cast("double")
    return F.when(lab.rlike(r"or more\s*$"), F.lit(open_top)).otherwise(value)


def log10_plus_one(c: Column | str) -> Column:
    """``log10(x + 1)``; base 10, unlike ``log1p``."""
    return F.log10(col_(c) + F.lit(1.0))


def md5_rank_key(seed: int | str, key: Column | str, infix: str = ":") -> Column:
    """Hex md5 of ``seed || infix || key`` (NULL key as empty text): a seeded, partition-free sort key."""
    return F.md5(F.concat(F.lit(f"{seed}{infix}"), F.coalesce(col_(key), F.lit(""))))


def range_midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Middle of a ``[lo, hi]`` range; NULL if either end is NULL."""
    return (col_(lo) + col_(hi)) / F.lit(2.0)


def display_label(c: Column | str, upper: bool = False) -> Column:
    """Feature name to display text: drop ``prop_``, ``_`` to space, title or upper case."""
    text = F.regexp_replace(F.regexp_replace(col_(c), r"^prop_", ""), "_", " ")
    return F.upper(text) if upper else F.initcap(text)


def relative_band(value: Column | str, benchmark: Column | str,
                  cuts: tuple[tuple[float, str], ...] = ((0.3, "eli"), (0.5, "vli"), (0.8, "li"), (1.2, "mi")),
                  top: str = "hi") -> Column:
    """Band of ``value`` against ``benchmark``: the first cut ``k`` with ``value <= k * benchmark``.

    Values above every cut get ``top``; a NULL value or benchmark gives NULL.
    """
    v, b = col_(value), col_(benchmark)
    expr = None
    for k, name in cuts:
        cond = v <= F.lit(k) * b
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(v > F.lit(cuts[-1][0]) * b, F.lit(top))
