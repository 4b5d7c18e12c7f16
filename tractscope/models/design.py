"""Design matrices built per Arrow batch inside tasks.

A :class:`Design` names the model terms (intercept, covariates, optionally
log-transformed, and pairwise products) and turns a pandas batch of the raw
covariates into a NumPy matrix, so products never have to exist as Spark
columns and a 172-term model costs no wider rows in the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd

INTERCEPT = "(Intercept)"


@dataclass(frozen=True)
class Design:
    covariates: tuple[str, ...]
    logged: tuple[str, ...] = ()
    pairs: tuple[tuple[str, str], ...] = ()
    intercept: bool = True
    names: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        names = ([INTERCEPT] if self.intercept else []) + list(self.covariates) + [f"{a}:{b}" for a, b in self.pairs]
        object.__setattr__(self, "names", tuple(names))

    @property
    def width(self) -> int:
        return len(self.names)

    def matrix(self, pdf: pd.DataFrame) -> np.ndarray:
        """Rows of the design for a pandas batch holding the raw covariates."""
        cols = {}
        for c in self.covariates:
            v = pdf[c].to_numpy(dtype="float64")
            cols[c] = np.log10(v + 1.0) if c in self.logged else v
        parts = []
        if self.intercept:
            parts.append(np.ones(len(pdf)))
        parts.extend(cols[c] for c in self.covariates)
        parts.extend(cols[a] * cols[b] for a, b in self.pairs)
        return np.column_stack(parts) if parts else np.zeros((len(pdf), 0))

    def subset(self, keep: list[str]) -> "Design":
        """The same design restricted to the named covariates (intercept kept)."""
        return Design(tuple(c for c in self.covariates if c in keep), self.logged,
                      tuple(p for p in self.pairs if f"{p[0]}:{p[1]}" in keep), self.intercept)


def all_pairs(covariates: list[str]) -> tuple[tuple[str, str], ...]:
    """Every pair ``(a, b)`` with ``a`` before ``b`` in covariate order (no squares)."""
    return tuple((covariates[i], covariates[j]) for i in range(len(covariates)) for j in range(i + 1, len(covariates)))
