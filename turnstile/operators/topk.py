"""Top-k selection over an aggregated result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, NULL measures ranking last.

    Rows tied on the measure are ordered by ``tie_keys`` ascending with NULLs
    first, so the cut is deterministic. Sort and limit stay adjacent, which
    Spark plans as a per-partition top-k merged on one task
    (``TakeOrderedAndProject``) instead of a full sort.
    """
    if k < 0:
        raise ValueError(f"k must be non-negative, got {k}")
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_keys]
    return df.orderBy(*order).limit(k)
