"""Join conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame

def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    """Equi-join condition where NULL matches NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
