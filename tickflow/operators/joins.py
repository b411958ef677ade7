"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key.

    Event keys may hold nulls (a missing exchange, for example), and those
    rows still belong together.  Spark plans ``<=>`` as an ordinary hash or
    sort-merge join on (coalesce, isnull) pairs.
    """
    r = right.select([right[c].alias(f"__r_{c}") if c in keys else right[c] for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    keep = [joined[c] for c in left.columns] + [
        joined[c] for c in r.columns if not c.startswith("__r_")
    ]
    if how in ("right", "right_outer"):
        from pyspark.sql import functions as F

        keep = [F.coalesce(left[c], r[f"__r_{c}"]).alias(c) if c in keys else left[c] for c in left.columns] + [
            r[c] for c in r.columns if not c.startswith("__r_")
        ]
    return joined.select(keep)
