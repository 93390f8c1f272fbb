"""Keyed upsert for tables without MERGE: new rows win, other keys stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys, overwrite every non-key column of existing keys and
    keep old rows whose key is not among the new rows (untouched, including
    their audit columns).  Keys match exactly; NULL matches NULL.

    One anti join of the old table against the new keys; the new table is
    the small side, so AQE broadcasts it when its measured size allows.
    """
    new_keys = new.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
    cond = reduce(
        lambda a, b: a & b, [old[k].eqNullSafe(new_keys[f"__k_{k}"]) for k in keys]
    )
    kept = old.join(new_keys, cond, "left_anti")
    return new.select(*old.columns).unionByName(kept)
