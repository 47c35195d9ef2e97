"""Deriving change events from table versions and publishing them as records.

``cdc_snapshot`` emits every existing row once as a snapshot read. ``cdc_capture`` compares
two versions of a keyed table with one full outer join on the key and emits inserts,
updates (any compared column differs, NULL equal to NULL) and deletes; unchanged rows give
nothing. It sees net changes between versions, which is what a replica needs to converge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..specs import EntitySpec


def cdc_snapshot(df: DataFrame) -> DataFrame:
    return df.withColumn("_op", F.lit("r"))


def cdc_capture(old: DataFrame, new: DataFrame, keys: list[str], ignore: list[str] | None = None) -> DataFrame:
    """``<keys>, _op, <other columns of new>``: 'c' for new keys, 'u' for changed rows (new
    values), 'd' for removed keys (other columns NULL). ``ignore`` columns are not compared."""
    ignore = set(ignore or [])
    cols = [c for c in new.columns if c not in keys]
    compared = [c for c in cols if c not in ignore]
    o = old.select(*keys, *[F.col(c).alias(f"__o_{c}") for c in cols if c in old.columns],
                   F.lit(True).alias("__in_old"))
    n = new.select(*keys, *cols, F.lit(True).alias("__in_new"))
    j = o.join(n, keys, "full")
    changed = None
    for c in compared:
        term = ~F.col(c).eqNullSafe(F.col(f"__o_{c}")) if c in old.columns else F.lit(True)
        changed = term if changed is None else changed | term
    changed = changed if changed is not None else F.lit(False)
    op = (F.when(F.col("__in_old").isNull(), F.lit("c"))
          .when(F.col("__in_new").isNull(), F.lit("d"))
          .when(changed, F.lit("u")))
    out = j.select(*keys, op.alias("_op"),
                   *[F.when(F.col("__in_new").isNotNull(), F.col(c)).alias(c) for c in cols])
    return out.where(F.col("_op").isNotNull())


def change_rows_for_encoding(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Change rows with every bronze column present (missing ones NULL), ready to encode."""
    present = set(changes.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast(spec.dtype(c)).alias(c) for c in spec.bronze_columns]
    return changes.select(*cols, "_op")
