"""Join operators. Every warehouse join is a left outer equi-join where NULL keys never match.

No broadcast is forced here: the planner broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (statically, or at runtime with adaptive
execution), and adaptive skew-join handling splits a hot key of the preserved side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(df: DataFrame, dim: DataFrame, key: str | list[str], columns: list[str] | None = None,
                dim_key: str | list[str] | None = None) -> DataFrame:
    """Add attributes of ``dim`` to each row of ``df``; unmatched rows keep NULLs.

    ``dim`` must be unique on its key, so the row count of ``df`` is preserved.
    """
    keys = [key] if isinstance(key, str) else list(key)
    dkeys = keys if dim_key is None else ([dim_key] if isinstance(dim_key, str) else list(dim_key))
    cols = columns if columns is not None else [c for c in dim.columns if c not in dkeys]
    tmp = [f"__lk_{i}" for i in range(len(keys))]
    right = dim.select(*[F.col(k).alias(t) for k, t in zip(dkeys, tmp)], *cols)
    cond = [F.col(k) == F.col(t) for k, t in zip(keys, tmp)]
    joined = df.join(right, on=cond if len(cond) > 1 else cond[0], how="left")
    return joined.drop(*tmp)


def left_lookup_chain(df: DataFrame, lookups: list[tuple[DataFrame, str | list[str], list[str]]]) -> DataFrame:
    """Several lookups in order; a later key may be a column added by an earlier lookup."""
    out = df
    for dim, key, columns in lookups:
        out = left_lookup(out, dim, key, columns)
    return out


def left_expand_using(parent: DataFrame, children: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """One-to-many USING joins with merged key columns; childless parents survive."""
    out = parent
    for child, keys in children:
        out = out.join(child, on=keys, how="left")
    return out


def attach_rollup(dim: DataFrame, rollup: DataFrame, key: str | list[str], zero_fill: dict[str, object]) -> DataFrame:
    """Join a pre-aggregated table to a dimension; missing counts and amounts become 0."""
    keys = [key] if isinstance(key, str) else list(key)
    joined = dim.join(rollup, on=keys, how="left")
    fills = {c: F.coalesce(F.col(c), F.lit(v).cast(joined.schema[c].dataType)) for c, v in zero_fill.items()}
    return joined.withColumns(fills)


def anti_join(child: DataFrame, parent: DataFrame, on: str | list[str], parent_on: str | list[str] | None = None) -> DataFrame:
    """Rows of ``child`` with a non-NULL reference that matches no ``parent`` key."""
    cols = [on] if isinstance(on, str) else list(on)
    pcols = cols if parent_on is None else ([parent_on] if isinstance(parent_on, str) else list(parent_on))
    tmp = [f"__pk_{i}" for i in range(len(cols))]
    p = parent.select(*[F.col(a).alias(b) for a, b in zip(pcols, tmp)])
    nonnull = child
    for c in cols:
        nonnull = nonnull.where(F.col(c).isNotNull())
    cond = [F.col(a) == F.col(b) for a, b in zip(cols, tmp)]
    return nonnull.join(p, on=cond if len(cond) > 1 else cond[0], how="left_anti")
