"""Aggregation operators. All run as hash aggregates with a map-side partial step, so a hot
group key (one store with a third of all orders, the guest account) is pre-aggregated in
every task before the shuffle and never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Averages are published with six decimal places, rounded half up.
AVG_TYPE = "decimal(22,6)"


def exact_avg(c: str | Column) -> Column:
    """Decimal mean ignoring NULLs, rounded half up to six places."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(col), 6).cast(AVG_TYPE)


def group_count(df: DataFrame, keys: list[str], column: str | None = None, alias: str = "count") -> DataFrame:
    """Count of non-NULL ``column`` values (or of rows) per group."""
    agg = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(*keys).agg(agg.alias(alias))


def group_sum(df: DataFrame, keys: list[str], column: str, alias: str | None = None) -> DataFrame:
    """Exact sum per group; NULL when every input is NULL."""
    return df.groupBy(*keys).agg(F.sum(column).alias(alias or f"sum_{column}"))


def group_avg(df: DataFrame, keys: list[str], column: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(exact_avg(column).alias(alias or f"avg_{column}"))


def group_first_last(df: DataFrame, keys: list[str], column: str, first: str = "first", last: str = "last") -> DataFrame:
    """Earliest and latest non-NULL value per group."""
    return df.groupBy(*keys).agg(F.min(column).alias(first), F.max(column).alias(last))


def group_count_distinct(df: DataFrame, keys: list[str], column: str, alias: str | None = None) -> DataFrame:
    """Exact distinct count of non-NULL values; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias or f"distinct_{column}"))


def high_watermark(df: DataFrame | None, column: str, floor) -> object:
    """Largest non-NULL value of ``column``, or ``floor`` for an empty table; one small job."""
    if df is None:
        return floor
    row = df.agg(F.max(column).alias("m")).first()
    return floor if row is None or row["m"] is None else row["m"]


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return (df.select(*columns) if columns else df).distinct()


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Deduplicating union by column name; a plain union keeps duplicates."""
    return a.unionByName(b).distinct()
