"""Data-quality checks. Q1-Q3 style checks return offending rows (empty means pass);
``failure_count`` variants return one-row aggregates that a report can union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import anti_join


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with equal ``field``."""
    return anti_join(child, parent, column, field)


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are NULL in any part or occur more than once, with their row counts."""
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    nulls = (df.where(any_null).agg(F.count(F.lit(1)).alias("row_count"))
             .where(F.col("row_count") > 0)
             .select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
                     F.lit("null").alias("problem"), "row_count"))
    repeated = (df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1)
                .select(*keys, F.lit("repeated").alias("problem"), "row_count"))
    return nulls.unionByName(repeated)


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    return check_relationship(child.select(column), column, parent.select(field), field).agg(
        F.count(F.lit(1)).alias("failures"))
