"""Projection and filter operators: rename, cast, stamp, constants and NULL filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strict_cast


def project_rename(df: DataFrame, mapping: list[tuple[str, str]] | dict[str, str]) -> DataFrame:
    """Select, order and rename columns; one source column may appear under two names."""
    pairs = list(mapping.items()) if isinstance(mapping, dict) else list(mapping)
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def cast_columns(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Cast the named columns; an unparsable non-NULL value fails the query."""
    return df.select(*[strict_cast(c, spec[c], c).alias(c) if c in spec else F.col(c) for c in df.columns])


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """One load time for a run, as an aware UTC instant, fixed on the driver."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    elif at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at


def stamp_loaded_at(df: DataFrame, at: dt.datetime | None = None, name: str = "bronze_loaded_at") -> DataFrame:
    """Add the same load time to every row of a batch."""
    return df.withColumn(name, F.lit(load_time(at)).cast("timestamp"))


def constant_column(df: DataFrame, name: str, value, dtype: str | None = None) -> DataFrame:
    c: Column = F.lit(value)
    return df.withColumn(name, c.cast(dtype) if dtype else c)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())
