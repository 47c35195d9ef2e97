"""The warehouse built from replicas of the typed tables instead of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import prepare
from ..specs import ENTITIES
from ..streaming.jobs import replica_root, replicate
from ..streaming.replica import read_replica
from .warehouse import publish


def run_refresh_warehouse_from_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the six replicas up to date, publish all tables from them and return the item fact."""
    prepare(spark)
    store = replicate(spark, data_dir, replica_root(spark, "warehouse_from_replicas"), list(ENTITIES.values()))
    return publish(store, {e: read_replica(store, spec) for e, spec in ENTITIES.items()})["fact_order_items"]
