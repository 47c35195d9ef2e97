"""How far replicas are behind the change records delivered so far."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import TableStore
from ..specs import BRONZE_SCHEMA, ENTITIES, topic_of
from .envelope import filter_tables
from .jobs import CHANGE_FILES, read_changes
from .replica import applied_positions


def delivered_positions(spark: SparkSession, folder: str, root: str, pattern: str = CHANGE_FILES) -> DataFrame:
    """``topic, partition, offset`` of every record of the replicated tables delivered so far.

    A stream with its own checkpoint notes the positions, so each delivery is read once.
    """
    topics = [topic_of(s) for s in ENTITIES.values()]
    positions = filter_tables(read_changes(spark, folder, topics, pattern), topics).select("topic", "partition", "offset")
    path = f"{root}/delivered"
    (positions.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "_checkpoints", "delivered"))
     .trigger(availableNow=True).start(path).awaitTermination())
    return spark.read.schema("topic string, partition int, offset bigint").parquet(path).distinct()


def replica_lag(delivered: DataFrame, applied: DataFrame) -> DataFrame:
    """Per table and partition, the highest applied and delivered offsets and the number of waiting records."""
    reached = F.broadcast(applied.withColumnRenamed("offset", "applied_offset"))  # one row per partition of a topic
    waits = F.col("applied_offset").isNull() | (F.col("offset") > F.col("applied_offset"))
    return (delivered.join(reached, ["topic", "partition"], "left")
            .groupBy(F.replace("topic", F.lit(f"{BRONZE_SCHEMA}."), F.lit("")).alias("table_name"), "partition")
            .agg(F.max("applied_offset").alias("applied_offset"), F.max("offset").alias("delivered_offset"),
                 F.count_if(waits).alias("pending_records")))


def measure_lag(spark: SparkSession, folder: str, root: str, pattern: str = CHANGE_FILES) -> DataFrame:
    """Lag of the replicas under ``root`` behind the deliveries in ``folder``."""
    return replica_lag(delivered_positions(spark, folder, root, pattern), applied_positions(TableStore(spark, root)))
