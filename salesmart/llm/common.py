"""Helpers shared by the corpus jobs: reading, storing, numbering rows and linking pairs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir, new_run_folder

TEXT_BATCH_ROWS = 500


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def text_batches(spark: SparkSession, rows: int = TEXT_BATCH_ROWS) -> None:
    """Keep Arrow batches of whole texts small, so long documents do not fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs no
    more than its own tasks and no expensive step runs twice.
    """
    return stored_at(df, new_run_folder(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for a table that only the steps inside the block read; it goes with the block."""
    path = new_run_folder(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def number_rows(df: DataFrame, group: list[str], bucket: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large the group is.

    ``bucket`` cuts a group into parts that are numbered apart; each part starts where the
    parts before it end. Only the part sizes, not the rows, meet in one task.
    """
    sizes = df.groupBy(*group, bucket).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, bucket, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, bucket).orderBy(*order)
    return (df.withColumn("_at", F.row_number().over(within) - 1)
            .join(starts, [*group, bucket])
            .withColumn(name, F.col("_start") + F.col("_at"))
            .drop("_start", "_at"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, from pairs ``(a, b)`` of longs.

    Returns ``(node, component)`` for every node that occurs in a pair. Each round points every
    neighbour of a node first to the smallest node around it and then down to that node's own
    target, which shortens long chains quickly; a round ends in a checkpoint, so lineage stays
    short and lost executors cost one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        larger = larger.union(least.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(least, "a").where("b <> low")
                   .select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")))
        edges = smaller.union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
