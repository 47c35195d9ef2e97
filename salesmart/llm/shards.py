"""Uniform shuffle of a table into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the multivariate
hypergeometric distribution: the counts that a uniform shuffle of the whole table would give.
Every partition then deals its rows out in a random order to meet its counts, the rows are
exchanged, and each shard is permuted once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import number_rows, read

SHARDS = 24
CELL_ROWS = 4000
# numpy draws from populations below this size
DRAW_LIMIT = 900_000_000
ROW_BITS = 33


def draw_marked(rng: np.random.Generator, marked: int, others: int, taken: int) -> int:
    """How many of ``taken`` random rows are marked, for a population of any size.

    Think of all rows in a random order. The place of one marked row splits them: a beta value says
    how far along it stands, a binomial one how many others come before it. Either everything up to
    it is taken, or nothing from it on; only the other side stays open, until numpy can draw the rest.
    """
    sure = 0
    while marked and taken and marked + others >= DRAW_LIMIT:
        nth = min(max(round(marked * taken / (marked + others)), 1), marked)
        before = int(rng.binomial(others, rng.beta(nth, marked + 1 - nth)))
        if nth + before <= taken:
            sure, marked, others, taken = sure + nth, marked - nth, others - before, taken - nth - before
        else:
            marked, others = nth - 1, before
    return sure + (int(rng.hypergeometric(marked, others, taken)) if marked and taken else 0)


def communication_matrix(partition_rows: dict[int, int], shards: int, seed: int) -> dict[int, np.ndarray]:
    """Rows that each partition sends to each shard; a shard's total differs by one row at most."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows.values())
    room = np.full(shards, total // shards, dtype=np.int64)
    room[:total % shards] += 1
    matrix = {}
    for part in sorted(partition_rows):
        if total < DRAW_LIMIT:
            sent = rng.multivariate_hypergeometric(room, partition_rows[part], method="marginals")
        else:
            sent, left, open_rows = np.zeros(shards, dtype=np.int64), partition_rows[part], total
            for shard, free in enumerate(room.tolist()):
                open_rows -= free
                sent[shard] = draw_marked(rng, free, open_rows, left)
                left -= int(sent[shard])
        room -= sent
        total -= partition_rows[part]
        matrix[part] = sent.astype(np.int32)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Put every row of ``df`` into a shard, at a random place.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, from 0
    without gaps); columns of these names in ``df`` are replaced, all others are kept as they
    are. Repeated rows and rows with nulls are rows like any other; an empty table stays empty.

    ``df`` must be a table scan with row-wise steps only, since it is read once to count the
    partitions' rows and once to deal them; if a partition has changed in between, the job fails.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        # else the cut into partitions would follow the number of executors alive at the time
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    kept = df.drop("shard", "slot")
    rows = kept.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    counts = {r[0]: r[1] for r in df.select(F.shiftright(F.monotonically_increasing_id(), ROW_BITS).alias("part"))
              .groupBy("part").count().collect()}
    matrix = communication_matrix(counts, shards, seed)

    @F.pandas_udf("int")
    def deal(places: Iterator[pd.Series]) -> Iterator[pd.Series]:
        order = None
        for place in places:
            if order is None and len(place):
                part = int(place.iloc[0]) >> ROW_BITS
                order = np.repeat(np.arange(shards, dtype=np.int32), matrix[part])
                np.random.default_rng([seed, 1, part]).shuffle(order)
            yield pd.Series(order[place.to_numpy() & ((1 << ROW_BITS) - 1)] if len(place) else [], dtype="int32")

    cells = max(1, sum(counts.values()) // (shards * CELL_ROWS))
    mixed = F.xxhash64("place", F.lit(seed))
    dealt = (rows.withColumn("shard", deal("place"))
             .withColumn("mixed", mixed)
             .withColumn("cell", F.pmod(F.shiftright("mixed", 20), F.lit(cells))))
    numbered = number_rows(dealt, ["shard"], "cell", [F.col("mixed"), F.col("place")], "slot")
    return numbered.select(*(F.col("row").getField(c).alias(c) for c in kept.columns), "shard", "slot")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most.

    ``size`` is the text's bytes plus 8; a null text has no bytes. ``grown_shard`` is null:
    with another shard count every row is dealt anew.
    """
    placed = shuffle_into_shards(read(spark, sf_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
