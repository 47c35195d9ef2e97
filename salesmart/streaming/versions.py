"""Every version of a row from its change records, with the time span in which it was valid.

Change records are appended to a history table once each. For the keys that a batch touches,
the versions are then worked out anew from that history and replace the stored ones, so a later
batch closes versions that were open, and neither batch sizes nor replays change the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import ordered_sequence
from ..session import checkpoint_dir, prepare
from ..sources.store import TableStore
from ..specs import CUSTOMERS, EntitySpec, topic_of
from .changelog import append_history, read_history
from .envelope import decode_changes, filter_tables
from .jobs import CHANGE_FILES, read_changes, replica_root, run_until_drained
from .replica import KEPT_VERSIONS

VERSIONS = "versions"


def row_versions(events: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys, version, columns, valid_from, valid_to`` from decoded events, each position once.

    A version opens when a row appears or one of ``columns`` changes (NULL equals NULL), and ends with
    the next change or removal; the current one has no ``valid_to``. An event counts as of the
    latest time seen for its key so far, so versions never overlap.
    """
    rows = events.select(*keys, *columns, "_seq", (F.col("_op") != "d").alias("_live"),
                         F.timestamp_millis("_ts_ms").alias("_ts"))
    rows = ordered_sequence(rows, keys, ["_seq"], highest={"valid_from": "_ts"},
                            previous={"_was_live": "_live", **{f"_was_{c}": c for c in columns}})
    was_live = F.coalesce("_was_live", F.lit(False))
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_was_{c}"))
    changes = (rows.where(F.when(F.col("_live"), ~(was_live & same)).otherwise(was_live))
               .select(*keys, *columns, "valid_from", "_live", "_seq", F.col("_live").cast("int").alias("_opens")))
    checkpoint_dir(events.sparkSession)
    # the next change ends a version
    ended = ordered_sequence(changes.checkpoint(), keys, ["_seq"], running={"version": "_opens"}, following={"valid_to": "valid_from"})
    return ended.where("_live").select(*keys, "version", *columns, "valid_from", "valid_to")


def keep_versions(spark: SparkSession, folder: str, root: str, spec: EntitySpec, columns: list[str],
                  pattern: str = CHANGE_FILES, max_files_per_trigger: int | None = None) -> TableStore:
    """Bring the table of versions of ``spec`` under ``root`` up to date with the change records of ``folder``."""
    store = TableStore(spark, root)
    keys = list(spec.keys)
    added = [c for c in columns if c not in spec.bronze_columns]

    def update(batch: DataFrame, batch_id: int) -> None:
        if filter_tables(batch, [topic_of(spec)]).isEmpty():
            return
        append_history(store, batch, spec, added)
        touched = decode_changes(filter_tables(batch, [topic_of(spec)]), spec).select(*keys).distinct()
        fresh = row_versions(read_history(store, spec).join(touched, keys, "left_semi"), keys, columns)
        stored = store.read_or_none(VERSIONS, spec.bronze_table)
        if stored is not None:
            fresh = stored.join(touched, keys, "left_anti").unionByName(fresh)
        store.replace(fresh, VERSIONS, spec.bronze_table, keep=KEPT_VERSIONS)

    stream = read_changes(spark, folder, [topic_of(spec)], pattern, max_files_per_trigger)
    run_until_drained(stream, update, os.path.join(root, "_checkpoints", "versions"))
    return store


def read_versions(store: TableStore, spec: EntitySpec, columns: list[str]) -> DataFrame:
    """The stored versions; none before the first event."""
    stored = store.read_or_none(VERSIONS, spec.bronze_table)
    if stored is not None:
        return stored
    names = ", ".join(f"{c} string" for c in columns)
    return store.spark.createDataFrame([], f"{', '.join(f'{k} string' for k in spec.keys)}, version bigint, {names}, "
                                           "valid_from timestamp, valid_to timestamp")


def run_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's name and e-mail address, for reports as of a date."""
    prepare(spark)
    columns = ["customer_name", "email"]
    store = keep_versions(spark, data_dir, replica_root(spark, "customer_history"), CUSTOMERS, columns)
    return read_versions(store, CUSTOMERS, columns)
