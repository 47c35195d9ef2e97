"""Deliveries in other forms, interrupted writes and cluster settings."""

import glob
import os
import shutil
import types

import pytest

from salesmart import session
from salesmart.sources.store import TableStore
from salesmart.specs import CUSTOMERS
from salesmart.streaming.changelog import append_history, history_path, read_history
from salesmart.streaming.jobs import file_change_stream


def records(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "change_records.parquet"))


def test_stream_reads_files_and_folders(spark, small_dir, tmp_path):
    rows = records(spark, small_dir)
    rows.repartition(3).write.parquet(str(tmp_path / "in" / "change_records_2.parquet"))
    shutil.copyfile(os.path.join(small_dir, "change_records.parquet"), tmp_path / "in" / "change_records_1.parquet")
    query = (file_change_stream(spark, str(tmp_path / "in")).writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "state")).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2 * rows.count()


def test_history_is_stored_once_after_a_cut_off_write(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    added = append_history(store, records(spark, small_dir), CUSTOMERS)
    for marker in glob.glob(history_path(store, CUSTOMERS) + "/*_SUCCESS*"):
        os.remove(marker)  # as if the write had ended before its marker
    assert append_history(store, records(spark, small_dir), CUSTOMERS) == 0
    assert read_history(store, CUSTOMERS).count() == added > 0


def test_cluster_needs_a_shared_folder():
    conf = types.SimpleNamespace(get=lambda key: None)
    context = types.SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(types.SimpleNamespace(sparkContext=context))
