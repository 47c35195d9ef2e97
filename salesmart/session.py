"""Session helpers: building a session for local runs and finding the shared work folder.

Jobs never pick a machine-local folder on their own. Tables written by a job go under the
folder the cluster names in ``spark.checkpoint.dir`` (or ``salesmart.warehouse.dir`` when a
deployment sets it). Only when neither is set, as in a local test session, does
``work_root`` create a private temporary folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "salesmart.warehouse.dir"

# Settings the warehouse relies on: zoneless timestamps are rendered and parsed in UTC,
# adaptive execution re-plans joins at runtime (broadcast when a side proves small,
# split skewed partitions of sort-merge joins) and coalesces small shuffle partitions. Keyed
# streaming state lies on disk, since it grows with the number of keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "salesmart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults; the web UI stays off.

    ``master=None`` leaves the master to ``spark-submit`` (cluster runs).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings a job depends on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local session without one gets its own.

    On a cluster a folder must be set, since executors do not see each other's local disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.match(r"local($|\[)", sc.master):
        raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors of {sc.master} share")
    local = tempfile.mkdtemp(prefix="salesmart-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_root(spark: SparkSession) -> str:
    """Root folder for warehouse tables written by jobs of this session."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/salesmart"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, so concurrent or repeated runs never collide."""
    return f"{work_root(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
