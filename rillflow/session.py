"""Session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# State store that keeps per-key state on local disk with changelog checkpoints; needed by
# the stateful processors (several state variables per key) and scales to large state.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job relies on: UTC wall clock (formats and windows are defined in UTC),
# adaptive execution for runtime re-planning, skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
}


def build_session(app: str = "rillflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint folder).
    Raises when neither is set: on a cluster the location must be shared storage, so the
    library never falls back to a machine-local folder by itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at ``checkpoint_root`` and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job under the shared checkpoint root.

    Streaming jobs keep their checkpoint, sink tables and quarantine below it, so a
    restart that passes the same ``run_id`` resumes where the last run stopped.
    """
    return f"{checkpoint_root(spark)}/rillflow/{job}/{run_id or uuid.uuid4().hex}"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store for streams started from now on in this session."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # A join of streams then has one store per task and not four.
    spark.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder under the shared checkpoint root and read it
    back. Later stages that use the rows more than once read the files instead of
    recomputing the plan, and a lost executor costs re-reading files, not the lineage."""
    path = job_dir(df.sparkSession, f"stage-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
