"""Session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder.  Lineage cuts and streaming state go
under the cluster's ``spark.checkpoint.dir``; tables go to the session
catalog (the warehouse); text reports go under ``spark.amity.output.dir`` or,
when that is unset, a folder inside the warehouse.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.amity.output.dir"
TABLE_PREFIX = "amity_"

# Settings a job session should run with.  Adaptive execution re-plans joins
# from runtime sizes (a broadcast only when the measured side is small),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove a job's checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen review ids, per-member sets) can outgrow executor
    # memory; RocksDB keeps it on local disk with the checkpoint as its backup.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName("amity")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    ``spark.checkpoint.dir`` is read from the session.  Only when it is unset
    does the job choose a folder, inside the warehouse, which is shared
    storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(warehouse_dir(spark), "_amity_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def state_dir(spark: SparkSession, name: str) -> str:
    """Folder for the durable state of one named job (streaming checkpoints).

    It depends on settings only, so a new session finds the state of the last
    one: under ``spark.checkpoint.dir`` if that is set, else with the outputs.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    return _join(base, "amity_state", name) if base else output_dir(spark, _join("state", name))


def tables_dir(spark: SparkSession, name: str) -> str:
    """Folder for the files of one table, apart from the catalog's own folders."""
    return _join(warehouse_dir(spark), "amity_tables", name)


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a named output (text reports, streaming sinks)."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or _join(warehouse_dir(spark), "amity_output")
    return _join(base, name)


def table_name(name: str) -> str:
    """Catalog name of a job's output table."""
    return TABLE_PREFIX + name


def source_table_name(name: str, source: str) -> str:
    """Catalog name of a table that accumulates one source across runs (an upsert target)."""
    return f"{TABLE_PREFIX}{name}_{hashlib.sha1(source.encode()).hexdigest()[:12]}"
