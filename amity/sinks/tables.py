"""Table sinks: replace a table, append only new keys, publish views.

Tables live in the session catalog, whose warehouse is shared storage on a
cluster, so a rerun on another machine finds them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from amity import config


def replace_table(df: DataFrame, name: str, bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing any earlier copy, and return the table.

    The rows go to a new folder of their own under a temporary name; only
    when they are complete is ``name`` pointed to them, in one step of the
    catalog.  A run that stops anywhere leaves the old or the new table
    readable, and files left by an earlier session, which this session's
    catalog may not know, are never in the way.  Only if the columns or the
    buckets differ from before is the old table dropped first.  ``df`` may read the table it replaces.  ``bucket_by`` stores the
    rows hashed on a key so that later joins and aggregations on it skip the
    shuffle.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    path = f"{config.tables_dir(spark, name)}/{version}"
    writer = df.write.format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets or _default_buckets(spark), bucket_by).sortBy(bucket_by)
    writer.saveAsTable(f"{name}_{version}")
    if _layout(spark, name) == _layout(spark, f"{name}_{version}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        # The table's files are its own; dropping the temporary name leaves them.
        spark.sql(f"DROP TABLE {name}_{version}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {name}_{version} RENAME TO {name}")
    return spark.table(name)


def _layout(spark: SparkSession, name: str) -> list | None:
    """Columns and buckets of a table, or None if the catalog does not know it."""
    if not spark.catalog.tableExists(name):
        return None
    told = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    buckets = [tuple(r) for r in told if r["col_name"] in ("Num Buckets", "Bucket Columns", "Sort Columns")]
    return [spark.table(name).dtypes, buckets]


def append_new_keys(df: DataFrame, name: str, *key: str) -> DataFrame:
    """Insert the rows of ``df`` whose ``key``, of one or more columns, the table does not hold yet.

    The table holds one row per key.  Input repeats of a key collapse first;
    then an anti-join against the stored keys drops what an earlier run (or a
    stopped run, whose committed files are visible) already inserted, so
    merging the same input again changes nothing and a restart neither loses
    nor doubles rows.  The table keeps one folder for good; a session whose
    catalog lacks it registers the files found there first.
    """
    spark = df.sparkSession
    path = f"{config.tables_dir(spark, name)}/rows"
    incoming = df.dropDuplicates([*key])
    if not spark.catalog.tableExists(name):
        incoming.limit(0).write.mode("append").parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet", schema=incoming.schema)
    fresh = incoming.join(spark.table(name).select(*key), [*key], "left_anti").select(*spark.table(name).columns)
    fresh.write.mode("append").insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str, global_view: bool = False) -> DataFrame:
    """Register ``df`` under ``name`` for SQL; a global view is seen by every session."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return df.sparkSession.table(f"global_temp.{name}")
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared checkpoint folder.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once to count and again to write; the cache is dropped
    as soon as the checkpoint files exist.
    """
    config.checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def _default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class RoundState:
    """Keeps the state of an iterative job from one round to the next.

    Each round's state is cached, so the next round reads it from executor
    memory (or local disk) instead of recomputing it, and every ``every``
    rounds it is written as a reliable checkpoint in the shared checkpoint
    folder, which cuts the lineage.  A lost executor therefore recomputes
    at most ``every`` rounds, and the plan never grows with the number of
    rounds.  The previous round's cache is dropped once the new state has
    been computed (the caller's convergence test computes it).
    """

    def __init__(self, every: int = 4):
        self.every = every
        self.rounds = 0
        self._cached: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.rounds += 1
        if self.rounds % self.every == 0:
            state = materialize(df)
            self._release(keep_last=0)
            return state
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(cached)
        return cached

    def computed(self) -> None:
        """Call after an action on the latest state: older caches are no longer read."""
        self._release(keep_last=1)

    def finish(self, df: DataFrame) -> DataFrame:
        """The final state, written as a reliable checkpoint; every round's cache is dropped."""
        result = materialize(df)
        self._release(keep_last=0)
        return result

    def drop(self) -> None:
        """Call when no state is read any more."""
        self._release(keep_last=0)

    def _release(self, keep_last: int) -> None:
        while len(self._cached) > keep_last:
            self._cached.pop(0).unpersist()
