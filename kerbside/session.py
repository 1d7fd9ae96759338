"""Session helpers: sensible defaults and the shared working folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "kerbside",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    Adaptive query execution re-plans joins at run time: it turns a join into a
    broadcast only when the measured shuffle output is small, splits skewed
    partitions (one car park can carry a large share of all readings) and
    coalesces small partitions.  The UI is off: batch jobs need no web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  On
    a cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.  A local-mode session without the setting
    gets a fresh private folder, registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_written: list[tuple[SparkSession, str]] = []


def _delete(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a working table that this process wrote; other paths are left alone."""
    if (spark, path) in _written:
        _written.remove((spark, path))
        _delete(spark, path)


class Epochs:
    """Complete states of a stream, one folder per micro-batch.

    The last two that this run wrote are kept: a batch replayed after a
    failure starts from the state before it.  States of earlier runs stay.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.paths: list[str] = []

    def write(self, state: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/epoch={batch_id}"
        state.write.mode("overwrite").parquet(path)
        self.paths.append(path)
        if len(self.paths) > 2:
            _delete(state.sparkSession, self.paths.pop(0))


class WorkTables:
    """Working tables of one job in the shared folder, removed when they are used up.

    ``save`` writes a DataFrame once and returns its scan.  ``close`` removes
    all tables but those named in ``keep``, which a lazily evaluated result
    still reads; these go when the Python process ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(self.spark, name)
        _written.append((self.spark, path))
        df.write.parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self.paths:
                remove_table(self.spark, self.paths.pop(name))

    def close(self, keep: tuple[str, ...] = ()) -> None:
        self.drop(*(set(self.paths) - set(keep)))


@atexit.register
def _remove_working_tables() -> None:
    for spark, path in list(_written):
        if spark.sparkContext._jsc is not None and spark.sparkContext._jsc.sc().isStopped() is False:
            remove_table(spark, path)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder; its first writer creates it."""
    return fresh_path(spark, purpose)
