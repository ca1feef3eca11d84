"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE coalesces small shuffles, splits skewed join
# partitions and turns joins with a measured-small side into broadcast joins at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without it, every column expression built in Python looks up its place in the source code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

HUGE_METHODS = "spark.sql.codegen.hugeMethodLimit"


def build_session(master: str | None = None, app_name: str = "tarifa", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (plus any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The session's own folder for tables between steps, inside ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that all executors share. A local session
    without one gets a new folder under the system's temporary directory.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="tarifa-checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return it with its lineage cut, so that plans that
    use it several times stay small and read the same rows each time.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark removes the files once the
    frame is no longer used.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, file_rows: int = 0) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    Against :func:`materialize`, the rows are compressed, later steps read only the columns they
    need, and Spark knows the size: it sends small tables to the tasks in a join instead of
    shuffling the large side. Writing and reading hold many rows of a file at once: for rows of
    several MB, ``file_rows`` limits how many a file has.
    """
    return _store(df, f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}", file_rows)


def _store(df: DataFrame, path: str, file_rows: int = 0) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(HUGE_METHODS)
    # The JVM never compiles methods above 8000 bytes; Spark then splits the work into smaller ones.
    spark.conf.set(HUGE_METHODS, "8000")
    try:
        df.write.option("maxRecordsPerFile", file_rows).parquet(path, compression="zstd")
    finally:
        spark.conf.set(HUGE_METHODS, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """:func:`stored` for a table that only the steps in the ``with`` block read. Its files are
    removed afterwards, so what leaves the block must be stored itself."""
    context = df.sparkSession.sparkContext
    path = f"{shared_folder(df.sparkSession)}/brief-{uuid.uuid4().hex}"
    try:
        yield _store(df, path)
    finally:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
