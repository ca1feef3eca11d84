"""The upload log as a stream: intake monitoring and incremental processing of new files.

Both jobs read ``catalog_files`` with the streaming file source and keep their progress in
a checkpoint folder, so a restart resumes after the last committed micro-batch. Outputs of a
micro-batch are written to a folder named after its batch id with overwrite, so a batch that
is replayed after a failure rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.plans.catalog import CatalogJob
from tarifa.session import materialize, shared_folder
from tarifa.sources.catalogs import SUPPORTED_FORMATS
from tarifa.sources.tables import CatalogTables

LATE_AFTER = "INTERVAL 24 HOURS"
BATCH_BYTES = 256 << 20


def upload_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The upload log read as a stream (schema taken from the table itself).

    Every micro-batch has a fixed cost, so batches are cut by size, not by number of files: a
    log of many small files is read in as few batches as one of large files.
    """
    path = f"{folder.rstrip('/')}/catalog_files.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, admitting only that file.
    return reader.option("pathGlobFilter", "catalog_files.parquet").parquet(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream under the session's checkpoint folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def upload_intake(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """Uploads, late notifications, accepted uploads and bytes per UTC upload day.

    The stream drops redelivered notifications by upload_id (state keyed by upload), then
    keeps a running aggregate per day of ``uploaded_at``, so a late notification updates the
    day it belongs to. Each micro-batch writes the full, current table.
    """
    stream = upload_stream(spark, folder).dropDuplicates(["upload_id"])
    late = F.col("received_at") > F.col("uploaded_at") + F.expr(LATE_AFTER)
    accepted = F.lower(F.col("extension")).isin(*SUPPORTED_FORMATS)
    daily = stream.groupBy(F.to_date("uploaded_at").alias("upload_day")).agg(
        F.count("*").alias("uploads"),
        F.count_if(late).alias("late_uploads"),
        F.count_if(F.coalesce(accepted, F.lit(False))).alias("accepted_uploads"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
    )
    out = f"{state_dir}/daily"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/current")

    q = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/current")


class IncrementalCatalog:
    """Processes each newly accepted upload once, in arrival order, across restarts.

    Per micro-batch: drop repeated notifications and uploads already recorded as processed,
    run the processing job on just those files, and write their products, issues,
    duplicates and summaries plus the processed-upload log into ``state_dir``. A file's
    results depend only on its own rows and the reference tables, never on which other
    files share the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, state_dir: str):
        self.spark = spark
        self.folder = folder
        self.state = state_dir.rstrip("/")
        self.tables = CatalogTables(spark, folder)

    def _path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def processed(self) -> DataFrame | None:
        return self._stored("processed")

    def _stored(self, name: str) -> DataFrame | None:
        """A table of earlier runs; None only if there is none yet."""
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        ups = batch.dropDuplicates(["upload_id"])
        fmt = F.lower(F.col("extension"))
        ups = ups.filter(fmt.isin(*SUPPORTED_FORMATS))
        done = self.processed()
        if done is not None:
            ups = ups.join(done.select("upload_id"), "upload_id", "left_anti")
            ups = ups.join(done.select("file_id"), "file_id", "left_anti")
        new = materialize(ups.dropDuplicates(["file_id"]).select("upload_id", "file_id", "uploaded_at", "received_at"))
        if new.limit(1).count() == 0:
            return
        job = CatalogJob(self.tables.restricted(new.select("file_id")))
        part = f"batch={batch_id}"
        job.products.write.mode("overwrite").parquet(self._path(f"products/{part}"))
        job.issues.write.mode("overwrite").parquet(self._path(f"issues/{part}"))
        job.duplicates.write.mode("overwrite").parquet(self._path(f"duplicates/{part}"))
        summary = job.summary.join(new, "file_id").withColumnRenamed("upload_id", "processed_upload_id")
        summary.write.mode("overwrite").parquet(self._path(f"summary/{part}"))
        new.write.mode("overwrite").parquet(self._path(f"processed/{part}"))

    def run(self) -> None:
        """Consume every notification available now, then stop."""
        q = (
            upload_stream(self.spark, self.folder)
            .writeStream.option("checkpointLocation", self._path("checkpoint"))
            .foreachBatch(self._handle)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def summary(self) -> DataFrame:
        """Per processed file: its summary line and the upload that brought it."""
        cols = ["file_id", "processed_upload_id", "total_rows", "valid_rows", "error_rows", "warning_rows", "duplicate_count", "quality_score"]
        stored = self._stored("summary")
        if stored is not None:
            return stored.select(*cols, "uploaded_at", "received_at")
        else:
            schema = "file_id string, processed_upload_id bigint, total_rows bigint, valid_rows bigint, error_rows bigint, warning_rows bigint, duplicate_count bigint, quality_score double, uploaded_at timestamp, received_at timestamp"
            return self.spark.createDataFrame([], schema)

    def daily_quality(self) -> DataFrame:
        """Per UTC upload day: files, products, errors, warnings, mean score, late files."""
        s = self.summary()
        late = F.col("received_at") > F.col("uploaded_at") + F.expr(LATE_AFTER)
        return s.groupBy(F.to_date("uploaded_at").alias("upload_day")).agg(
            F.countDistinct("file_id").alias("files"),
            F.sum("total_rows").cast("bigint").alias("products"),
            F.sum("error_rows").cast("bigint").alias("errors"),
            F.sum("warning_rows").cast("bigint").alias("warnings"),
            F.avg("quality_score").alias("mean_score"),
            F.count_if(late).alias("late_files"),
        )


def stream_upload_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Intake figures per upload day, computed by a fresh run of the stream."""
    return upload_intake(spark, folder, run_folder(spark, "upload-intake"))


def _fresh_incremental(spark: SparkSession, folder: str) -> IncrementalCatalog:
    inc = IncrementalCatalog(spark, folder, run_folder(spark, "incremental-catalog"))
    inc.run()
    return inc


def incremental_catalog_run(spark: SparkSession, folder: str) -> DataFrame:
    """Summary per accepted file after consuming the whole upload log incrementally."""
    inc = _fresh_incremental(spark, folder)
    return inc.summary().drop("uploaded_at", "received_at")


def stream_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures per upload day after processing the whole upload log as a stream."""
    return _fresh_incremental(spark, folder).daily_quality()
