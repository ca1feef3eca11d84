"""The upload log: one registration per upload, routing by extension, current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUPPORTED_FORMATS = ["xlsx", "csv"]


def distinct_uploads(catalog_files: DataFrame) -> DataFrame:
    """One row per upload_id. Redelivered notifications are identical rows, so any copy will
    do; dropDuplicates keeps one per key with a partial (map-side) aggregation."""
    return catalog_files.dropDuplicates(["upload_id"])


def route_uploads(catalog_files: DataFrame) -> DataFrame:
    """Register each upload once and route it by extension (case ignored) to the workbook or
    CSV reader; anything else is rejected with an error naming the extension."""
    ext = F.lower(F.col("extension"))
    fmt = F.when(ext.isin(*SUPPORTED_FORMATS), ext)
    error = F.when(fmt.isNull(), F.concat(F.lit("Formato no soportado: "), F.coalesce(F.concat(F.lit("."), F.col("extension")), F.lit(""))))
    return distinct_uploads(catalog_files).select(
        "upload_id",
        "file_id",
        "supplier_id",
        fmt.alias("format"),
        fmt.isNotNull().alias("accepted"),
        error.alias("error"),
    )


def accepted_files(catalog_files: DataFrame, fmt: str | None = None) -> DataFrame:
    """Distinct file_id values of accepted uploads, optionally of one format."""
    routed = route_uploads(catalog_files).filter("accepted")
    if fmt is not None:
        routed = routed.filter(F.col("format") == fmt)
    return routed.select("file_id", "format").dropDuplicates(["file_id"])


def latest_versions(catalog_files: DataFrame) -> DataFrame:
    """Current version per (supplier_id, file_name): latest uploaded_at, then larger
    upload_id. A late notification of an older version never wins."""
    ups = distinct_uploads(catalog_files)
    order = F.struct(F.col("uploaded_at"), F.col("upload_id"))
    return ups.groupBy("supplier_id", "file_name").agg(
        F.max_by(F.struct("file_id", "upload_id", "uploaded_at"), order).alias("cur"),
        F.countDistinct("upload_id").alias("versions"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    ).select(
        "supplier_id",
        "file_name",
        F.col("cur.file_id").alias("file_id"),
        F.col("cur.upload_id").alias("upload_id"),
        F.col("cur.uploaded_at").alias("uploaded_at"),
        F.col("versions").cast("bigint").alias("versions"),
        "first_uploaded_at",
    )
