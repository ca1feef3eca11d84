"""Durable results of processing runs.

Results live under one folder, a table per subfolder. Each run adds its rows in a partition of
its own (``run``), and the table ``files`` names the run that holds a file's current rows. It is
written last: a run that stopped half-way never shows. Nothing stored is ever changed, so a
rerun replaces a file's rows by naming the new run, and files outside the run stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.operators import enrich, quality
from tarifa.plans.catalog import CatalogJob

#: Tables with rows of single files, and the column that counts them in the manifest.
COUNTED = {"products": "products", "issues": "issues", "duplicates": "duplicates", "mapping": "mapping_columns"}


def result_tables(job: CatalogJob) -> dict[str, DataFrame]:
    """What a run delivers, by name: products, issues, duplicates, summary and mapping."""
    return {
        "products": job.products,
        "issues": job.issues,
        "duplicates": job.duplicates,
        "summary": job.summary,
        "mapping": job.mapping_audit.drop("union_pos"),
    }


def set_aside(job: CatalogJob) -> dict[str, DataFrame]:
    """What a run left out of its products, with the reason, by name."""
    return {
        "title_rows": job.title_rows,
        "rejected_uploads": job.uploads.filter("not accepted"),
        "rejected_products": quality.product_contract(job.products, F.current_timestamp()).filter("not accepted"),
        "failed_replies": enrich.parse_replies(job.t.classifier_replies)[1],
    }


def publish(job: CatalogJob, path: str, audit: bool = False) -> DataFrame:
    """Store the run's results under ``path``; return the rows stored per file of the run.

    ``audit`` also stores what was set aside. Rows lie together by file, so that reading one
    file skips most of a table; a large file is split over tasks.
    """
    spark, run = job.t.spark, f"r-{uuid.uuid4().hex}"
    for name, table in (result_tables(job) | (set_aside(job) if audit else {})).items():
        if "file_id" in table.columns:
            table = table.hint("rebalance", "file_id").sortWithinPartitions("file_id")
        table.write.parquet(f"{path}/{name}/run={run}")
    manifest = job.files.select("file_id").distinct()
    for name, column in COUNTED.items():
        counts = spark.read.parquet(f"{path}/{name}/run={run}").groupBy("file_id").agg(F.count("*").alias(column))
        manifest = manifest.join(counts, "file_id", "left").withColumn(column, F.coalesce(column, F.lit(0)).cast("bigint"))
    manifest.withColumn("published_at", F.current_timestamp()).write.parquet(f"{path}/files/run={run}")
    return spark.read.parquet(f"{path}/files/run={run}").drop("published_at")


def published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The current rows of a table of ``result_tables``: of each file, those of its latest run."""
    files = spark.read.parquet(f"{path}/files")
    current = files.groupBy("file_id").agg(F.max_by("run", F.struct("published_at", "run")).alias("run"))
    return spark.read.parquet(f"{path}/{name}").join(current, ["file_id", "run"], "left_semi").drop("run")
