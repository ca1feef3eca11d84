"""Gapless numbers within groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each ``group``.

    Rows of a group are dealt into buckets by a hash of ``order`` and sorted within their
    bucket, so a group that holds most of the rows spreads over all tasks; small counts per
    bucket give each bucket its first number. ``df`` is read twice and must give the same
    rows each time (a stored table). Equal rows get different numbers in any order.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = dealt.groupBy(*group, "_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"),
    )
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    same = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group)]
    placed = dealt.withColumn("_place", F.row_number().over(within) - 1).join(first, [*same, F.col("_bucket") == F.col("_b")])
    return placed.withColumn(out, (F.col("_place") + F.col("_first")).cast("bigint")).select(*df.columns, out)
