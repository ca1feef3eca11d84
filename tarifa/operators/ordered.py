"""Ordered scans and ranks that stay parallel when one group holds a large share of rows.

A window partitioned by file alone would sort a whole file in one task, and one supplier's
workbook may hold a tenth of all rows. Two building blocks avoid that:

- ``ordered_scan`` cuts each group into blocks of ``block_rows`` consecutive positions. Each
  block is scanned by its own window, and a small table with one row per block carries the
  state (last value seen, rows counted) from earlier blocks of the group.
- ``rank_by_range`` numbers rows in value order within a group by range-partitioning on
  (group, order): a large group spreads over many tasks, and per-partition counts (one row
  per partition and group) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.session import stored, stored_briefly

DEFAULT_BLOCK_ROWS = 1 << 16


def ordered_scan(
    df: DataFrame,
    fill: str | None = None,
    counts: dict[str, Column | str] | None = None,
    group: list[str] | None = None,
    seq: list[str] | None = None,
    pos: str = "row_idx",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    fill_out: str = "filled",
) -> DataFrame:
    """Add, per row of each ``group`` in (``seq``, ``pos``) order:

    - ``fill_out``: the last non-null value of column ``fill`` at or before the row;
    - for each ``out: flag`` of ``counts``: how many rows with the boolean ``flag`` true lie
      at or before the row.

    ``pos`` is an integer position (unique within ``group`` + ``seq``) that defines the
    blocks. Defaults suit sheet rows: group by file, ordered by sheet then row.

    The result is stored, so steps that read it don't join rows and blocks again.
    """
    group = group or ["file_id"]
    seq = ["sheet_idx"] if seq is None else seq
    counts = counts or {}
    d = df.withColumn("_blk", F.floor(F.col(pos) / F.lit(block_rows)))
    part = [*group, *seq, "_blk"]
    w = Window.partitionBy(*part).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggs = []
    if fill is not None:
        d = d.withColumn("_local_fill", F.last(F.col(fill), ignorenulls=True).over(w))
        last = F.max(F.when(F.col(fill).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(fill).alias("v"))))
        aggs.append(last.getField("v").alias("_blk_last"))
    flags = []
    for i, flag in enumerate(counts.values()):
        f = F.when(F.col(flag) if isinstance(flag, str) else flag, 1).otherwise(0)
        d = d.withColumn(f"_flag{i}", f)
        d = d.withColumn(f"_local_count{i}", F.sum(f"_flag{i}").over(w))
        aggs.append(F.sum(f"_flag{i}").alias(f"_blk_count{i}"))
        flags.append(f"_flag{i}")
    # Stored once: the blocks and the rows read the same scan.
    with stored_briefly(d) as scan:
        return stored(_carried(scan, fill, list(counts), group, seq, part, aggs, flags, fill_out))


def _carried(d: DataFrame, fill: str | None, counts: list[str], group: list[str], seq: list[str], part: list[str], aggs: list[Column], flags: list[str], fill_out: str) -> DataFrame:
    """The scanned blocks ``d`` with what earlier blocks of each group carry into them."""
    # One row per block; the running state of earlier blocks is a window over this small table.
    blocks = d.groupBy(*part).agg(*aggs)
    before = Window.partitionBy(*group).orderBy(*seq, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    if fill is not None:
        carry_cols.append(F.last("_blk_last", ignorenulls=True).over(before).alias("_carry_fill"))
    for i in range(len(counts)):
        carry_cols.append(F.coalesce(F.sum(f"_blk_count{i}").over(before), F.lit(0)).alias(f"_carry_count{i}"))
    carry = stored(blocks.select(*part, *carry_cols))
    out = d.join(carry, part, "left")
    if fill is not None:
        out = out.withColumn(fill_out, F.coalesce("_local_fill", "_carry_fill"))
    for i, name in enumerate(counts):
        out = out.withColumn(name, (F.col(f"_local_count{i}") + F.col(f"_carry_count{i}")).cast("bigint"))
    temp = ["_blk", "_local_fill", "_carry_fill", *flags]
    for i in range(len(counts)):
        temp += [f"_local_count{i}", f"_carry_count{i}"]
    return out.drop(*temp)


def rank_by_range(df: DataFrame, group: list[str], order: list[Column | str], out: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``group`` in ``order``.

    ``order`` must be a total order within a group (add a unique tie-break column). The rows
    are range-partitioned on (group, order), numbered within each partition, and offset by
    the count of the group's rows in earlier partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(c) for c in group] + order_cols
    # Stored once: each evaluation would sample range bounds of its own.
    ranged = stored(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy("_pid", *group).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    sizes = local.groupBy("_pid", *group).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = local.join(offsets, ["_pid", *group], "left")
    return ranked.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop("_pid", "_local", "_offset")
