"""Block-wise scans and range ranks against plain Python on small, skewed inputs."""

import random

from pyspark.sql import functions as F

from tarifa.operators.ordered import ordered_scan, rank_by_range


def test_ordered_scan_small_blocks(spark):
    rng = random.Random(7)
    rows = []
    for f in ["a", "b"]:
        for sheet in range(3):
            for r in range(rng.randint(0, 40)):
                title = f"t{r}" if rng.random() < 0.1 else None
                rows.append((f, sheet, r, title, rng.random() < 0.7))
    df = spark.createDataFrame(rows, "file_id string, sheet_idx int, row_idx long, title string, flag boolean")
    scan = ordered_scan(df, fill="title", counts={"n": "flag"}, block_rows=4)
    # Steps that read the scan don't join its rows with their blocks again.
    assert "Join" not in scan._jdf.queryExecution().optimizedPlan().toString()
    out = scan.orderBy("file_id", "sheet_idx", "row_idx").collect()
    expect = {}
    for f in ["a", "b"]:
        last, count = None, 0
        for row in sorted([r for r in rows if r[0] == f], key=lambda r: (r[1], r[2])):
            last = row[3] if row[3] is not None else last
            count += 1 if row[4] else 0
            expect[(f, row[1], row[2])] = (last, count)
    got = {(r.file_id, r.sheet_idx, r.row_idx): (r.filled, r.n) for r in out}
    assert got == expect


def test_rank_by_range_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 5)}", rng.random(), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    out = rank_by_range(df, ["g"], ["v", "id"], num_partitions=7).collect()
    expect = {}
    for g in {r[0] for r in rows}:
        for k, row in enumerate(sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2])), 1):
            expect[row[2]] = k
    assert {r.id: r.rank for r in out} == expect


def test_rank_by_range_global(spark):
    df = spark.createDataFrame([(c,) for c in ["b", "a", "d", "c", "é", "A"]], "c string")
    out = rank_by_range(df, [], ["c"], out="pos", num_partitions=3)
    assert [r.c for r in out.orderBy("pos").collect()] == sorted(["b", "a", "d", "c", "é", "A"])
    assert sorted(r.pos for r in out.collect()) == list(range(1, 7))
    assert out.filter(F.col("pos").isNull()).count() == 0
