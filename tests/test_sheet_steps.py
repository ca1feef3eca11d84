"""Steps over whole sheets read and keep no more than they need. The supplier data is made up for the test."""

import pytest
from pyspark.sql import Row
from tarifa.sources import csv
from tarifa.session import stored

CELLS = "file_id string, sheet_idx int, sheet_name string, row_idx bigint, width int, cells array<struct<kind:string,text:string,num:double>>"
STYLES = "file_id string, sheet_idx int, row_idx bigint, col_idx int, bold boolean, fill_color string, border_bottom boolean, font_size double, font_color string"


def texts(*values):
    return [None if v is None else Row(kind="str", text=v, num=None) for v in values]


def test_csv_lines_are_not_split_again_for_every_field(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(csv, "stored", lambda df: kept.append(df) or stored(df))
    lines = [("f", 1, "Código;Precio;Stock"), ("f", 2, "A1;10.5;"), ("f", 3, "007;7"), ("f", 4, '"A;3";8;NA')]
    rows, _ = csv.CsvScan(spark.createDataFrame(lines, "file_id string, line_no long, line string")).frame()
    got = [[c and (c.text if c.kind == "str" else c.num) for c in r.cells] for r in rows.orderBy("row_idx").collect()]
    assert got == [["A1", 10.5, None], ["007", 7.0, None], ["A;3", 8.0, None]]
    types = next(df for df in kept if "numeric_cols" in df.columns)
    assert "size(transform(" not in types._jdf.queryExecution().optimizedPlan().toString()
