"""Section titles rescued from above a header. The supplier data is made up for the test."""

from pyspark.sql import Row

from tarifa.operators.workbook import WorkbookImport

CELLS = "file_id string, sheet_idx int, sheet_name string, row_idx bigint, width int, cells array<struct<kind:string,text:string,num:double>>"


def texts(*values):
    return [None if v is None else Row(kind="str", text=v, num=None) for v in values]


def test_rescued_titles_and_body_rows_come_from_one_pass(spark):
    rows = [
        ("f", 0, "Lista", 0, 3, texts("HERRAMIENTAS", None, None)),
        ("f", 0, "Lista", 1, 3, texts("Código", "Descripción", "Precio")),
        ("f", 0, "Lista", 2, 3, texts(None, None, None)),
        ("f", 0, "Lista", 3, 3, texts("A1", "Taladro", "10")),
        ("g", 0, "Hoja", 0, 2, texts("Código", "Precio")),
        ("g", 0, "Hoja", 1, 2, texts("B1", "5")),
    ]
    found = WorkbookImport(spark.createDataFrame(rows, CELLS)).union_rows
    got = [(r.file_id, r.sheet_name, r.row_idx, r.width, [c and c.text for c in r.cells]) for r in found.orderBy("file_id", "row_idx").collect()]
    assert got == [
        ("f", "Lista", 1, 3, ["HERRAMIENTAS", None, None]),
        ("f", "Lista", 3, 3, ["A1", "Taladro", "10"]),
        ("g", "Hoja", 1, 2, ["B1", "5"]),
    ]
    # Joins on a union of two joined tables stop when its parts have been cut differently.
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_one_join_places_the_rows_of_chosen_files(spark):
    """With many sheets each join moves all rows. The price lists are made up for the test."""
    rows = [(f, 0, "Lista", i, 2, [("str", a, None), ("str", b, None)]) for f in ("f", "g") for i, (a, b) in enumerate([("Código", "Precio"), ("A1", "5")])]
    found = WorkbookImport(spark.createDataFrame(rows, CELLS), files=spark.createDataFrame([("f",)], "file_id string")).union_rows
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert [(r.file_id, r.row_idx, r.cells[0].text) for r in found.collect()] == [("f", 1, "A1")]
