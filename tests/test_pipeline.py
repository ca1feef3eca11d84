"""The whole processing job on a small workbook built here, with odd rows.

The supplier data below is made up for the test.
"""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F
from tarifa.plans.catalog import CatalogJob
from tarifa.sources.tables import CatalogTables

ROWS_DDL = "file_id string, sheet_idx int, sheet_name string, row_idx long, width int, cells array<struct<kind:string,text:string,num:double>>"


def s(t):
    return ("str", t, None)


def n(x):
    return ("num", None, x)


def row(*cells, width=8):
    cells = list(cells) + [None] * (width - len(cells))
    return cells


SHEET = [
    row(s("Ferretería Ejemplo S.A.")),
    row(s("Lista vigente")),
    row(s("Código"), s("Descripción"), s("Precio"), s("IVA"), s("EAN"), s("Marca"), s("Modelo"), s("Rubro")),
    row(s("★★ TALADROS PROFESIONAL ★★")),
    row(n(1001.0), s("Taladro 500W"), s("$ 1.234,56"), n(21.0), s("4006381333931"), None, s("M-10")),
    row(n(1002.0), s("Taladro ★ 700W"), s("1.500,00"), s("10,5"), s("s/d"), s("Bosch")),
    row(s("Código"), s("Descripción"), s("Precio"), s("IVA"), s("EAN"), s("Marca"), s("Modelo"), s("Rubro")),
    row(),
    row(s("SIERRAS MAX")),
    row(n(1001.0), s("Sierra"), s("Consultar")),
    row(None, None, s("100")),
]


@pytest.fixture(scope="module")
def job(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="tarifa-pipeline-")
    rows = [("f1", 0, "KWB Lista", i, 8, cells) for i, cells in enumerate(SHEET)]
    spark.createDataFrame(rows, ROWS_DDL).write.parquet(f"{folder}/sheet_rows.parquet")
    ts = datetime.datetime(2026, 3, 1, 12, 0, 0)
    uploads = [(1, "f1", 5, "Sup", "lista.XLSX", "XLSX", 10, "0" * 64, ts, ts), (1, "f1", 5, "Sup", "lista.XLSX", "XLSX", 10, "0" * 64, ts, ts)]
    ddl = "upload_id long, file_id string, supplier_id long, supplier_name string, file_name string, extension string, size_bytes long, content_sha256 string, uploaded_at timestamp, received_at timestamp"
    spark.createDataFrame(uploads, ddl).write.parquet(f"{folder}/catalog_files.parquet")
    ref = f"{data_dir}/sf0.01"
    for name in ("field_aliases", "line_rules", "csv_lines", "cell_styles", "classifier_replies"):
        spark.read.parquet(f"{ref}/{name}.parquet").limit(0 if name in ("csv_lines", "cell_styles", "classifier_replies") else 1000).write.parquet(f"{folder}/{name}.parquet")
    return CatalogJob(CatalogTables(spark, folder))


def test_products(job):
    p = {r["row"]: r for r in job.products.collect()}
    assert sorted(p) == [1, 2, 3]
    assert (p[1].codigo, p[1].descripcion, p[1].precio_lista, p[1].iva, p[1].ean) == ("1001", "Taladro 500W", 1234.56, 0.21, "4006381333931")
    assert (p[1].marca, p[1].modelo, p[1].nombre_articulo) == ("KWB", "M-10", "KWB M-10")
    assert (p[1].categoria, p[1].linea_producto, p[1].confianza_ia) == ("TALADROS", "PROFESIONAL", 0.85)
    assert (p[2].codigo, p[2].descripcion, p[2].precio_lista, p[2].iva, p[2].ean, p[2].nombre_articulo) == ("1002", "Taladro 700W", 1500.0, 0.105, None, "Bosch")
    assert (p[3].codigo, p[3].precio_lista, p[3].categoria, p[3].linea_producto, p[3].hoja_origen) == ("1001", None, "SIERRAS", "MAX", "KWB Lista")
    assert all(r.unidad_medida == "un" for r in p.values())


def test_titles_and_sections(job):
    titles = sorted(r.title for r in job.title_rows.collect())
    # A row with one filled cell in the first three columns reads as a title, "100" too.
    assert titles == ["100", "Lista vigente", "SIERRAS MAX", "★★ TALADROS PROFESIONAL ★★"]


def test_scanned_rows_carry_no_layout(job):
    # The scan sorts and stores its rows; what holds for a whole sheet is kept once per sheet.
    assert not {"plan", "lead", "col_pos", "n_cols"} & set(job.scanned.columns)


def test_reports(job):
    issues = sorted((r.row, r.rule) for r in job.issues.collect())
    assert issues == [(3, "missing_price")]
    dups = [(r.row, r.code, r.previous_row) for r in job.duplicates.collect()]
    assert dups == [(3, "1001", 1)]
    summary = job.summary.first()
    assert (summary.total_rows, summary.error_rows, summary.duplicate_count) == (3, 1, 1)
    assert abs(summary.quality_score - (1 - 2 / 3)) < 1e-12


def test_mapping(job):
    m = {r.name: (r.field, r.confidence) for r in job.mapping.collect()}
    assert m["codigo"] == ("codigo", 1.0)
    assert m["rubro"] == ("categoria", 1.0)
    assert m["hoja_origen"] == ("hoja_origen", 1.0)


def test_partitioning_does_not_change_results(spark, job):
    base = sorted(tuple(r) for r in job.products.collect())
    again = CatalogJob(job.t)
    again.t._cache["sheet_rows"] = job.t.sheet_rows.repartition(5, F.rand(seed=1))
    assert sorted(tuple(r) for r in again.products.collect()) == base
