"""Named jobs over a catalog folder: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet dataset per input table (see ``tarifa.sources.tables``). Each
job builds only the stages it needs from a ``CatalogJob``; nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa import model
from tarifa.functions import values
from tarifa.functions.cells import cell_string
from tarifa.functions.text import clean_text, clean_text_columns
from tarifa.operators import enrich, quality
from tarifa.operators.workbook import WorkbookImport, sheet_inventory
from tarifa.plans import merged, results
from tarifa.plans.catalog import CatalogJob
from tarifa.sources.catalogs import latest_versions, route_uploads
from tarifa.sources import xlsx
from tarifa.sources.csv import CsvScan
from tarifa.sources.tables import CatalogTables
from tarifa.session import shared_folder

SHEET_KEY = ["file_id", "sheet_idx"]


def _tables(spark: SparkSession, folder: str) -> CatalogTables:
    return CatalogTables(spark, folder)


def _workbook_job(spark: SparkSession, folder: str) -> CatalogJob:
    """Workbooks present in the scanned rows, without consulting the upload log."""
    return CatalogJob(_tables(spark, folder), formats=("xlsx",), upload_log=False)


def _full_job(spark: SparkSession, folder: str) -> CatalogJob:
    """Every accepted upload, workbooks and CSV files."""
    return CatalogJob(_tables(spark, folder))


# Sources -------------------------------------------------------------------------------


def scan_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload once, routed by extension; unsupported formats carry an error."""
    return route_uploads(_tables(spark, folder).catalog_files)


def latest_catalog_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current upload of every (supplier, file name), merged into a stored table."""
    table = merged.current_catalog(spark, f"{shared_folder(spark)}/current-catalog-{uuid.uuid4().hex}")
    return merged.merged(table, _tables(spark, folder).catalog_files)


def read_xlsx_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell with a value of the XLSX files in ``workbook_files``. The rows are stored as a
    table that imports read like scanned workbooks, next to the reasons for unreadable files."""
    path = f"{shared_folder(spark)}/workbooks-{uuid.uuid4().hex}"
    xlsx.store_workbooks(spark.read.parquet(f"{folder}/workbook_files.parquet"), path)
    cells = CatalogTables(spark, path).sheet_rows.select("*", F.posexplode("cells").alias("col_idx", "cell")).filter("cell is not null")
    return cells.select(F.col("file_id").cast("bigint").alias("workbook_id"), "sheet_idx", "sheet_name", "row_idx", "col_idx", "cell.*")


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: rows, filled rows, cells, width and the filled row range."""
    return sheet_inventory(_tables(spark, folder).sheet_rows)


# Import --------------------------------------------------------------------------------


def header_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Header row and score of every sheet that has a value."""
    wb = WorkbookImport(_tables(spark, folder).sheet_rows)
    return wb.header_detection


def header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean column names per header cell."""
    wb = WorkbookImport(_tables(spark, folder).sheet_rows)
    h = wb.header_cells
    z = F.arrays_zip("raw_names", "names")
    return h.select(*SHEET_KEY, F.posexplode(z).alias("col_idx", "z")).select(
        *SHEET_KEY, F.col("col_idx").cast("int").alias("col_idx"), F.col("z.raw_names").alias("raw_name"), F.col("z.names").alias("name")
    )


def sheet_body(spark: SparkSession, folder: str) -> DataFrame:
    """Rows below each sheet's header holding at least one value."""
    wb = WorkbookImport(_tables(spark, folder).sheet_rows)
    return wb.body.select(*SHEET_KEY, "row_idx", "width", "cells")


def orphan_title(spark: SparkSession, folder: str) -> DataFrame:
    """The last column-0 title above each sheet's header."""
    wb = WorkbookImport(_tables(spark, folder).sheet_rows)
    return wb.orphan_titles.select(*SHEET_KEY, "title_row", "title")


def sheet_union(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column names per file with their first appearance and position."""
    return _workbook_job(spark, folder).union


def import_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet of accepted workbooks: outcome, header position, body size, file totals."""
    t = _tables(spark, folder)
    job = CatalogJob(t, formats=("xlsx",))
    return job.workbook.file_report(job.accepted.filter(F.col("format") == "xlsx").select("file_id"))


def import_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Body cells of every successfully imported sheet of accepted workbooks, with names."""
    job = CatalogJob(_tables(spark, folder), formats=("xlsx",))
    return job.workbook.imported_cells


def section_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Non-title rows with the section title they inherit."""
    return _workbook_job(spark, folder).section_fill


# Context and mapping -------------------------------------------------------------------


def file_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Currency per workbook file."""
    return _workbook_job(spark, folder).currency


def file_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Default sale unit per workbook file."""
    return _workbook_job(spark, folder).default_unit


def map_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact synonym match of every source column name."""
    job = _workbook_job(spark, folder)
    m = job.matcher.exact(job.union.select("file_id", "name", "union_pos"))
    return m.select(
        "file_id", "name", "union_pos", F.col("exact_field").alias("field"), F.when(F.col("exact_field").isNotNull(), F.lit(1.0)).alias("confidence")
    )


def map_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Best fuzzy synonym of source column names without an exact match."""
    job = _workbook_job(spark, folder)
    m = job.mapping.filter(F.col("helper").isNull() & F.col("exact_field").isNull())
    return m.select("file_id", "name", "union_pos", "field", "confidence")


def mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: total, mapped and unmapped columns and mean confidence."""
    return _workbook_job(spark, folder).mapping_report


def consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """The winning cell per section row and field."""
    return _workbook_job(spark, folder).consolidated


def _kept_rows(spark: SparkSession, folder: str, flag: str) -> DataFrame:
    job = _workbook_job(spark, folder)
    return job.sections.filter(F.col(flag)).select("file_id", "sheet_idx", "row_idx")


def drop_unidentified(spark: SparkSession, folder: str) -> DataFrame:
    """Section rows that have a code or a description (in files mapping a code)."""
    return _kept_rows(spark, folder, "keep_identified")


def drop_unpriced(spark: SparkSession, folder: str) -> DataFrame:
    """Section rows that have a code or a list price (in files mapping both)."""
    return _kept_rows(spark, folder, "keep_priced")


def drop_repeated_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Section rows whose code cell is not a repeated header word."""
    return _kept_rows(spark, folder, "keep_not_header")


# Products ------------------------------------------------------------------------------


def normalize_products(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical product rows of the scanned workbooks."""
    return _workbook_job(spark, folder).normalized


def _product_column(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _workbook_job(spark, folder).normalized.select("file_id", "row", name)


def norm_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Product currency from a short currency cell, else the file currency."""
    return _product_column(spark, folder, "moneda")


def infer_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Product brand, filled from the sheet name when missing."""
    return _product_column(spark, folder, "marca")


def synthesize_name(spark: SparkSession, folder: str) -> DataFrame:
    """Product name, synthesized when missing."""
    return _product_column(spark, folder, "nombre_articulo")


def process_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Processed, enriched products of every accepted upload."""
    return _full_job(spark, folder).products


def row_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Broken validation rules per product."""
    return _full_job(spark, folder).issues


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per accepted file."""
    return _full_job(spark, folder).report


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of filled values per file and field."""
    return quality.completeness(_full_job(spark, folder).products)


def duplicate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated codes per file with their first row."""
    return _full_job(spark, folder).duplicates


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary line per accepted file."""
    return _full_job(spark, folder).summary


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 products per file, key columns."""
    p = _full_job(spark, folder).products
    cols = ["codigo", "nombre_articulo", "precio_lista", "marca", "modelo", "categoria", "linea_producto", "confianza_ia"]
    return p.filter(F.col("row") <= 20).select("file_id", "row", *cols)


def round_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Products with the four prices rounded to cents."""
    p = _full_job(spark, folder).products
    return p.select("file_id", "row", *[quality.round_cents(c).alias(c) for c in model.PRICE_FIELDS])


def cell_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct scanned cell values (kind, text, num); null cells are one row of nulls."""
    rows = _tables(spark, folder).sheet_rows
    cells = rows.select(F.explode("cells").alias("c")).select("c.kind", "c.text", "c.num")
    return cells.distinct()



# Per distinct cell value ---------------------------------------------------------------


def _distinct_cells(spark: SparkSession, folder: str, with_null: bool = False) -> DataFrame:
    cells = cell_values(spark, folder)
    if with_null:
        return cells
    return cells.filter(F.col("kind").isNotNull() | F.col("text").isNotNull() | F.col("num").isNotNull())


def _cell_struct() -> F.Column:
    return F.when(F.col("kind").isNotNull(), F.struct("kind", "text", "num"))


def _per_cell(spark: SparkSession, folder: str, name: str, fn) -> DataFrame:
    cells = _distinct_cells(spark, folder)
    return cells.select("kind", "text", "num", fn(_cell_struct()).alias(name))


def norm_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of every distinct cell value."""
    cells = _distinct_cells(spark, folder).withColumn("_s", cell_string(_cell_struct()))
    return clean_text_columns(cells, {"clean": "_s"}).select("kind", "text", "num", "clean")


def norm_code(spark: SparkSession, folder: str) -> DataFrame:
    """Product-code form of every distinct cell value."""
    return _per_cell(spark, folder, "codigo", values.norm_code)


def norm_ean(spark: SparkSession, folder: str) -> DataFrame:
    """Barcode digits of every distinct cell value."""
    return _per_cell(spark, folder, "ean", values.norm_ean)


def norm_price(spark: SparkSession, folder: str) -> DataFrame:
    """Price amount of every distinct cell value."""
    return _per_cell(spark, folder, "amount", values.norm_price)


def norm_vat(spark: SparkSession, folder: str) -> DataFrame:
    """VAT fraction of every distinct cell value."""
    return _per_cell(spark, folder, "iva", values.norm_vat)


def norm_sale_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Sale unit of every distinct cell value read as a description."""
    return _per_cell(spark, folder, "unidad_medida", values.norm_sale_unit)


def norm_price_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Price-basis form of every distinct cell value."""
    return _per_cell(spark, folder, "unidad_precio", values.norm_price_basis)


def norm_box_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Units-per-box form of every distinct cell value."""
    return _per_cell(spark, folder, "cantidad_por_caja", values.norm_box_quantity)


def ean_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Check-digit test of every distinct barcode found in the cells."""
    eans = _per_cell(spark, folder, "ean", values.norm_ean).select("ean").filter(F.col("ean").isNotNull()).distinct()
    return eans.select("ean", values.ean_valid(F.col("ean")).alias("valid"))


# CSV and styles ------------------------------------------------------------------------


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty fields of every CSV data line with their header names."""
    return CsvScan(_tables(spark, folder).csv_lines).values()


def csv_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Dialect, encoding marks and line counts per CSV upload."""
    return CsvScan(_tables(spark, folder).csv_lines).profile()


# Layout profiling ----------------------------------------------------------------------


# Enrichment ----------------------------------------------------------------------------


def rule_categorize(spark: SparkSession, folder: str) -> DataFrame:
    """Rule split of every product category."""
    return _workbook_job(spark, folder).rule_categorized


def category_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories numbered into classifier batches."""
    return _workbook_job(spark, folder).batches


def keyword_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword labels of every batched category."""
    return _workbook_job(spark, folder).labels


def apply_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Category, line and confidence of every product after enrichment."""
    return _workbook_job(spark, folder).products.select("file_id", "row", "categoria", "linea_producto", "confianza_ia")


def classify_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of the keyword classifier to every category batch."""
    batches = _workbook_job(spark, folder).batches
    return enrich.classify_batches(batches, enrich.keyword_classifier())


def parse_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Labels per requested category of the latest recorded reply of each batch."""
    labels, _ = enrich.parse_replies(_tables(spark, folder).classifier_replies)
    return labels


def classify_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with the category and line that the recorded classifier replies give it.
    Categories of failed batches keep the values of the rules."""
    job = _full_job(spark, folder)
    labels = enrich.labels_from_replies(job.t.classifier_replies)
    return enrich.apply_enrichment(job.categorized, labels, carry=("batch_id",))


def resume_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories without an answer from the classifier, in batches to send next."""
    job = _full_job(spark, folder)
    categories = job.categories.select(F.col("key").alias("category")).distinct()
    return enrich.pending_batches(categories, job.t.classifier_replies)


# Quality and reports -------------------------------------------------------------------


def product_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-record check of every product, stamped with the current time."""
    return quality.product_contract(_full_job(spark, folder).products, F.current_timestamp())


def mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Source column, target field and confidence percentage per file."""
    return _full_job(spark, folder).mapping_audit.drop("union_pos")


def publish_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the results of a run in a new shared folder; per file, the rows stored."""
    return results.publish(_full_job(spark, folder), f"{shared_folder(spark)}/published-{uuid.uuid4().hex}")


# Corpus analytics ----------------------------------------------------------------------


def _current_files(job: CatalogJob) -> DataFrame:
    latest = latest_versions(job.t.catalog_files)
    return latest.join(job.accepted.select("file_id"), "file_id", "left_semi").select("file_id", "supplier_id")


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's list prices per price list, as periods of validity in a stored table."""
    job = _full_job(spark, folder)
    table = merged.price_history(spark, f"{shared_folder(spark)}/price-history-{uuid.uuid4().hex}")
    return merged.merged(table, merged.history_facts(job.products, job.accepted_uploads))


def supplier_product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Current record per supplier and product code, merged into a stored table."""
    job = _full_job(spark, folder)
    table = merged.product_master(spark, f"{shared_folder(spark)}/product-master-{uuid.uuid4().hex}")
    return merged.merged(table, merged.master_facts(job.products, job.t.catalog_files))
