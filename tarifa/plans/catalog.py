"""The price-list processing job over a corpus of files, as one lazily built Spark plan.

``CatalogJob`` exposes every stage as a DataFrame, each built once per job:

    uploads -> workbook import / CSV scan -> sheets, rows -> column union -> mapping
      -> layouts -> sections (titles filled down, row numbers) -> file context
      -> consolidated values -> filters -> normalized products -> enriched products
      -> issues, duplicates, quality report, summary

Each file keeps its own layout: the mapping of source columns to fields is data (a plan per
sheet), so the Spark plan has the same shape for one file or a million. Per-file and
per-sheet side tables are small and joined back to the rows; AQE broadcasts them when their
measured size allows and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa import model
from tarifa.operators import context as ctx
from tarifa.operators import enrich, quality
from tarifa.operators.mapping import NameMatcher
from tarifa.operators.normalize import FieldRule, normalize_products
from tarifa.operators.ordered import ordered_scan
from tarifa.operators.sections import field_value, helper_cells, is_title_row, keep_flags, sheet_layouts, title_candidate
from tarifa.operators.workbook import WorkbookImport, column_union, import_rows
from tarifa.sources.catalogs import distinct_uploads, route_uploads
from tarifa.sources.csv import CsvScan
from tarifa.sources.tables import CatalogTables
from tarifa.session import stored

SHEET_KEY = ["file_id", "sheet_idx"]
ROW_KEY = ["file_id", "sheet_idx", "row_idx"]


class CatalogJob:
    """All stages of the processing job over the tables of one catalog folder.

    - ``formats``: which inputs to process ('xlsx' workbooks, 'csv' uploads).
    - ``upload_log``: when true, only files the upload log accepts are processed; when
      false, every file present in the workbook and CSV tables is.
    - ``threshold``: fuzzy mapping threshold (0..1).
    - ``headers``: optional replacement header rows per sheet (file_id, sheet_idx,
      header_row), e.g. from the layout-profiling strategy.
    - ``labels``: optional category labels (category, categoria_razonada, linea_producto,
      confianza), e.g. parsed classifier replies; default is the keyword labelling.
    """

    def __init__(
        self,
        tables: CatalogTables,
        formats: tuple[str, ...] = ("xlsx", "csv"),
        upload_log: bool = True,
        threshold: float = model.FUZZY_THRESHOLD,
        headers: DataFrame | None = None,
        brands: list[str] | None = None,
        labels: DataFrame | None = None,
        rules: dict[str, FieldRule] | None = None,
    ):
        self.t = tables
        self.formats = formats
        self.upload_log = upload_log
        self.threshold = threshold
        self.header_override = headers
        self.brands = brands
        self._labels = labels
        self.rules = rules

    # Inputs -----------------------------------------------------------------------------

    @cached_property
    def uploads(self) -> DataFrame:
        return route_uploads(self.t.catalog_files)

    @cached_property
    def accepted(self) -> DataFrame:
        """Distinct accepted file ids with their format."""
        return stored(self.uploads.filter("accepted").select("file_id", "format").dropDuplicates(["file_id"]))

    @cached_property
    def accepted_uploads(self) -> DataFrame:
        """The log entry of every accepted upload: the versions of the price lists."""
        return distinct_uploads(self.t.catalog_files).join(self.accepted.select("file_id"), "file_id", "left_semi")

    def _files_of(self, fmt: str) -> DataFrame | None:
        """The accepted files of a format; None stands for every file present."""
        return self.accepted.filter(F.col("format") == fmt).select("file_id") if self.upload_log else None

    @cached_property
    def workbook(self) -> WorkbookImport:
        return WorkbookImport(self.t.sheet_rows, headers=self.header_override, files=self._files_of("xlsx"))

    @cached_property
    def csv(self) -> CsvScan:
        files = self._files_of("csv")
        return CsvScan(self.t.csv_lines if files is None else self.t.csv_lines.join(files, "file_id", "left_semi"))

    @cached_property
    def _csv_frame(self) -> tuple[DataFrame, DataFrame]:
        return self.csv.frame()

    @cached_property
    def files(self) -> DataFrame:
        """Files the job reports on: accepted uploads (or every file present)."""
        if self.upload_log:
            return self.accepted.filter(F.col("format").isin(*self.formats)).select("file_id")
        parts = []
        if "xlsx" in self.formats:
            parts.append(self.t.sheet_rows.select("file_id"))
        if "csv" in self.formats:
            parts.append(self.t.csv_lines.select("file_id"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()

    # Import -----------------------------------------------------------------------------

    @cached_property
    def sheets(self) -> DataFrame:
        """Successfully imported sheets: file_id, sheet_idx, sheet_name, width, names, is_workbook."""
        parts = []
        if "xlsx" in self.formats:
            wb = self.workbook.good_sheets.select(*SHEET_KEY, "sheet_name", "width", "names", F.lit(True).alias("is_workbook"))
            parts.append(wb)
        if "csv" in self.formats:
            cs = self._csv_frame[1].select(*SHEET_KEY, "sheet_name", "width", "names", F.lit(False).alias("is_workbook"))
            parts.append(cs)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return stored(out)

    @cached_property
    def rows(self) -> DataFrame:
        """Union rows with the layout of their sheet: rescued title rows and body rows of
        workbooks, data lines of CSV files. One join brings all that is known of a sheet: when
        there are too many sheets to send to every task, a join moves all rows."""
        layouts = self.layouts.drop("col_pos")
        cols = [*ROW_KEY, "sheet_name", "width", "cells", "filled", "from_workbook"]
        lines = lambda: self._csv_frame[0].select("*", F.lit(1).alias("filled"), F.lit(False).alias("from_workbook")).select(*cols)
        if "xlsx" not in self.formats:
            return lines().join(layouts, SHEET_KEY)
        rows = self.workbook.filled_rows.withColumn("from_workbook", F.lit(True)).select(*cols)
        sheets = layouts.filter("is_workbook").join(self.workbook.placements, SHEET_KEY)
        if "csv" in self.formats:
            rows = rows.unionByName(lines())
            sheets = sheets.unionByName(layouts.filter("NOT is_workbook"), allowMissingColumns=True)
        own = F.when(F.col("from_workbook"), F.col("is_workbook")).otherwise(~F.col("is_workbook"))
        return import_rows(rows.join(sheets, SHEET_KEY).filter(own), *[c for c in layouts.columns if c not in SHEET_KEY])

    @cached_property
    def union(self) -> DataFrame:
        """Distinct column names per file with their union position."""
        return stored(column_union(self.sheets))

    # Mapping ----------------------------------------------------------------------------

    @cached_property
    def matcher(self) -> NameMatcher:
        return NameMatcher(self.t.field_aliases, self.threshold)

    @cached_property
    def mapped_names(self) -> DataFrame:
        """Source names plus the helper columns (sheet name for workbooks, inherited title)."""
        src = self.union.select("file_id", "name", "union_pos", F.lit(None).cast("string").alias("helper"))
        per_file = self.sheets.groupBy("file_id").agg(F.bool_or("is_workbook").alias("wb")).join(
            self.union.groupBy("file_id").agg(F.count("*").cast("int").alias("w")), "file_id", "left"
        )
        w = F.coalesce(F.col("w"), F.lit(0))
        sheet = per_file.filter("wb").select("file_id", F.lit(model.SHEET_COLUMN).alias("name"), w.alias("union_pos"), F.lit("sheet").alias("helper"))
        title = per_file.select("file_id", F.lit(model.TITLE_COLUMN).alias("name"), (w + 1).alias("union_pos"), F.lit("title").alias("helper"))
        return src.unionByName(sheet).unionByName(title)

    @cached_property
    def mapping(self) -> DataFrame:
        """Every mapped column: file_id, name, union_pos, helper, exact_field, field,
        confidence, and the best below-threshold candidate."""
        return stored(self.matcher.map_names(self.mapped_names))

    @cached_property
    def layouts(self) -> DataFrame:
        return stored(sheet_layouts(self.sheets, self.union, self.mapping))

    # Sections, row numbers, consolidation -----------------------------------------------

    @cached_property
    def scanned(self) -> DataFrame:
        """Union rows with title detection, the inherited title, the row ordinal among
        non-title rows (``ord``) and the product number among kept rows (``row``)."""
        d = self.rows
        no_title = F.lit(None).cast("string")
        d = d.select(
            "*",
            title_candidate(F.col("cells"), F.col("lead")).alias("cand"),
            helper_cells(F.col("cells"), F.col("layout_sheet_name"), F.col("is_workbook"), no_title).alias("_pre_cells"),
        )
        d = d.select(
            "*",
            is_title_row(F.col("cells"), F.col("n_cols"), F.col("is_workbook"), F.col("cand")).alias("is_title"),
            *[field_value(F.col("plan"), F.col("_pre_cells"), f).alias(f"_{f}") for f in ("codigo", "descripcion", "precio_lista")],
        )
        flags = keep_flags(F.col("_codigo"), F.col("_descripcion"), F.col("_precio_lista"), F.col("has_code"), F.col("has_desc"), F.col("has_price"))
        d = d.select("*", F.when(F.col("is_title"), F.col("cand")).alias("title"), *[c.alias(n) for n, c in flags.items()])
        d = d.withColumn("keep", F.col("keep_identified") & F.col("keep_priced") & F.col("keep_not_header"))
        # Layouts belong to sheets and would be sorted and stored with every row.
        d = d.select(*ROW_KEY, "cells", "layout_sheet_name", "is_workbook", "is_title", "title", *flags, "keep")
        return ordered_scan(
            d,
            fill="title",
            counts={"ord": ~F.col("is_title"), "row": ~F.col("is_title") & F.col("keep")},
            fill_out="categoria_heredada",
        )

    @cached_property
    def sections(self) -> DataFrame:
        """Non-title union rows with the inherited title, their row ordinal (``ord``),
        product number (``row``), filter flags and all cells (source cells, sheet-name cell,
        title cell). Per-sheet layout columns are left out and joined back where needed."""
        d = self.scanned.filter(~F.col("is_title"))
        all_cells = helper_cells(F.col("cells"), F.col("layout_sheet_name"), F.col("is_workbook"), F.col("categoria_heredada"))
        return d.select(
            *ROW_KEY, "ord", "row", "keep", "keep_identified", "keep_priced", "keep_not_header", "categoria_heredada", all_cells.alias("all_cells")
        )

    @cached_property
    def title_rows(self) -> DataFrame:
        """Rows taken as section titles (dropped from the products), for audit."""
        return self.scanned.filter("is_title").select(*ROW_KEY, "title")

    @cached_property
    def section_fill(self) -> DataFrame:
        return self.sections.select(*ROW_KEY, "categoria_heredada")

    @cached_property
    def context_rows(self) -> DataFrame:
        positions = self.layouts.select(*SHEET_KEY, "col_pos")
        return self.sections.join(positions, SHEET_KEY).select("file_id", "ord", "all_cells", "col_pos")

    @cached_property
    def imported_files(self) -> DataFrame:
        return self.sheets.select("file_id").distinct()

    @cached_property
    def currency(self) -> DataFrame:
        return stored(ctx.file_currency(self.sections, self.layouts.select(*SHEET_KEY, "col_pos"), self.imported_files))

    @cached_property
    def default_unit(self) -> DataFrame:
        return ctx.file_unit(self.context_rows, self.imported_files)

    @cached_property
    def consolidated_rows(self) -> DataFrame:
        """Every section row with ``c_<field>``: the consolidated cell of each taxonomy field."""
        return self._consolidated(self.layouts.select(*SHEET_KEY, "plan"))

    def _consolidated(self, plans: DataFrame, *keep: str) -> DataFrame:
        """Section rows with their consolidated cells and the columns ``keep`` of ``plans``."""
        cells = [field_value(F.col("plan"), F.col("all_cells"), f).alias(f"c_{f}") for f in model.FIELD_NAMES]
        return self.sections.join(plans, SHEET_KEY).select(*ROW_KEY, "row", "keep", *keep, *cells)

    @cached_property
    def consolidated(self) -> DataFrame:
        """One row per (section row, field) with a value: the winning cell."""
        entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"c_{f}").alias("cell")) for f in model.FIELD_NAMES])
        d = self.consolidated_rows.select(*ROW_KEY, F.inline(entries))
        return d.filter(F.col("cell").isNotNull()).select(*ROW_KEY, "field", "cell.kind", "cell.text", "cell.num")

    @cached_property
    def kept(self) -> DataFrame:
        """Products before normalization: kept section rows with their number, cells and the
        currency of their file, which comes with the plan of their sheet."""
        plans = self.layouts.select(*SHEET_KEY, "plan").join(self.currency, "file_id", "left")
        return self._consolidated(plans, "currency").filter("keep").drop("keep")

    # Products ---------------------------------------------------------------------------

    @cached_property
    def normalized(self) -> DataFrame:
        """Normalized products; stored, since categories, rules and products all read them."""
        return stored(normalize_products(self.kept, self.brands, rules=self.rules))

    @cached_property
    def categories(self) -> DataFrame:
        """Per distinct stripped category ``c`` of the products: the rule split and the key
        used to look up labels."""
        c = F.col("categoria")
        cats = self.normalized.filter(c.isNotNull() & (c != "")).select(F.col("categoria").alias("c")).distinct()
        ruled = enrich.rule_labels(cats, self.t.line_rules)
        matched = F.col("keyword").isNotNull()
        split = ruled.select(
            "c",
            F.when(matched & (F.col("rest") != ""), F.col("rest")).otherwise(F.col("c")).alias("rule_categoria"),
            F.when(matched, F.col("keyword")).alias("rule_linea"),
        )
        return stored(split.withColumn("key", enrich.category_key("rule_categoria")))

    @cached_property
    def rule_categorized(self) -> DataFrame:
        """Products with a category after the rules: file_id, row, categoria, linea_producto,
        confianza_ia (1.0)."""
        c = F.col("categoria")
        return self.normalized.filter(c.isNotNull() & (c != "")).join(
            self.categories.withColumnRenamed("c", "categoria"), "categoria"
        ).select("file_id", "row", F.col("rule_categoria").alias("categoria"), F.col("rule_linea").alias("linea_producto"), F.lit(1.0).alias("confianza_ia"))

    @cached_property
    def categorized(self) -> DataFrame:
        """All products after the rules and before any label: file_id, row, categoria,
        linea_producto, confianza_ia (1.0, null without a category)."""
        ruled = self.normalized.select("file_id", "row", "categoria", "linea_producto").join(
            self.categories.select(F.col("c").alias("categoria"), "rule_categoria", "rule_linea"), "categoria", "left"
        )
        has = F.col("rule_categoria").isNotNull()
        return ruled.select(
            "file_id",
            "row",
            F.coalesce("rule_categoria", "categoria").alias("categoria"),
            F.when(has, F.col("rule_linea")).otherwise(F.col("linea_producto")).alias("linea_producto"),
            F.when(has, F.lit(1.0)).alias("confianza_ia"),
        )

    @cached_property
    def batches(self) -> DataFrame:
        keys = self.categories.select(F.col("key").alias("categoria"))
        return enrich.category_batches(keys)

    @cached_property
    def labels(self) -> DataFrame:
        if self._labels is not None:
            return self._labels
        return enrich.keyword_labels(self.categories.select(F.col("key").alias("category")).distinct())

    @cached_property
    def products(self) -> DataFrame:
        """The processed products: normalized fields with categoria, linea_producto and
        confianza_ia from the rules and the labels. One join with a table of distinct
        categories carries both steps."""
        lab = self.labels.select(
            F.col("category").alias("key"),
            F.col("categoria_razonada").alias("_cat"),
            F.col("linea_producto").alias("_line"),
            F.col("confianza").alias("_conf"),
            F.lit(True).alias("_labelled"),
        )
        per_cat = self.categories.join(lab, "key", "left")
        labelled = F.coalesce("_labelled", F.lit(False))

        def present(name: str):
            return F.col(name).isNotNull() & (F.col(name) != "")

        per_cat = stored(per_cat.select(
            F.col("c").alias("categoria"),
            F.when(labelled & present("_cat"), F.col("_cat")).otherwise(F.col("rule_categoria")).alias("_new_cat"),
            F.when(labelled & present("_line"), F.col("_line")).otherwise(F.col("rule_linea")).alias("_new_line"),
            F.when(labelled, F.col("_conf")).otherwise(F.lit(0.0)).alias("_new_conf"),
            F.lit(True).alias("_has_cat"),
        ))
        joined = self.normalized.join(per_cat, "categoria", "left")
        has = F.coalesce("_has_cat", F.lit(False))
        cols = []
        for name in model.FIELD_NAMES:
            if name == "categoria":
                cols.append(F.when(has, F.col("_new_cat")).otherwise(F.col("categoria")).alias(name))
            elif name == "linea_producto":
                cols.append(F.when(has, F.col("_new_line")).otherwise(F.col("linea_producto")).alias(name))
            else:
                cols.append(F.col(name))
        conf = F.when(has, F.col("_new_conf")).cast("double").alias("confianza_ia")
        return joined.select("file_id", "row", *cols, conf)

    # Quality ----------------------------------------------------------------------------

    @cached_property
    def issues(self) -> DataFrame:
        return quality.row_issues(self.products)

    @cached_property
    def duplicates(self) -> DataFrame:
        return quality.duplicate_codes(self.products)

    @cached_property
    def report(self) -> DataFrame:
        return quality.quality_report(self.files, self.products, self.issues)

    @cached_property
    def summary(self) -> DataFrame:
        return quality.catalog_summary(self.report, self.issues, self.duplicates)

    @cached_property
    def mapping_report(self) -> DataFrame:
        m = self.mapping
        return m.groupBy("file_id").agg(
            F.count("*").alias("total_columns"),
            F.count_if(F.col("field").isNotNull()).alias("mapped_columns"),
            F.avg(F.when(F.col("field").isNotNull(), F.col("confidence"))).alias("_avg"),
        ).select(
            "file_id",
            "total_columns",
            "mapped_columns",
            (F.col("total_columns") - F.col("mapped_columns")).alias("unmapped_columns"),
            F.coalesce("_avg", F.lit(0.0)).alias("avg_confidence"),
        )

    @cached_property
    def mapping_audit(self) -> DataFrame:
        """Every source column with its target field and confidence as a percentage."""
        title = F.col("helper") == "title"
        field = F.when(title, F.lit("categoria")).otherwise(F.col("field"))
        conf = F.when(title, F.lit(1.0)).otherwise(F.col("confidence"))
        return self.mapping.select(
            "file_id",
            "union_pos",
            F.col("name").alias("source_column"),
            F.coalesce(field, F.lit(model.UNMAPPED_LABEL)).alias("target_field"),
            F.concat(F.rint(conf * 100).cast("bigint").cast("string"), F.lit("%")).alias("confidence_pct"),
        )
