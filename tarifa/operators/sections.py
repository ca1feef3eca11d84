"""Section titles, column layout per sheet, and consolidation of rival columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa import model
from tarifa.functions.cells import CELL_SCHEMA, cell_string, is_blank, non_null_count, str_cell, strip

SHEET_KEY = ["file_id", "sheet_idx"]


def pad_cells(cells: Column, width: Column) -> Column:
    """Exactly ``width`` cells: extra cells cut, missing ones empty."""
    return F.concat(
        F.slice(cells, 1, F.greatest(width, F.lit(0))),
        F.array_repeat(F.lit(None).cast(CELL_SCHEMA), F.greatest(width - F.size(cells), F.lit(0))),
    )


def sheet_columns(sheets: DataFrame) -> DataFrame:
    """One row per (sheet, column position) with its name."""
    return sheets.select(*SHEET_KEY, F.posexplode("names").alias("col_idx", "name")).withColumn("col_idx", F.col("col_idx").cast("int"))


def sheet_layouts(sheets: DataFrame, union: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per sheet: the file's column count ``n_cols``; the positions of the file's first
    three columns in this sheet (``lead``); the union position of every cell including the
    two helper cells (``col_pos``: sheet name at ``width``, inherited title at
    ``width + 1``); and, per field, the cell positions to coalesce in order of confidence
    then union position (``plan``).

    ``mapping`` has file_id, name, union_pos, helper ('sheet', 'title' or null), field and
    confidence. The title helper is forced to categoria at 1.0 here.
    """
    cols = sheet_columns(sheets).join(union.select("file_id", "name", "union_pos"), ["file_id", "name"])
    n_cols = union.groupBy("file_id").agg(F.count("*").cast("int").alias("n_cols"))
    pos = cols.groupBy(*SHEET_KEY).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("col_idx", "union_pos"))), lambda x: x["union_pos"]).alias("src_pos"),
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("union_pos") < 3, F.struct("union_pos", "col_idx")))),
            lambda x: x["col_idx"],
        ).alias("lead"),
    )
    source_map = mapping.filter(F.col("helper").isNull() & F.col("field").isNotNull())
    src = cols.join(source_map.select("file_id", "name", "field", "confidence"), ["file_id", "name"]).select(
        *SHEET_KEY, "field", "confidence", "union_pos", "col_idx"
    )
    s = sheets.join(n_cols, "file_id")
    helper_map = mapping.filter(F.col("helper") == "sheet").select("file_id", F.col("field").alias("h_field"), F.col("confidence").alias("h_conf"))
    sheet_helper = (
        s.filter("is_workbook")
        .join(helper_map, "file_id")
        .filter(F.col("h_field").isNotNull())
        .select(*SHEET_KEY, F.col("h_field").alias("field"), F.col("h_conf").alias("confidence"), F.col("n_cols").alias("union_pos"), F.col("width").alias("col_idx"))
    )
    title_helper = s.select(
        *SHEET_KEY, F.lit("categoria").alias("field"), F.lit(1.0).alias("confidence"), (F.col("n_cols") + 1).alias("union_pos"), (F.col("width") + 1).alias("col_idx")
    )
    entries = src.unionByName(sheet_helper).unionByName(title_helper)
    per_field = entries.groupBy(*SHEET_KEY, "field").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct((-F.col("confidence")).alias("c"), F.col("union_pos").alias("u"), F.col("col_idx").alias("i")))),
            lambda x: x["i"],
        ).alias("idxs")
    )
    plan = per_field.groupBy(*SHEET_KEY).agg(F.map_from_entries(F.collect_list(F.struct("field", "idxs"))).alias("plan"))
    flags = mapping.groupBy("file_id").agg(
        F.bool_or(F.col("field") == "codigo").alias("has_code"),
        F.bool_or(F.col("field") == "descripcion").alias("has_desc"),
        F.bool_or(F.col("field") == "precio_lista").alias("has_price"),
    )
    return (
        s.join(pos, SHEET_KEY, "left")
        .join(plan, SHEET_KEY, "left")
        .join(flags, "file_id", "left")
        .select(
            *SHEET_KEY,
            F.col("sheet_name").alias("layout_sheet_name"),
            F.col("width").alias("layout_width"),
            "is_workbook",
            "n_cols",
            F.coalesce("lead", F.array().cast("array<int>")).alias("lead"),
            F.concat(
                F.coalesce("src_pos", F.array().cast("array<int>")),
                F.array(F.when(F.col("is_workbook"), F.col("n_cols")), F.col("n_cols") + 1),
            ).alias("col_pos"),
            "plan",
            F.coalesce("has_code", F.lit(False)).alias("has_code"),
            F.coalesce("has_desc", F.lit(False)).alias("has_desc"),
            F.coalesce("has_price", F.lit(False)).alias("has_price"),
        )
    )


def field_value(plan: Column, cells: Column, field: str) -> Column:
    """First non-empty cell among the positions mapped to ``field``, in plan order."""
    idxs = F.try_element_at(plan, F.lit(field))
    # Most fields come from one column: read it directly; rivals need the ordered search.
    single = F.get(cells, F.get(idxs, 0))
    rivals = F.get(F.filter(F.transform(idxs, lambda i: F.get(cells, i)), lambda c: c.isNotNull()), 0)
    return F.when(F.size(idxs) == 1, single).otherwise(rivals)


def title_candidate(cells: Column, lead: Column) -> Column:
    """First non-empty stripped value among the file's first three columns."""
    # The lead holds at most three positions; no higher-order function is needed.
    vals = [F.nullif(strip(cell_string(F.get(cells, F.get(lead, k)))), F.lit("")) for k in range(3)]
    return F.coalesce(*vals)


def is_title_row(cells: Column, n_cols: Column, is_workbook: Column, title: Column) -> Column:
    """A row is a section title when at least 80% of the file's columns (helpers included)
    are empty and one of its first three columns holds a value: with k filled source cells,
    5(k+1) <= W+2 for workbooks (sheet name and title helpers) and 5k <= W+1 for CSV."""
    k = non_null_count(cells)
    filled = k + F.when(is_workbook, 1).otherwise(0)
    total = n_cols + F.when(is_workbook, 2).otherwise(1)
    return (F.lit(5) * filled <= total) & title.isNotNull()


def keep_flags(code: Column, desc: Column, price: Column, has_code: Column, has_desc: Column, has_price: Column) -> dict[str, Column]:
    """The three row filters; each is true when the row is kept."""
    code_blank = is_blank(code)
    unidentified = has_code & code_blank & (~has_desc | is_blank(desc))
    unpriced = has_code & has_price & code_blank & is_blank(price)
    code_text = F.upper(strip(cell_string(code)))
    repeated = has_code & F.coalesce(code_text.isin(*model.REPEATED_HEADER_CODES), F.lit(False))
    return {"keep_identified": ~unidentified, "keep_priced": ~unpriced, "keep_not_header": ~repeated}


def helper_cells(cells: Column, sheet_name: Column, is_workbook: Column, title: Column) -> Column:
    """Source cells followed by the sheet-name cell (workbooks) and the inherited title cell."""
    sheet_cell = F.when(is_workbook, str_cell(sheet_name))
    return F.concat(cells, F.array(sheet_cell.cast(CELL_SCHEMA), str_cell(title).cast(CELL_SCHEMA)))
