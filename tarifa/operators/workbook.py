"""Workbook table recovery: find each sheet's header, name its columns, keep its body rows,
rescue a title written above the header, and report each sheet's import outcome.

Everything works per sheet on ``sheet_rows`` (one row per scanned sheet row). The header
search only reads the first rows of each sheet; the per-sheet results are small tables that
are joined back to the rows (Spark broadcasts them when their measured size allows).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa import model
from tarifa.functions.cells import CELL_SCHEMA, cell_string, let, non_null_count, str_cell, strip
from tarifa.functions.text import header_slug
from tarifa.session import stored

SHEET_KEY = ["file_id", "sheet_idx"]
HEADER_ROW_BOUND = 128


def _contains_any(s: Column, words: list[str]) -> Column:
    return s.rlike("|".join(words))


def header_row_scores(rows: DataFrame) -> DataFrame:
    """Score each of the first rows of every sheet as a header candidate.

    With n usable cells (non-empty after stripping, not 'nan'), kw cells containing a header
    keyword, num other cells made only of digits once '.' and ',' are removed, and bonus
    points for code and price words: score = 2n/width + 5kw/n + 2(1 - num/n) + bonus
    - 2[mean length > 50]. Rows without usable cells are skipped.
    """

    def is_usable(s: Column) -> Column:
        return s.isNotNull() & (s != "") & (F.lower(s) != "nan")

    top = rows.filter(F.col("row_idx") < model.HEADER_SEARCH_ROWS)
    top = top.filter(F.exists("cells", lambda c: let(strip(cell_string(c)), is_usable)))
    usable = F.filter(F.transform("cells", lambda c: strip(cell_string(c))), is_usable)
    scored = top.select(*SHEET_KEY, "row_idx", "width", usable.alias("usable"))
    # The words that give bonus points are keywords too, and no number holds a keyword.
    named = F.filter(F.transform("usable", F.lower), lambda s: _contains_any(s, model.HEADER_KEYWORDS))
    scored = scored.select("*", named.alias("named"))
    n = F.size("usable").cast("double")
    kw = F.size("named").cast("double")
    num = F.size(F.filter("usable", lambda s: s.rlike(r"^[.,]*+\p{Nd}[\p{Nd}.,]*+$"))).cast("double")
    bonus = 3 * F.size(F.filter("named", lambda s: _contains_any(s, model.HEADER_BONUS_CODE))) + 2 * F.size(
        F.filter("named", lambda s: _contains_any(s, model.HEADER_BONUS_PRICE))
    )
    mean_len = F.aggregate("usable", F.lit(0).cast("bigint"), lambda acc, s: acc + F.length(s)) / n
    penalty = F.when(mean_len > 50, 1).otherwise(0)
    score = (n / F.col("width")) * 2 + (kw / n) * 5 + (1 - num / n) * 2 + bonus - (penalty * 2)
    return scored.select(*SHEET_KEY, "row_idx", score.cast("double").alias("score"))


def best_header(scores: DataFrame) -> DataFrame:
    """Per sheet: the earliest row with the best score; row 0 when the best is below 1."""
    best = scores.groupBy(*SHEET_KEY).agg(
        F.max_by(F.struct("row_idx", "score"), F.struct(F.col("score"), -F.col("row_idx"))).alias("b")
    )
    return best.select(
        *SHEET_KEY,
        F.when(F.col("b.score") >= 1, F.col("b.row_idx")).otherwise(F.lit(0).cast("bigint")).alias("header_row"),
        F.col("b.score").alias("score"),
    )


def unique_names(bases: Column) -> Column:
    """Left to right, a name already taken gets the first free suffix _1, _2, ... checked
    against all earlier final names (so a, a, 'a 1' give a, a_1, a_1_1)."""

    def step(acc, base):
        def free(k):
            return ~F.array_contains(acc, F.concat(base, F.lit("_"), k.cast("string")))

        suffix = F.array_min(F.filter(F.sequence(F.lit(1), F.size(acc) + 1), free))
        final = F.when(~F.array_contains(acc, base), base).otherwise(F.concat(base, F.lit("_"), suffix.cast("string")))
        return F.concat(acc, F.array(final))

    return F.aggregate(bases, F.array().cast("array<string>"), step)


def header_raw_names(cells: Column) -> Column:
    """Header cell strings, stripped, with 'nan' for empty cells."""
    return F.transform(cells, lambda c: F.coalesce(strip(cell_string(c)), F.lit("nan")))


def clean_names(raw: Column) -> Column:
    """Column names from raw header strings: slug, 'columna_<i>' for blank ones, made unique."""

    def base(s, i):
        generic = F.concat(F.lit("columna_"), i.cast("string"))
        blank = (s == "") | (F.lower(s) == "nan")
        return F.when(blank, generic).otherwise(F.coalesce(header_slug(s), generic))

    return unique_names(F.transform(raw, base))


class WorkbookImport:
    """The import stage over scanned workbook rows.

    ``headers`` may replace the keyword header search with another choice of header row per
    sheet (``file_id, sheet_idx, header_row``), such as the layout-profiling strategy.
    ``files`` (``file_id``) limits the import to some files.
    """

    def __init__(self, sheet_rows: DataFrame, headers: DataFrame | None = None, files: DataFrame | None = None):
        self.all_rows = sheet_rows
        self._override = headers
        self._files = files

    def _of_files(self, rows: DataFrame) -> DataFrame:
        return rows if self._files is None else rows.join(self._files.select("file_id"), "file_id", "left_semi")

    @cached_property
    def filled_rows(self) -> DataFrame:
        """Rows of all files; joins with the sheets of this import leave those of its files."""
        return self.all_rows.withColumn("filled", non_null_count("cells"))

    @cached_property
    def top_rows(self) -> DataFrame:
        """The first rows of every sheet (where any header strategy looks), read from the
        row table once and kept as a small table for the header, name and title steps."""
        top = self.all_rows.select(*SHEET_KEY, "row_idx", "width", "cells")
        if self._override is None:
            return stored(self._of_files(top.filter(F.col("row_idx") < HEADER_ROW_BOUND)))
        top = self._of_files(top)
        chosen = self._override.select(*SHEET_KEY, F.col("header_row").alias("_header"))  # may lie further down
        last = F.greatest(F.lit(HEADER_ROW_BOUND - 1), F.coalesce("_header", F.lit(0)))
        return stored(top.join(chosen, SHEET_KEY, "left").filter(F.col("row_idx") <= last).drop("_header"))

    @cached_property
    def detected_headers(self) -> DataFrame:
        """Keyword-scored header per sheet with a usable cell in its first rows."""
        return stored(best_header(header_row_scores(self.top_rows)))

    @cached_property
    def header_detection(self) -> DataFrame:
        """Keyword header row and score of every sheet with a non-null cell (row 0 and a
        null score when no row of its top is usable)."""
        with_cell = self.sheets.filter("has_cell").select(*SHEET_KEY)
        return with_cell.join(self.detected_headers, SHEET_KEY, "left").select(
            *SHEET_KEY, F.coalesce("header_row", F.lit(0).cast("bigint")).alias("header_row"), "score"
        )

    @cached_property
    def headers(self) -> DataFrame:
        """Chosen header row per sheet (before checking the sheet has content)."""
        if self._override is None:
            return self.detected_headers.select(*SHEET_KEY, "header_row")
        detected = self.detected_headers.select(*SHEET_KEY, F.col("header_row").alias("detected_row"))
        return stored(
            detected.join(self._override.select(*SHEET_KEY, "header_row"), SHEET_KEY, "full").select(
                *SHEET_KEY, F.coalesce("header_row", "detected_row").alias("header_row")
            )
        )

    @cached_property
    def sheets(self) -> DataFrame:
        """One row per sheet: name, width, whether it has any value, header row and body size."""
        # The cells are counted before any join, which then moves a few numbers a row.
        counted = self._of_files(self.filled_rows.select(*SHEET_KEY, "sheet_name", "row_idx", "width", "filled"))
        joined = counted.join(self.headers, SHEET_KEY, "left")
        header_row = F.coalesce(F.col("header_row"), F.lit(0).cast("bigint"))
        return stored(joined.groupBy(*SHEET_KEY).agg(
            F.first("sheet_name", ignorenulls=True).alias("sheet_name"),
            F.max("width").alias("width"),
            F.max(F.col("filled") > 0).alias("has_cell"),
            F.first(header_row).alias("header_row"),
            F.count_if((F.col("row_idx") > header_row) & (F.col("filled") > 0)).alias("data_rows"),
        ))

    @cached_property
    def header_cells(self) -> DataFrame:
        """The header row of each sheet with a value, with raw and clean column names."""
        sheets = self.sheets.filter("has_cell").select(*SHEET_KEY, "header_row", "width")
        # Header rows lie near the top of a sheet (either strategy looks at most 103 rows deep).
        top = self.top_rows.select(*SHEET_KEY, F.col("row_idx").alias("header_row"), "cells")
        key = [*SHEET_KEY, "header_row"]
        # Only header rows are left for the join that keeps sheets without one.
        hdr = sheets.join(top.join(sheets.select(*key), key, "left_semi"), key, "left")
        padded = F.coalesce(
            F.col("cells"), F.array_repeat(F.lit(None).cast(CELL_SCHEMA), F.col("width"))
        )
        raw = header_raw_names(padded)
        named = hdr.select(*SHEET_KEY, "header_row", raw.alias("raw_names")).withColumn("names", clean_names(F.col("raw_names")))
        return stored(named)

    @cached_property
    def orphan_titles(self) -> DataFrame:
        """Last non-blank column-0 value above the header of each sheet with body rows."""
        sheets = self.sheets.filter("has_cell AND data_rows > 0").select(*SHEET_KEY, "header_row")
        top = self.top_rows
        first = strip(cell_string(F.get(F.col("cells"), 0)))
        cand = (
            top.join(sheets, SHEET_KEY)
            .filter(F.col("row_idx") < F.col("header_row"))
            .select(*SHEET_KEY, "row_idx", first.alias("title"))
            .filter(F.col("title").isNotNull() & (F.col("title") != ""))
        )
        best = cand.groupBy(*SHEET_KEY).agg(F.max_by(F.struct("row_idx", "title"), "row_idx").alias("t"))
        return stored(best.select(*SHEET_KEY, F.col("t.row_idx").alias("title_row"), F.col("t.title").alias("title")))

    @cached_property
    def body(self) -> DataFrame:
        """Rows below the header with at least one value."""
        hdr = self.sheets.filter("has_cell").select(*SHEET_KEY, "header_row")
        return (
            self.filled_rows.join(hdr, SHEET_KEY)
            .filter((F.col("row_idx") > F.col("header_row")) & (F.col("filled") > 0))
            .select(*SHEET_KEY, "sheet_name", "row_idx", "width", "cells")
        )

    @cached_property
    def report(self) -> DataFrame:
        """Per sheet: success, error, header position and number of body rows."""
        s = self.sheets.join(self.orphan_titles.select(*SHEET_KEY, F.lit(1).alias("has_title")), SHEET_KEY, "left")
        error = (
            F.when(~F.col("has_cell"), F.lit("Hoja vacía"))
            .when(F.col("data_rows") == 0, F.lit("Sin datos después del header"))
        )
        ok = error.isNull()
        return s.select(
            *SHEET_KEY,
            "sheet_name",
            ok.alias("success"),
            error.alias("error"),
            F.when(F.col("has_cell"), F.col("header_row")).alias("header_row"),
            F.when(ok, F.col("header_row") + 1).alias("table_start"),
            F.when(ok, F.lit(1.0)).alias("confidence"),
            F.when(ok, F.lit("heuristic")).alias("strategy"),
            F.when(ok, F.col("data_rows") + F.coalesce("has_title", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("body_rows"),
            "width",
        )

    def file_report(self, files: DataFrame) -> DataFrame:
        """The sheet report of ``files`` (file_id), with a row (sheet_idx null) for a file
        without scanned rows, and per-file counts of good and failed sheets."""
        sheets = self.report.join(files, "file_id", "left_semi")
        missing = files.join(self.sheets.select("file_id").distinct(), "file_id", "left_anti").select(
            "file_id",
            F.lit(None).cast("int").alias("sheet_idx"),
            F.lit(None).cast("string").alias("sheet_name"),
            F.lit(False).alias("success"),
            F.lit("Archivo ilegible: sin hojas").alias("error"),
            F.lit(None).cast("bigint").alias("header_row"),
            F.lit(None).cast("bigint").alias("table_start"),
            F.lit(None).cast("double").alias("confidence"),
            F.lit(None).cast("string").alias("strategy"),
            F.lit(0).cast("bigint").alias("body_rows"),
        )
        cols = ["file_id", "sheet_idx", "sheet_name", "success", "error", "header_row", "table_start", "confidence", "strategy", "body_rows"]
        out = sheets.select(*cols).unionByName(missing)
        totals = out.groupBy("file_id").agg(
            F.count_if("success").alias("sheets_ok"), F.count_if(~F.col("success")).alias("sheets_failed")
        )
        return out.join(totals, "file_id")

    @cached_property
    def imported_cells(self) -> DataFrame:
        """One row per non-null cell of the imported rows, with its column name."""
        rows = import_rows(self.filled_rows.join(self.placements.join(self.good_sheets.select(*SHEET_KEY, "names"), SHEET_KEY), SHEET_KEY), "names")
        cells = rows.select(*SHEET_KEY, "sheet_name", "row_idx", "names", F.posexplode("cells").alias("col_idx", "c"))
        return cells.filter(F.col("c").isNotNull()).select(
            *SHEET_KEY,
            "sheet_name",
            "row_idx",
            F.col("col_idx").cast("int").alias("col_idx"),
            F.get(F.col("names"), F.col("col_idx")).alias("name"),
            "c.kind",
            "c.text",
            "c.num",
        )

    @cached_property
    def good_sheets(self) -> DataFrame:
        """Successful sheets with their names, header row, width and rescued title."""
        ok = self.report.filter("success").select(*SHEET_KEY, "sheet_name", "width")
        named = ok.join(self.header_cells.select(*SHEET_KEY, "header_row", "raw_names", "names"), SHEET_KEY)
        return stored(named.join(self.orphan_titles, SHEET_KEY, "left"))

    @cached_property
    def union_rows(self) -> DataFrame:
        """Rows of successful sheets in import order: the rescued title row (at the header
        row's index, title in column 0) and then the body rows."""
        return import_rows(self.filled_rows.join(self.placements, SHEET_KEY))

    @cached_property
    def placements(self) -> DataFrame:
        """Where the header and the rescued title of each successful sheet are, for :func:`import_rows`."""
        return self.good_sheets.select(*SHEET_KEY, "header_row", "title_row", "title", F.col("sheet_name").alias("_name"), F.col("width").alias("_width"))


def import_rows(placed: DataFrame, *keep: str) -> DataFrame:
    """The rescued title row and the body rows among scanned rows that carry the columns of
    ``WorkbookImport.placements``; of sheets without a header row there, every row. ``keep``
    names further columns of the sheets to carry along."""
    is_title = F.coalesce(F.col("row_idx") == F.col("title_row"), F.lit(False))
    is_body = F.col("header_row").isNull() | ((F.col("row_idx") > F.col("header_row")) & (F.col("filled") > 0))
    null_cell = F.lit(None).cast(CELL_SCHEMA)
    title_cells = F.concat(F.array(str_cell(F.col("title"))), F.array_repeat(null_cell, F.greatest(F.col("_width") - 1, F.lit(0))))
    # Both kinds come from the one pass over the rows: a title's own row lies above the header.
    return placed.filter(is_title | is_body).select(
        *SHEET_KEY,
        F.when(is_title, F.col("_name")).otherwise(F.col("sheet_name")).alias("sheet_name"),
        F.when(is_title, F.col("header_row")).otherwise(F.col("row_idx")).alias("row_idx"),
        F.when(is_title, F.col("_width")).otherwise(F.col("width")).alias("width"),
        F.when(is_title, title_cells).otherwise(F.col("cells")).alias("cells"),
        *keep,
    )


def column_union(good_sheets: DataFrame) -> DataFrame:
    """One row per distinct column name of a file's successful sheets: its first appearance
    in (sheet_idx, col_idx) order, its position in the file and how many sheets have it."""
    cols = good_sheets.select(*SHEET_KEY, F.posexplode("names").alias("col_idx", "name"))
    agg = cols.groupBy("file_id", "name").agg(
        F.min(F.struct("sheet_idx", "col_idx")).alias("first"),
        F.countDistinct("sheet_idx").alias("sheets"),
    )
    w = Window.partitionBy("file_id").orderBy("first.sheet_idx", "first.col_idx")
    return agg.select(
        "file_id",
        "name",
        (F.row_number().over(w) - 1).cast("int").alias("union_pos"),
        F.col("first.sheet_idx").alias("first_sheet_idx"),
        F.col("first.col_idx").cast("int").alias("first_col_idx"),
        F.col("sheets").cast("bigint").alias("sheets"),
    )


def sheet_inventory(sheet_rows: DataFrame) -> DataFrame:
    """Per sheet: rows (without the empty-sheet marker), filled rows, cells, width, and the
    first and last filled row."""
    filled = non_null_count("cells")
    marker = (F.col("width") == 0) & (F.size("cells") == 0)
    return (
        sheet_rows.withColumn("filled", filled)
        .groupBy(*SHEET_KEY)
        .agg(
            F.first("sheet_name", ignorenulls=True).alias("sheet_name"),
            F.count_if(~marker).alias("rows"),
            F.count_if(F.col("filled") > 0).alias("filled_rows"),
            F.sum("filled").cast("bigint").alias("cells"),
            F.max("width").alias("width"),
            F.min(F.when(F.col("filled") > 0, F.col("row_idx"))).alias("first_row"),
            F.max(F.when(F.col("filled") > 0, F.col("row_idx"))).alias("last_row"),
        )
        .select(
            *SHEET_KEY,
            "sheet_name",
            "rows",
            "filled_rows",
            "cells",
            "width",
            (F.col("cells") == 0).alias("empty"),
            "first_row",
            "last_row",
        )
    )
