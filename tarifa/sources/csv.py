"""Raw CSV uploads: one row per text line in ``csv_lines``.

Each file's delimiter is the most frequent of comma, semicolon, tab and pipe in its header
line. Fields are split on delimiters outside double quotes and then unquoted, all with JVM
regular expressions, so files of any size split across tasks line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from functools import cached_property

from tarifa.functions.cells import CELL_SCHEMA
from tarifa.session import stored

DELIMITERS = [",", ";", "\t", "|"]
# Values read as missing.
NA_TOKENS = ["NA", "N/A", "NULL", "null", "nan", "NaN", "#N/A", "None", "<NA>"]
# A plain decimal number without a leading zero: such columns are read as numbers.
PLAIN_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"


def clean_lines(csv_lines: DataFrame) -> DataFrame:
    """Drop a leading byte-order mark from line 1 and a trailing carriage return from each
    line; flag the lines that are then empty."""
    line = F.col("line")
    no_bom = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^﻿", "")).otherwise(line)
    text = F.regexp_replace(no_bom, "\r$", "")
    return csv_lines.select(
        "file_id",
        "line_no",
        "line",
        text.alias("text"),
        ((F.col("line_no") == 1) & line.startswith("﻿")).alias("bom"),
        line.endswith("\r").alias("crlf"),
    )


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def pick_delimiter(header: Column) -> Column:
    """Most frequent of , ; tab | in the header line; ties go in that order."""
    counts = [_count(header, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    out = F.lit(DELIMITERS[-1])
    for d, c in reversed(list(zip(DELIMITERS, counts))):
        out = F.when(c == best, F.lit(d)).otherwise(out)
    return out


def split_fields(text: Column, delim: Column) -> Column:
    """Split a line on delimiters outside double quotes, then unquote each field ('""'
    inside a quoted field stands for one quote)."""
    escaped = F.when(delim == "|", F.lit("\\|")).when(delim == "\t", F.lit("\\t")).otherwise(delim)
    # Each field with the delimiter before it: quoted up to the next delimiter or the end, or
    # else anything up to the next delimiter, where quotes are ordinary characters.
    field = F.concat(escaped, F.lit('("(?:[^"]++|"")*+"(?='), escaped, F.lit("|$)|[^"), escaped, F.lit("]*+)"))
    quoted = F.regexp_extract_all(F.concat(delim, text), field, F.lit(1))
    parts = F.when(text.contains('"'), quoted).otherwise(F.split(text, escaped, -1))

    def unquote(f):
        quoted = f.rlike('^"[\\s\\S]*"$') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(parts, unquote)


class CsvScan:
    """Parsed CSV uploads: header per file and fields per data line."""

    def __init__(self, csv_lines: DataFrame):
        self.lines = clean_lines(csv_lines)

    @cached_property
    def headers(self) -> DataFrame:
        """Per file: header line number, cleaned header text, delimiter and header fields."""
        first = self.lines.filter(F.col("text") != "").groupBy("file_id").agg(
            F.min_by(F.struct("line_no", "text"), "line_no").alias("h")
        )
        delim = pick_delimiter(F.col("h.text"))
        found = first.select(
            "file_id",
            F.col("h.line_no").alias("header_line"),
            F.col("h.text").alias("header_text"),
            delim.alias("delimiter"),
        ).withColumn("header_fields", split_fields(F.col("header_text"), F.col("delimiter")))
        return stored(found)

    @cached_property
    def data_lines(self) -> DataFrame:
        """Non-empty lines after the header, with their fields."""
        h = self.headers.select("file_id", "header_line", "delimiter", "header_fields", "header_text")
        return (
            self.lines.join(h, "file_id")
            .filter((F.col("line_no") > F.col("header_line")) & (F.col("text") != ""))
            .withColumn("fields", split_fields(F.col("text"), F.col("delimiter")))
        )

    def values(self) -> DataFrame:
        """One row per non-empty field of every data line, with its header name."""
        exploded = self.data_lines.select(
            "file_id", "line_no", "header_fields", F.posexplode("fields").alias("col_idx", "value")
        )
        keep = (F.col("value") != "") & ~F.col("value").isin(*NA_TOKENS)
        return exploded.filter(keep).select(
            "file_id",
            "line_no",
            F.col("col_idx").cast("int").alias("col_idx"),
            F.get(F.col("header_fields"), F.col("col_idx")).alias("name"),
            "value",
        )

    def profile(self) -> DataFrame:
        """Per file: dialect, encoding marks, and counts of blank, ragged and repeated header lines."""
        h = self.headers
        lines = self.lines.join(h.select("file_id", "header_line", "delimiter", "header_text", "header_fields"), "file_id", "left")
        after = F.col("line_no") > F.coalesce(F.col("header_line"), F.lit(0))
        data = after & (F.col("text") != "")
        n_fields = F.size(split_fields(F.col("text"), F.col("delimiter")))
        return lines.groupBy("file_id").agg(
            F.first("delimiter", ignorenulls=True).alias("delimiter"),
            F.max("bom").alias("has_bom"),
            F.count_if("crlf").alias("crlf_lines"),
            F.count_if(F.col("text") == "").alias("blank_lines"),
            F.count_if(data).alias("data_lines"),
            F.first(F.size("header_fields"), ignorenulls=True).cast("int").alias("header_fields"),
            F.count_if(data & (n_fields != F.size("header_fields"))).alias("ragged_lines"),
            F.count_if(data & (F.col("text") == F.col("header_text"))).alias("repeated_header_lines"),
        )

    def ragged(self) -> DataFrame:
        """Data lines whose field count differs from the header's, for quarantine."""
        d = self.data_lines
        return d.filter(F.size("fields") != F.size("header_fields")).select(
            "file_id", "line_no", "line", F.size("fields").alias("fields"), F.size("header_fields").alias("header_fields")
        )

    def frame(self) -> tuple[DataFrame, DataFrame]:
        """CSV files as import rows and sheet descriptions, like a one-sheet workbook.

        Column names are the raw header fields ('Unnamed: <i>' when empty, repeats suffixed
        .1, .2). A column is numeric when every value is a plain decimal number without a
        leading zero; otherwise its cells are text. Missing tokens are empty cells.
        """
        d = self.data_lines.select("file_id", "line_no", "fields", "header_fields")
        width = F.size("header_fields")
        vals = F.transform(
            F.sequence(F.lit(0), width - 1),
            lambda i: F.when(
                (F.get(F.col("fields"), i) != "") & ~F.get(F.col("fields"), i).isin(*NA_TOKENS), F.get(F.col("fields"), i)
            ),
        )
        d = d.select("file_id", "line_no", width.alias("width"), vals.alias("vals"))
        typing = (
            # Of a plain column, Spark would first test each line's size, and split the line for every field.
            d.select("file_id", F.posexplode(F.transform("vals", lambda v: v.rlike(PLAIN_NUMBER))).alias("col_idx", "is_number"))
            .filter(F.col("is_number").isNotNull())
            .groupBy("file_id", "col_idx")
            .agg(F.bool_and("is_number").alias("numeric"))
            .groupBy("file_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("col_idx", "numeric"))).alias("numeric_cols"))
        )
        typing = stored(typing)
        rows = d.join(typing, "file_id", "left").select(
            "file_id",
            F.lit(0).alias("sheet_idx"),
            F.lit(None).cast("string").alias("sheet_name"),
            F.col("line_no").alias("row_idx"),
            F.col("width").cast("int").alias("width"),
            F.transform(
                "vals",
                lambda v, i: F.when(
                    v.isNotNull(),
                    F.when(
                        F.coalesce(F.element_at(F.col("numeric_cols"), i), F.lit(False)),
                        F.struct(F.lit("num").alias("kind"), F.lit(None).cast("string").alias("text"), v.try_cast("double").alias("num")),
                    ).otherwise(F.struct(F.lit("str").alias("kind"), v.alias("text"), F.lit(None).cast("double").alias("num"))),
                ).cast(CELL_SCHEMA),
            ).alias("cells"),
        )
        names = F.transform(
            "header_fields", lambda f, i: F.when(f == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(f)
        )
        sheets = stored(self.headers.select(
            "file_id",
            F.lit(0).alias("sheet_idx"),
            F.lit(None).cast("string").alias("sheet_name"),
            F.size("header_fields").cast("int").alias("width"),
            F.col("header_fields").alias("raw_names"),
            dotted_unique(names).alias("names"),
        ))
        return rows, sheets


def dotted_unique(names: Column) -> Column:
    """Repeated names get the first free suffix .1, .2, ..."""

    def step(acc, base):
        def free(k):
            return ~F.array_contains(acc, F.concat(base, F.lit("."), k.cast("string")))

        suffix = F.array_min(F.filter(F.sequence(F.lit(1), F.size(acc) + 1), free))
        final = F.when(~F.array_contains(acc, base), base).otherwise(F.concat(base, F.lit("."), suffix.cast("string")))
        return F.concat(acc, F.array(final))

    return F.aggregate(names, F.array().cast("array<string>"), step)
