"""File context: the currency and the default sale unit a price list is written in.

Both look at values only (source cells plus the sheet name and the inherited title), never
at header names. They work on one row per non-null value, tagged with its column's position
in the file and its row's ordinal, so no file is ever gathered into one task: the only
ordering needed (a value's rank within its column) comes from the block-wise ordered scan.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa import model
from tarifa.functions.cells import cell_string, whole_word
from tarifa.operators.ordered import ordered_scan
from tarifa.session import stored

# Step one of the currency test: words in the file's first rows.
USD_WORDS = ["usd", "u$s", "us$", "dólar", "dolar"]
ARS_WORDS = ["ars", "peso"]
# Step two: what the values of columns with a currency sign contain. Any "us" stands for dollars.
CURRENCY_SIGN = r"[$€£]"
USD_MARKS = ["us", "u$s", "dólar", "dolar"]
ARS_MARKS = ["ars", "pesos", "$"]

# Default sale units, tried in this order as whole words: (pattern, reported unit).
UNIT_WORDS = [
    ("kg", "kg"),
    ("g", "g"),
    ("mg", "mg"),
    ("m", "m"),
    ("cm", "cm"),
    ("mm", "mm"),
    ("un", "un"),
    ("unidad|unidades", "unidad"),
    ("paquete", "paquete"),
    ("caja", "caja"),
    ("rollo", "rollo"),
    ("litro|litros", "litro"),
    ("l", "l"),
    ("tonelada|toneladas", "tonelada"),
    ("tn", "tn"),
]
TEXT_COLUMN_MIN = 5
TEXT_SAMPLE = 50
TEXT_SAMPLE_ROWS = 200
ASCII_LETTER = "[a-zA-Z]"


def _contains_any(s, words):
    return reduce(or_, [s.contains(w) for w in words])


def context_values(rows: DataFrame) -> DataFrame:
    """One row per non-null value: file_id, ord (row ordinal in the file), union_pos, s.

    ``rows`` carries ``ord``, ``all_cells`` (source cells then the sheet-name and title
    helper cells) and ``col_pos`` (the union position of every entry of ``all_cells``).
    """
    exploded = rows.select("file_id", "ord", F.posexplode(F.arrays_zip("all_cells", "col_pos")).alias("i", "e"))
    return exploded.filter(F.col("e.all_cells").isNotNull() & F.col("e.col_pos").isNotNull()).select(
        "file_id", "ord", F.col("e.col_pos").alias("union_pos"), cell_string(F.col("e.all_cells")).alias("s")
    )


def file_currency(rows: DataFrame, positions: DataFrame, files: DataFrame) -> DataFrame:
    """Currency per file (USD, ARS or null).

    ``rows`` carries file_id, sheet_idx, ``ord`` and ``all_cells``; ``positions`` has the union
    position ``col_pos`` of every entry of ``all_cells``, once per sheet. Values are summed up
    per column of a sheet before they meet it, so the rows themselves are never joined.

    Step one: any value of the first 20 rows (a null cell reads 'nan', which matches no
    word) containing a dollar word gives USD, else a peso word ARS. Step two: columns with
    at least 5 values, one of the first 200 holding $, € or £; over all their values a dollar
    mark gives USD, else 'ars', 'pesos' or a $ gives ARS.
    """
    top = rows.filter(F.col("ord") <= model.CURRENCY_FIRST_ROWS).select(
        "file_id", F.transform("all_cells", lambda c: F.lower(cell_string(c))).alias("v")
    )
    step1 = top.groupBy("file_id").agg(
        F.bool_or(F.exists("v", lambda s: _contains_any(s, USD_WORDS))).alias("top_usd"),
        F.bool_or(F.exists("v", lambda s: _contains_any(s, ARS_WORDS))).alias("top_ars"),
    )
    col_key = ["file_id", "union_pos"]
    lower = F.lower(F.col("s"))
    place = ["file_id", "sheet_idx", "i"]
    values = rows.select("file_id", "sheet_idx", "ord", F.posexplode("all_cells").alias("i", "c")).filter(F.col("c").isNotNull())
    values = values.select(*place, "ord", cell_string("c").alias("s"))
    places = positions.select("file_id", "sheet_idx", F.posexplode("col_pos").alias("i", "union_pos")).filter(F.col("union_pos").isNotNull())
    per_place = values.groupBy(*place).agg(
        F.count("*").alias("n"),
        F.min(F.when(F.col("s").rlike(CURRENCY_SIGN), F.col("ord"))).alias("first_sign"),
        F.bool_or(_contains_any(lower, USD_MARKS)).alias("usd"),
        F.bool_or(_contains_any(lower, ARS_MARKS)).alias("ars"),
    )
    per_col = per_place.join(places, place).groupBy(*col_key).agg(
        F.sum("n").alias("n"), F.min("first_sign").alias("first_sign"), F.bool_or("usd").alias("usd"), F.bool_or("ars").alias("ars")
    )
    per_col = stored(per_col.filter((F.col("n") >= TEXT_COLUMN_MIN) & F.col("first_sign").isNotNull()))
    # A column qualifies when fewer than 200 of its values precede its first currency sign. Only
    # signs further down than that need a count: a row has one ordinal and one value a column.
    late = stored(places.join(per_col.filter(F.col("first_sign") > model.CURRENCY_SAMPLE), col_key).select(*place, "union_pos", "first_sign"))
    before = (
        values.join(late, place)
        .groupBy(*col_key)
        .agg(F.count_if(F.col("ord") < F.col("first_sign")).alias("before"))
    )
    step2 = (
        per_col.join(before, col_key, "left")
        .filter(F.coalesce("before", F.lit(0)) < model.CURRENCY_SAMPLE)
        .groupBy("file_id")
        .agg(F.bool_or("usd").alias("col_usd"), F.bool_or("ars").alias("col_ars"))
    )
    out = files.select("file_id").join(step1, "file_id", "left").join(step2, "file_id", "left")
    currency = (
        F.when(F.col("top_usd"), "USD")
        .when(F.col("top_ars"), "ARS")
        .when(F.col("col_usd"), "USD")
        .when(F.col("col_ars"), "ARS")
    )
    return out.select("file_id", currency.alias("currency"))


def unit_priority(s) -> F.Column:
    """Position (0-based) of the first unit word found in ``s`` as a whole word, else null."""
    out = F.lit(None).cast("int")
    for i, (pattern, _) in reversed(list(enumerate(UNIT_WORDS))):
        first = pattern.split("|")[0]  # the others begin with it
        out = F.when(s.contains(first) & s.rlike(whole_word(pattern)), F.lit(i)).otherwise(out)
    return out


def text_columns(values: DataFrame) -> DataFrame:
    """Columns (file_id, union_pos) with at least 5 values and an ASCII letter in more than half
    of their first 50."""
    col_key = ["file_id", "union_pos"]
    is_early = F.col("ord") <= TEXT_SAMPLE_ROWS
    sizes = stored(values.groupBy(*col_key).agg(F.count("*").alias("n"), F.count_if(is_early).alias("early")))
    sizes = sizes.filter(F.col("n") >= TEXT_COLUMN_MIN)
    # Most columns have their first 50 values in the file's first rows; only the others need a
    # look further down.
    sparse = stored(sizes.filter((F.col("early") < TEXT_SAMPLE) & (F.col("early") < F.col("n"))).select(*col_key))
    first = values.filter(is_early).unionByName(values.filter(~is_early).join(sparse, col_key, "left_semi"))
    marked = first.select(*col_key, "ord", F.col("s").rlike(ASCII_LETTER).alias("letter"))
    ranked = ordered_scan(marked, counts={"rank": F.lit(True)}, group=col_key, seq=[], pos="ord")
    letters = ranked.groupBy(*col_key).agg(F.count_if((F.col("rank") <= TEXT_SAMPLE) & F.col("letter")).alias("letters"))
    found = sizes.join(letters, col_key).filter(F.col("letters") * 2 > F.least(F.col("n"), F.lit(TEXT_SAMPLE)))
    return found.select(*col_key)


def file_unit(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Default unit per file: the first listed unit word in the text columns.

    ``rows`` are those of :func:`context_values`. Only rows with a value in every text column
    count.
    """
    per_file = stored(text_columns(context_values(rows)).groupBy("file_id").agg(F.collect_list("union_pos").alias("text_pos")))
    pairs = F.filter(F.arrays_zip("all_cells", "col_pos"), lambda e: e["all_cells"].isNotNull() & F.array_contains("text_pos", e["col_pos"]))
    texts = rows.join(per_file, "file_id").select("file_id", F.size("text_pos").alias("n_text"), pairs.alias("texts"))
    full = texts.filter(F.size("texts") == F.col("n_text")).select("file_id", F.explode("texts.all_cells").alias("cell"))
    lower = full.select("file_id", F.lower(cell_string("cell")).alias("s"))
    best = lower.groupBy("file_id").agg(F.min(unit_priority(F.col("s"))).alias("unit"))
    names = F.array(*[F.lit(name) for _, name in UNIT_WORDS])
    return files.select("file_id").join(best, "file_id", "left").select(
        "file_id", F.get(names, F.col("unit")).alias("default_unit")
    )
