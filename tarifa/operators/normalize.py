"""Canonical product rows: every taxonomy field normalized, brand inferred, name synthesized.

The input has one struct column ``v`` with the consolidated cell of every field (null when
the file maps nothing to it) plus the file's currency. Everything is a column expression, so
the whole step is one projection inside whole-stage code generation, except the Unicode
compatibility normalization of non-ASCII text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa import model
from tarifa.functions.cells import cell_string, col, nullif_empty, strip
from tarifa.functions.text import clean_text_columns
from tarifa.functions.values import (
    norm_box_quantity,
    norm_code,
    norm_ean,
    norm_price,
    norm_price_basis,
    norm_sale_unit,
    norm_vat,
)

NAME_FROM_DESCRIPTION = 60

#: A caller's rule for one field: from the consolidated cell (null if the row has none) and the
#: value that the library's own rule gives to the value of the product.
FieldRule = Callable[[Column, Column], Column]


def norm_currency(cell, file_currency) -> Column:
    """A str cell of at most 4 characters once stripped gives its text upper-cased; anything
    else (null, longer text, a number) gives the file's currency."""
    c = col(cell)
    s = strip(c["text"])
    short = c.isNotNull() & (c["kind"] == "str") & (F.length(s) <= 4)
    return F.when(short, F.upper(s)).otherwise(col(file_currency))


def is_blank_text(s) -> Column:
    s = col(s)
    return s.isNull() | (strip(s) == "")


def infer_brand(marca, sheet, brands: list[str] | None = None) -> Column:
    """Keep a present brand; otherwise the first listed brand contained in the upper-cased
    sheet name, else the brand as it was."""
    brands = brands or model.DEFAULT_BRANDS
    upper_sheet = F.upper(col(sheet))
    found = F.lit(None).cast("string")
    for b in reversed(brands):
        found = F.when(upper_sheet.contains(b), F.lit(b)).otherwise(found)
    return F.when(is_blank_text(marca) & col(sheet).isNotNull(), F.coalesce(found, col(marca))).otherwise(col(marca))


def synthesize_name(nombre, marca, modelo, dimensiones, descripcion) -> Column:
    """Keep a present name; else brand, model and size joined by spaces; else the first 60
    characters of the description, with '...' when it was longer."""
    parts = F.array_compact(F.array(*[nullif_empty(col(c)) for c in (marca, modelo, dimensiones)]))
    joined = F.when(F.size(parts) > 0, F.array_join(parts, " "))
    d = col(descripcion)
    cut = F.when(F.length(d) > NAME_FROM_DESCRIPTION, F.concat(F.substring(d, 1, NAME_FROM_DESCRIPTION), F.lit("..."))).otherwise(d)
    return F.when(~is_blank_text(nombre), col(nombre)).otherwise(F.coalesce(joined, cut))


def normalize_products(cells: DataFrame, brands: list[str] | None = None, keep: list[str] | None = None, currency: str = "currency", rules: dict[str, FieldRule] | None = None) -> DataFrame:
    """Canonical product rows (file_id, row, the 20 fields in order).

    ``cells`` has file_id, row, the file's ``currency`` and one cell column ``c_<field>``
    per taxonomy field (null when the file maps nothing to it). ``keep`` lists extra input
    columns to carry along. Codes, barcodes, prices, VAT, currency, units and box sizes
    have their own rules; every other field is cleaned text. The sale unit comes from the
    raw description (a mapped unit column is not used).

    ``rules`` replace the library's rule of the fields they are given for. They see the cell
    itself and change no other field: a replaced brand doesn't enter the synthesized name.
    """
    wanted, rules = keep or [], rules or {}
    if unknown := set(rules) - set(model.FIELD_NAMES):
        raise ValueError(f"no product fields: {', '.join(sorted(unknown))}")
    keep = list(dict.fromkeys([*wanted, *(f"c_{name}" for name in rules)]))

    def cell(f: str) -> Column:
        return F.col(f"c_{f}")

    typed: list[Column] = []
    texts: dict[str, str] = {}
    strings: list[Column] = []
    for name, _ in model.PRODUCT_FIELDS:
        if name == "codigo":
            typed.append(norm_code(cell(name)).alias(name))
        elif name == "ean":
            typed.append(norm_ean(cell(name)).alias(name))
        elif name in model.PRICE_FIELDS:
            typed.append(norm_price(cell(name)).alias(name))
        elif name == "iva":
            typed.append(norm_vat(cell(name)).alias(name))
        elif name == "moneda":
            typed.append(norm_currency(cell(name), F.col(currency)).alias(name))
        elif name == "unidad_medida":
            typed.append(norm_sale_unit(cell("descripcion")).alias(name))
        elif name == "unidad_precio":
            typed.append(norm_price_basis(cell(name)).alias(name))
        elif name == "cantidad_por_caja":
            typed.append(norm_box_quantity(cell(name)).alias(name))
        else:
            strings.append(cell_string(cell(name)).alias(f"_s_{name}"))
            texts[name] = f"_s_{name}"
    staged = cells.select("file_id", "row", *keep, *typed, *strings)
    cleaned = clean_text_columns(staged, texts)
    branded = cleaned.select(
        "file_id", "row", *keep, *[c for c in model.FIELD_NAMES if c != "marca"],
        infer_brand(F.col("marca"), F.col("hoja_origen"), brands).alias("marca"),
    )
    name = synthesize_name("nombre_articulo", "marca", "modelo", "dimensiones", "descripcion")
    named = branded.withColumn("nombre_articulo", name)
    own = [rules[f](cell(f), F.col(f)).cast(named.schema[f].dataType).alias(f) if f in rules else F.col(f) for f in model.FIELD_NAMES]
    return named.select("file_id", "row", *wanted, *own)
