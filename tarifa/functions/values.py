"""Normalizers for product field values. Each takes a cell column and returns a typed column.

Inputs and intermediate strings are bound once with ``let`` so that an expression passed in
(a consolidated cell, say) is not copied into every branch of the rules below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarifa.functions.cells import WS_TEXT, double_repr, let, nullif_empty, strip, whole_word


def is_whole(x) -> Column:
    def body(v: Column) -> Column:
        return ~F.isnan(v) & (F.abs(v) != float("inf")) & (F.rint(v) == v)

    return let(x, body)


def integer_digits(x) -> Column:
    """Integer text of a whole double, with a minus sign when negative ('1001', '-5')."""
    return F.col(x).try_cast("decimal(38,0)").cast("string") if isinstance(x, str) else x.try_cast("decimal(38,0)").cast("string")


def truncated(x: Column) -> Column:
    """The whole part of a double, toward zero, as an exact decimal."""
    return (x - x % 1).try_cast("decimal(38,0)")


def norm_code(cell) -> Column:
    """Product code: whole numbers print without '.0', other numbers in decimal form, text is
    stripped (leading zeros kept), dates keep their text, booleans True/False."""

    def body(c: Column) -> Column:
        kind, num = c["kind"], c["num"]
        return (
            F.when(c.isNull(), F.lit(None).cast("string"))
            .when((kind == "num") & is_whole(num), integer_digits(num))
            .when(kind == "num", double_repr(num))
            .when(kind == "bool", F.when(num != 0, "True").otherwise("False"))
            .when(kind == "str", strip(c["text"]))
            .otherwise(c["text"])
        )

    return let(cell, body)


def norm_ean(cell) -> Column:
    """Barcode digits: numbers truncated toward zero and printed unsigned, text keeps its
    ASCII digits; booleans and empty results give null."""

    def body(c: Column) -> Column:
        raw = (
            F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c["kind"] == "num", truncated(F.abs(c["num"])).cast("string"))
            .when(c["kind"] == "bool", F.lit(None).cast("string"))
            .otherwise(c["text"])
        )
        return nullif_empty(F.regexp_replace(raw, "[^0-9]", ""))

    return let(cell, body)


_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_LAST_COMMA = r"^(.*),([^,]*)$"


def price_text(text) -> Column:
    """Amount of a price written as text, Argentine notation: white space, capital U and $
    are dropped; with both ',' and '.', the last comma is the decimal mark and dots before it
    go; commas alone become points; then only digits, '.' and '-' stay."""

    def unify(s: Column) -> Column:
        both = s.contains(",") & s.contains(".")
        left = F.replace(F.regexp_extract(s, _LAST_COMMA, 1), F.lit("."), F.lit(""))
        right = F.regexp_extract(s, _LAST_COMMA, 2)
        return (
            F.when(both, F.concat(left, F.lit("."), right))
            .when(s.contains(","), F.replace(s, F.lit(","), F.lit(".")))
            .otherwise(s)
        )

    cleaned = F.translate(text, WS_TEXT + "U$", "")
    digits = F.regexp_replace(let(cleaned, unify), r"[^0-9.\-]", "")
    return let(digits, lambda s: F.when(s.rlike(_DECIMAL), s.try_cast("double")))


def norm_price(cell) -> Column:
    """Price in Argentine notation: '$ 1.234,56' -> 1234.56, 'U$S 12,5' -> 12.5. Numbers pass
    through; booleans give 1.0 or 0.0; unreadable text gives null."""

    def body(c: Column) -> Column:
        return (
            F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c["kind"].isin("num", "bool"), c["num"])
            .otherwise(price_text(c["text"]))
        )

    return let(cell, body)


_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def norm_vat(cell) -> Column:
    """VAT as a fraction: 21, 0.21 and '21%' give 0.21, '10,5' gives 0.105, 'exento' null.
    Values above 1 are divided by 100."""

    def parse(s: Column) -> Column:
        return F.when(s.rlike(_FLOAT_TEXT), s.try_cast("double"))

    def body(c: Column) -> Column:
        s = strip(F.regexp_replace(F.regexp_replace(strip(c["text"]), "%$", ""), ",", "."))
        return (
            F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c["kind"].isin("num", "bool"), c["num"])
            .otherwise(let(s, parse))
        )

    return let(let(cell, body), lambda v: F.when(v > 1, v / 100).otherwise(v))


# Packaging words for the sale unit, in priority order; each also matches its plural.
SALE_UNITS = [
    ("caja", "cajas"),
    ("rollo", "rollos"),
    ("pack", "packs"),
    ("paquete", "paquetes"),
    ("kit", "kits"),
    ("par", "pares"),
    ("juego", "juegos"),
    ("set", "sets"),
    ("litro", "litros"),
    ("l", None),
    ("galon", "galones"),
    ("docena", "docenas"),
    ("bolsa", "bolsas"),
]


def sale_unit_of_text(text) -> Column:
    """First packaging word (whole word, plural allowed) of a lower-cased text, else 'un'."""

    def body(t: Column) -> Column:
        out = F.lit("un")
        for unit, plural in reversed(SALE_UNITS):
            words = unit if plural is None else f"{unit}|{plural}"
            # Most texts don't hold the word at all, which is quicker to see.
            out = F.when(t.contains(unit) & t.rlike(whole_word(words)), F.lit(unit)).otherwise(out)
        return out

    return let(strip(F.lower(text)), body)


def norm_sale_unit(cell) -> Column:
    """Sale unit from packaging words in a raw description (str cells only); default 'un'."""

    def body(c: Column) -> Column:
        return F.when(c.isNotNull() & (c["kind"] == "str"), sale_unit_of_text(c["text"])).otherwise(F.lit("un"))

    return let(cell, body)


def norm_price_basis(cell) -> Column:
    """Price basis: numbers as codes are printed, text upper-cased and kept when all digits
    or at most 15 characters."""

    def keep(s: Column) -> Column:
        return F.when(s.rlike(r"^\p{Nd}+$") | (F.length(s) <= 15), s)

    def body(c: Column) -> Column:
        return (
            F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c["kind"].isin("num", "bool"), norm_code(c))
            .otherwise(let(F.upper(strip(c["text"])), keep))
        )

    return let(cell, body)


def norm_box_quantity(cell) -> Column:
    """Units per box: whole numbers as they are, other positive numbers truncated, text reads
    its digits as one integer ('2 x 12' -> 212), nothing readable gives null."""

    def digits_value(d: Column) -> Column:
        return F.when(d != "", d.try_cast("bigint"))

    def body(c: Column) -> Column:
        num = c["num"]
        return (
            F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when((c["kind"] == "num") & is_whole(num), num.try_cast("decimal(38,0)").try_cast("bigint"))
            .when((c["kind"] == "num") & (num > 0), truncated(num).try_cast("bigint"))
            .when(c["kind"] == "num", F.lit(None).cast("bigint"))
            .when(c["kind"] == "bool", num.cast("bigint"))
            .otherwise(let(F.regexp_replace(c["text"], "[^0-9]", ""), digits_value))
        )

    return let(cell, body)


def ean_valid(ean) -> Column:
    """EAN-13 check: thirteen ASCII digits, the last equal to (10 - s mod 10) mod 10 where s
    weights the first twelve 1, 3, 1, 3, ..."""

    def body(e: Column) -> Column:
        digits = F.transform(F.split(e, ""), lambda d: d.try_cast("int"))
        total = F.aggregate(
            F.transform(F.slice(digits, 1, 12), lambda d, i: d * F.when(i % 2 == 0, 1).otherwise(3)),
            F.lit(0),
            lambda acc, d: acc + d,
        )
        check = F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))
        return F.coalesce(e.rlike("^[0-9]{13}$") & (check == F.get(digits, 12)), F.lit(False))

    return let(ean, body)

