"""Scalar rules on hand-written cells, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from tarifa.functions import values
from tarifa.functions.cells import CELL_SCHEMA, cell_string, double_repr
from tarifa.functions.text import clean_text, clean_text_columns, header_slug
from tarifa.operators.workbook import clean_names

CELL_DDL = "kind string, text string, num double"


def cells(spark, rows):
    return spark.createDataFrame(rows, CELL_DDL).select(F.struct("kind", "text", "num").cast(CELL_SCHEMA).alias("c"))


def apply(spark, rows, fn):
    df = cells(spark, rows)
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


def s(t):
    return ("str", t, None)


def n(x):
    return ("num", None, x)


def test_price(spark):
    got = apply(spark, [s("$ 1.234,56"), s("U$S 12,5"), s("$ 1.500"), s("-10"), s("1,234.56"), s("1.234.567"), s("Consultar"), n(7.5), ("bool", None, 1.0)], values.norm_price)
    assert got == [1234.56, 12.5, 1.5, -10.0, None, None, None, 7.5, 1.0]


def test_vat(spark):
    got = apply(spark, [n(21.0), n(0.21), s("21%"), s("10,5"), s("1%"), s("exento"), n(0.0)], values.norm_vat)
    assert got == [0.21, 0.21, 0.21, 0.105, 1.0, None, 0.0]


def test_code(spark):
    got = apply(spark, [n(1001.0), n(12.5), s(" 007 "), ("date", "2024-01-02", None), ("bool", None, 0.0), n(-5.0), n(1e17)], values.norm_code)
    assert got == ["1001", "12.5", "007", "2024-01-02", "False", "-5", "100000000000000000"]


def test_ean(spark):
    got = apply(spark, [n(4006381333931.0), s("400-6381 333931"), s("s/d"), ("bool", None, 1.0), n(-12.9)], values.norm_ean)
    assert got == ["4006381333931", "4006381333931", None, None, "12"]


def test_box_quantity(spark):
    got = apply(spark, [n(12.5), s("12.5"), s("2 x 12"), s("x 12"), s("granel"), n(-3.0), n(-2.5), s("99999999999999999999")], values.norm_box_quantity)
    assert got == [12, 125, 212, 12, None, -3, None, None]


def test_price_basis(spark):
    got = apply(spark, [n(100.0), s("bolsa"), s("precio por cada cien unidades"), s("")], values.norm_price_basis)
    assert got == ["100", "BOLSA", None, ""]


def test_sale_unit(spark):
    got = apply(spark, [s("Juego en caja"), s("Aceite 5 L"), s("lámpara"), s("galón"), n(3.0), s("2 Pares")], values.norm_sale_unit)
    assert got == ["caja", "l", "un", "un", "un", "par"]


def test_ean_checksum(spark):
    df = spark.createDataFrame([("4006381333931",), ("4006381333932",), ("12345678",), ("40063813339310",), (None,)], "e string")
    got = [r[0] for r in df.select(values.ean_valid(F.col("e"))).collect()]
    assert got == [True, False, False, False, False]


def test_double_repr(spark):
    xs = [1001.0, 12.5, 12345678.9, 1e16, 0.00015, 1e-05, 0.1, -0.5, 123456789012.0, 1.5e300]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(double_repr(F.col("x"))).collect()]
    assert got == [repr(x) for x in xs]


def test_cell_string(spark):
    got = apply(spark, [n(3.0), ("bool", None, 1.0), s(" a "), ("date", "2024-05-01", None)], cell_string)
    assert got == ["3.0", "True", " a ", "2024-05-01"]


def test_clean_text(spark):
    rows = [("  Taladro ★★ 500W® ",), ("5 ㎏",), ("½",), ("Brand#2",), ("Ñandú",), ("★",), ("a \tb",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in clean_text_columns(df, {"clean": "t"}).select("clean").collect()]
    assert got == ["Taladro 500W", "5 kg", "12", "Brand2", "Ñandú", None, "a b"]


def test_header_names(spark):
    df = spark.createDataFrame([(["CÓDIGO", "IVA %", "a", "a", "a 1", "nan", "", "precio_lista"],)], "raw array<string>")
    got = df.select(clean_names(F.col("raw"))).first()[0]
    assert got == ["cdigo", "iva", "a", "a_1", "a_1_1", "columna_5", "columna_6", "preciolista"]
    one = spark.createDataFrame([("Código Art.",)], "r string").select(header_slug(F.col("r"))).first()[0]
    assert one == "codigo_art"


@pytest.mark.parametrize("x", [1.015, 2.675, 0.125, -1.005])
def test_round_cents(spark, x):
    from tarifa.operators.quality import round_cents

    got = spark.createDataFrame([(x,)], "x double").select(round_cents(F.col("x"))).first()[0]
    assert got == round(x * 100) / 100 or math.isclose(got, round(x, 2))


def test_nfkc_stable_set_is_exact():
    import re
    import unicodedata

    from tarifa.functions.text import NFKC_STABLE

    stable = re.compile(f"[{NFKC_STABLE}]")
    # Every character in the set is left unchanged; every Latin-1 letter or symbol that
    # changes is outside it (C1 controls are outside too, which only costs a Python call).
    for cp in range(0x100):
        ch = chr(cp)
        changes = unicodedata.normalize("NFKC", ch) != ch
        if stable.fullmatch(ch):
            assert not changes, hex(cp)
        elif cp >= 0xA0:
            assert changes, hex(cp)


def test_csv_split(spark):
    from tarifa.sources.csv import split_fields

    rows = [('a,"b,c",d', ","), ('"x ""q""";y;', ";"), ("p|q||r", "|"), ("1\t2", "\t"), ('"",', ",")]
    df = spark.createDataFrame(rows, "t string, d string")
    got = [r[0] for r in df.select(split_fields(F.col("t"), F.col("d"))).collect()]
    assert got == [["a", "b,c", "d"], ['x "q"', "y", ""], ["p", "q", "", "r"], ["1", "2"], ["", ""]]


def test_short_cuts_of_text_rules_keep_their_results(spark):
    given = ["  Caja  x 10 ", "encajado", "2 par", "parte l", "5 ㎏ \n", "a  b", "¡Ñandú!", "-", " ", "$ 1.234,56", "U$S 12,5"]
    d = spark.createDataFrame([(i, s(t)) for i, t in enumerate(given)], "i int, c struct<kind:string,text:string,num:double>")
    got = d.select("i", clean_text("c.text"), values.norm_sale_unit("c"), values.norm_price("c")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("Caja x 10", "caja", 10.0),
        ("encajado", "un", None),
        ("2 par", "par", 2.0),
        ("parte l", "l", None),
        ("5 kg", "un", 5.0),
        ("a b", "un", None),
        ("Ñandú", "un", None),
        ("-", "un", None),
        (None, "un", None),
        ("1.234,56", "un", 1234.56),
        ("US 12,5", "un", 12.5),
    ]
