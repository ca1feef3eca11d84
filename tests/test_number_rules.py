"""Rules whose results depend on exact numbers, delimiters or row order."""

import pytest
from pyspark.sql import functions as F

from tarifa.functions.fuzzy import best_match, ratio, weighted_ratio
from tarifa.functions.values import norm_box_quantity, norm_code, norm_ean
from tarifa.operators.enrich import parse_replies
from tarifa.operators.ordered import rank_by_range
from tarifa.sources.csv import split_fields


@pytest.mark.parametrize(
    ("number", "code", "ean", "box"),
    [(31304899.999999996, "31304899.999999996", "31304899", 31304899), (12.00001, "12.00001", "12", 12), (0.99999, "0.99999", "0", 0), (1001.0, "1001", "1001", 1001)],
)
def test_numbers_are_not_rounded(spark, number, code, ean, box):
    cell = spark.createDataFrame([(("num", None, number),)], "c struct<kind:string,text:string,num:double>")
    row = cell.select(norm_code(F.col("c")), norm_ean(F.col("c")), norm_box_quantity(F.col("c"))).first()
    assert tuple(row) == (code, ean, box)


def test_csv_quotes(spark):
    lines = [('10,5" tubo,x', ["10", '5" tubo', "x"]), ('"a,""b""",,c', ['a,"b"', "", "c"]), ("a,b,", ["a", "b", ""]), (",".join(['"x"'] * 20_000), ["x"] * 20_000)]
    df = spark.createDataFrame([(line,) for line, _ in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.lit(","))).collect()]
    assert got == [fields for _, fields in lines]


def test_text_after_a_reply_fails_its_batch(spark):
    """The replies are made up for the test."""
    good = '{"A": {"categoria_razonada": "B", "confianza": 0.5}}'
    rows = [(1, "x", ["A"], good + " Espero que sirva"), (2, "y", ["A"], good), (3, "z", ["A"], "")]
    replies = spark.createDataFrame(rows, "reply_id long, batch_id string, categories array<string>, response string").withColumn("received_at", F.current_timestamp())
    labels, failures = parse_replies(replies)
    assert {r["batch_id"]: (r["ok"], r["categoria_razonada"]) for r in labels.collect()} == {"x": (False, None), "y": (True, "B"), "z": (False, None)}
    assert {r["batch_id"] for r in failures.collect()} == {"x", "z"}


def test_ranks_of_a_large_group_with_other_columns(spark):
    rows = spark.range(200_000).select((F.col("id") % 3 == 0).alias("g"), F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("payload"))
    ranked = rank_by_range(rows, ["g"], ["v"], num_partitions=16)
    for r in ranked.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("d"), F.max("rank").alias("m")).collect():
        assert r["n"] == r["d"] == r["m"]


def test_best_match_equals_scoring_every_synonym():
    synonyms = [("precio", "a"), ("precio lista", "b"), ("codigo", "c"), ("cod", "d"), ("descripcion del articulo", "e"), ("precio lista", "f"), ("u", "g")]
    for query in ["precio de lista con iva", "codigos", "descripcion", "zzz", "precio lista", "u", "marca y modelo del articulo en oferta", "pre"]:
        for threshold in (0.0, 60.0, 85.0):
            scores = [(weighted_ratio(query, s), f) for s, f in synonyms]
            over = [x for x in scores if x[0] >= threshold]
            under = [x for x in scores if x[0] < threshold]
            best = max(over, key=lambda x: x[0]) if over else (0.0, None)
            below = max(under, key=lambda x: x[0]) if under else (0.0, None)
            assert best_match(query, synonyms, threshold) == (best[1], best[0], below[1], below[0])


def test_partial_windows():
    from tarifa.functions.fuzzy import partial_ratio

    for a, b in [("abc", "xxabxcxx"), ("precio", "el precio"), ("aa", "bbbb"), ("hola", "aloh hoa ola")]:
        assert partial_ratio(a, b) == max(ratio(a, b[i : i + len(a)]) for i in range(len(b) - len(a) + 1))
