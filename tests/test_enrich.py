"""Category rules, keyword labels and classifier-reply parsing on hand-written rows."""

import datetime

from tarifa.operators.enrich import apply_enrichment, classify_batches, keyword_labels, labels_from_replies, parse_replies, pending_batches, rule_labels


def test_rule_labels(spark):
    rules = spark.createDataFrame([(1, "INDUSTRIAL"), (3, "MAX"), (6, "MAX PLUS"), (8, "★★★★ INDUSTRIAL")], "priority int, keyword string")
    cats = spark.createDataFrame([("Sierras max plus",), ("MAX",), ("Brocas",), ("LLAVES MAX  MAX",)], "c string")
    got = {r.c: (r.keyword, r.rest) for r in rule_labels(cats, rules).collect()}
    assert got["Sierras max plus"] == ("MAX", "SIERRAS  PLUS")
    assert got["MAX"] == ("MAX", "")
    assert got["Brocas"][0] is None
    assert got["LLAVES MAX  MAX"] == ("MAX", "LLAVES")


def test_keyword_labels(spark):
    cats = spark.createDataFrame([("SIERRAS PREMIUM",), ("CAR EXPERT",), ("TALADROS",), ("PREMIUM",)], "category string")
    got = {r.category: (r.categoria_razonada, r.linea_producto, r.confianza) for r in keyword_labels(cats).collect()}
    assert got["SIERRAS PREMIUM"] == ("SIERRAS", "Premium", 0.85)
    # EXPERT comes before CAR EXPERT in the keyword order.
    assert got["CAR EXPERT"] == ("CAR", "Expert", 0.85)
    assert got["TALADROS"] == ("TALADROS", None, 0.85)
    assert got["PREMIUM"] == ("PREMIUM", "Premium", 0.85)


def test_parse_replies(spark):
    t = datetime.datetime(2026, 1, 1)
    # The replies below are made up for the test.
    rows = [
        (1, "b1", ["A", "B", "C", "D", "E"], '```json\n{"A": {"categoria_razonada": "X", "linea_producto": "L", "confianza": "0.9"}, "B": 4, "C": {"confianza": "alta"}, "D": {"categoria_razonada": null, "confianza": 1}}\n```', t),
        (2, "b2", ["A"], "Aquí está: [1,2]", t),
        (3, "b3", ["A"], None, t),
        (4, "b4", ["A"], '{"A": {"categoria_razonada": "Y"', t),
        (5, "b5", ["A"], '{"A": {"categoria_razonada": "old"}}', t),
        (6, "b5", ["A"], '{"A": {"categoria_razonada": "new"}}', t + datetime.timedelta(hours=1)),
        (7, "b6", ["A"], '{"A": {"confianza": 0.1}, "A": {"confianza": 0.2, "confianza": 0.3}}', t),
        (8, "b7", ["A"], '{"A": {}} Espero que sirva', t),
        (9, "b8", ["A"], '{"A": {"confianza": NaN}}', t),
    ]
    df = spark.createDataFrame(rows, "reply_id long, batch_id string, categories array<string>, response string, received_at timestamp")
    labels, failures = parse_replies(df)
    got = {(r.batch_id, r.category): (r.ok, r.categoria_razonada, r.linea_producto, r.confianza) for r in labels.collect()}
    assert got[("b1", "A")] == (True, "X", "L", 0.9)
    assert got[("b1", "B")] == (True, "B", None, 0.0)
    assert got[("b1", "C")] == (True, "C", None, None)
    assert got[("b1", "D")] == (True, None, None, 1.0)
    assert got[("b1", "E")] == (True, "E", None, 0.0)
    assert got[("b5", "A")] == (True, "new", None, 0.0)
    assert got[("b6", "A")] == (True, "A", None, 0.3)
    assert {b for (b, _), v in got.items() if not v[0]} == {"b2", "b3", "b4", "b7", "b8"}
    assert sorted(r.batch_id for r in failures.collect()) == ["b2", "b3", "b4", "b7", "b8"]


def test_classified_labels_reach_products(spark):
    def classify(categories):  # made up for the test: the second batch fails
        if "SIERRAS" in categories:
            raise TimeoutError
        return '{"TALADROS": {"categoria_razonada": "Taladros", "linea_producto": "Pro", "confianza": 0.7}}'

    batches = spark.createDataFrame([(0, "TALADROS"), (1, "SIERRAS")], "batch_no long, category string")
    replies = classify_batches(batches, classify)
    older = datetime.datetime(2020, 1, 1)
    # An earlier batch, made up for the test, answered the same category differently.
    earlier = spark.createDataFrame([("old", ["TALADROS"], '{"TALADROS": {"categoria_razonada": "Otra"}}', older)], replies.schema)
    labels = labels_from_replies(replies.unionByName(earlier))
    products = spark.createDataFrame([("f", 1, "Taladros", "MAX", 1.0), ("f", 2, "SIERRAS", "MAX", 1.0)], "file_id string, row long, categoria string, linea_producto string, confianza_ia double")
    got = sorted(tuple(r) for r in apply_enrichment(products, labels).collect())
    # The failed batch keeps the values of the rules, their confidence included.
    assert got == [("f", 1, "Taladros", "Pro", 0.7), ("f", 2, "SIERRAS", "MAX", 1.0)]
    carried = apply_enrichment(products, labels, carry=("batch_id",))
    assert sorted((r.row, r.batch_id) for r in carried.collect()) == [(1, "b-0"), (2, None)]


def test_only_unanswered_categories_are_sent_again(spark):
    t = datetime.datetime(2026, 1, 1)
    # Replies made up for the test: one answered, two failed.
    rows = [(1, "a", ["LIJAS"], "{}", t), (2, "b", ["PINZAS"], None, t), (3, "c", ["PINZAS"], "no", t)]
    replies = spark.createDataFrame(rows, "reply_id long, batch_id string, categories array<string>, response string, received_at timestamp")
    names = ["LIJAS", "PINZAS", *[f"TUBOS {i:02}" for i in range(20)]]
    categories = spark.createDataFrame([(n,) for n in names], "category string")
    got = {r.category: (r.attempts, r.batch_no) for r in pending_batches(categories, replies).collect()}
    assert got == {"PINZAS": (2, 0)} | {n: (0, 0) for n in names[2:21]} | {names[21]: (0, 1)}
    again = classify_batches(spark.createDataFrame([(0, "LIJAS"), (0, "PINZAS")], "batch_no long, category string"), lambda c: "{}", answered=replies)
    assert [r.categories for r in again.collect()] == [["PINZAS"]]
