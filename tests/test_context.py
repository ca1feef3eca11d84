from tarifa.operators.context import file_currency, file_unit


def test_unit_comes_from_columns_that_are_text_in_their_first_50_values(spark):
    """The description starts below row 200; the third column names a unit only after 50 numbers."""

    def cell(text):
        return None if text is None else ("str", text, None)

    rows = []
    for ord in range(1, 301):
        description = None if ord <= 230 else "rollo 5 x" if ord == 290 else "cinta"
        size = str(ord) if ord <= 60 else "kg"
        rows.append(("a", ord, [cell("7"), cell(description), cell(size)], [0, 1, 2]))
    rows += [("b", ord, [cell("caja")], [0]) for ord in range(1, 5)]
    rows += [("c", ord, [cell("caja"), cell("x" if ord > 1 else None)], [0, 1]) for ord in range(1, 7)]
    rows += [("d", ord, [cell("caja" if ord == 1 else "cinta"), cell("x" if ord > 1 else None)], [0, 1]) for ord in range(1, 7)]
    given = spark.createDataFrame(rows, "file_id string, ord bigint, all_cells array<struct<kind:string,text:string,num:double>>, col_pos array<int>")
    found = file_unit(given, given.select("file_id").distinct()).collect()
    assert {r.file_id: r.default_unit for r in found} == {"a": "rollo", "b": None, "c": "caja", "d": None}


def test_currency_comes_from_columns_with_a_sign_among_their_first_200_values(spark):
    """File a has its sign in row 150, b in row 250; in c the column has moved in the second sheet. The lists are made up for the test."""

    def cell(text):
        return None if text is None else ("str", text, None)

    rows = [(f, 0, ord, [cell("7"), cell("US$ 5" if ord == sign else "5")]) for f, sign in (("a", 150), ("b", 250)) for ord in range(1, 301)]
    rows += [("c", 0, ord, [cell("7"), cell("5")]) for ord in range(1, 100)]
    rows += [("c", 1, ord, [cell("$ 5"), cell("7")]) for ord in range(100, 120)]
    given = spark.createDataFrame(rows, "file_id string, sheet_idx int, ord bigint, all_cells array<struct<kind:string,text:string,num:double>>")
    positions = spark.createDataFrame([("a", 0, [0, 1]), ("b", 0, [0, 1]), ("c", 0, [0, 1]), ("c", 1, [1, 0])], "file_id string, sheet_idx int, col_pos array<int>")
    found = file_currency(given, positions, given.select("file_id").distinct()).collect()
    assert {r.file_id: r.currency for r in found} == {"a": "USD", "b": None, "c": "ARS"}
