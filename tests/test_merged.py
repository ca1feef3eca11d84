"""Tables that grow by merging: late, repeated and interrupted merges. The uploads are made up here."""

import datetime

import pytest
from tarifa.plans import merged
from tarifa.sources.catalogs import latest_versions

UPLOADS = "upload_id long, supplier_id long, file_name string, file_id string, uploaded_at timestamp"
PRODUCTS = "file_id string, row long, codigo string, nombre_articulo string, precio_lista double, moneda string, ean string"


def day(n):
    return datetime.datetime(2026, 3, n, 12)


LOG = [(1, 7, "a.xlsx", "f1", day(1)), (2, 7, "a.xlsx", "f2", day(5)), (3, 7, "a.xlsx", "f3", day(9)), (4, 8, "a.xlsx", "f4", day(2)), (5, 8, "b.csv", "f5", day(2))]
ITEMS = [
    ("f1", 1, "10", "Pala", 5.0, "ARS", None), ("f1", 2, "10", "Pala bis", 9.0, "ARS", None), ("f1", 3, "", "Sin código", 1.0, "ARS", None),
    ("f2", 1, "10", "Pala", 6.0, "ARS", None), ("f3", 1, "10", "Pala nueva", 5.0, "ARS", None), ("f3", 2, "11", "Pico", None, None, "779"), ("f4", 1, "10", "Otra", 2.0, "USD", None),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(LOG, UPLOADS), spark.createDataFrame(ITEMS, PRODUCTS)


def test_a_stopped_merge_does_not_show(spark, tables, tmp_path):
    log, _ = tables
    table = merged.current_catalog(spark, str(tmp_path), buckets=2)
    table.merge(log.filter("upload_id < 3"))
    before = rows(table.read())

    def stop(facts):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        merged.MergedTable(spark, str(tmp_path), table.keys, table.fact, stop).merge(log)
    assert rows(table.read()) == before
    assert table.merge(log) > 0 and rows(table.read()) == rows(latest_versions(log))


def test_only_touched_buckets_are_written(spark, tables, tmp_path):
    log, _ = tables
    table = merged.current_catalog(spark, str(tmp_path), buckets=50)
    table.merge(log)
    runs = {b: r["run"] for b, r in table.manifest().items()}
    assert table.merge(spark.createDataFrame([(9, 8, "b.csv", "f9", day(3))], UPLOADS)) == 1
    assert sum(r["run"] != runs[b] for b, r in table.manifest().items()) == 1
    assert table.merge(log.limit(0)) == 0
