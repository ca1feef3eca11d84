"""Results stored by several runs and read back. The products below are made up for the test."""

from types import SimpleNamespace

import pytest

from tarifa.plans import results

PRODUCT = "file_id string, row long, codigo string, nombre_articulo string, precio_lista double, iva double, ean string"


@pytest.fixture()
def run_of(spark):
    replies = spark.createDataFrame([(1, "b", ["A"], None, None)], "reply_id long, batch_id string, categories array<string>, response string, received_at timestamp")
    uploads = spark.createDataFrame([(1, "f1", True), (2, "f9", False)], "upload_id long, file_id string, accepted boolean")

    def make(files, products, issues=()):
        frame = lambda rows: spark.createDataFrame(list(rows), "file_id string, row long")
        return SimpleNamespace(
            t=SimpleNamespace(spark=spark, classifier_replies=replies),
            files=spark.createDataFrame([(f,) for f in files], "file_id string"),
            uploads=uploads,
            products=spark.createDataFrame(products, PRODUCT),
            issues=frame(issues),
            duplicates=frame([]),
            summary=frame((f, 0) for f in files),
            title_rows=frame([]),
            mapping_audit=spark.createDataFrame([(f, 0, "Precio") for f in files], "file_id string, union_pos int, source_column string"),
        )

    return make


def test_rerun_replaces_a_file_and_leaves_the_others(spark, run_of, tmp_path):
    path = str(tmp_path)
    old = [("f1", 1, "10", "Taladro", 5.0, 0.21, None), ("f1", 2, "11", "Sierra", None, None, "12"), ("f2", 1, "7", "Lija", 1.0, 0.21, None)]
    new = [("f1", 1, "10", "Taladro", 6.0, 0.21, None)]
    stored = lambda name: sorted(tuple(r) for r in results.published(spark, path, name).collect())
    first = results.publish(run_of(["f1", "f2", "f3"], old, [("f1", 2)]), path)
    assert sorted(tuple(r) for r in first.collect()) == [("f1", 2, 1, 0, 1), ("f2", 1, 0, 0, 1), ("f3", 0, 0, 0, 1)]
    assert stored("products") == old
    second = results.publish(run_of(["f1"], new), path)
    assert [tuple(r) for r in second.collect()] == [("f1", 1, 0, 0, 1)]
    assert stored("products") == [*new, old[2]]
    assert stored("issues") == []  # the rerun found none
    results.publish(run_of(["f1"], new), path)
    assert stored("products") == [*new, old[2]]


def test_rows_set_aside_are_stored(spark, run_of, tmp_path):
    results.publish(run_of(["f1"], [("f1", 1, "10", "Taladro", 5.0, 0.21, None), ("f1", 2, "11", "Sierra", None, None, "12")]), str(tmp_path), audit=True)
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert [(r.row, r.violations) for r in read("rejected_products").collect()] == [(2, ["precio_lista", "ean"])]
    assert [r.upload_id for r in read("rejected_uploads").collect()] == [2]
    assert [r.batch_id for r in read("failed_replies").collect()] == ["b"]
