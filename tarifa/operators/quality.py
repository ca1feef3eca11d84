"""Validation and quality reports over the product table.

Rules are column expressions evaluated per product; reports are per-file aggregations with
partial (map-side) aggregation, so a file with many products never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa import model
from tarifa.functions.cells import double_repr, strip
from tarifa.functions.values import ean_valid


def _blank(c: Column) -> Column:
    return c.isNull() | (strip(c) == "")


def issue_rules(max_price: float = model.MAX_PRICE, currencies: list[str] | None = None) -> list[tuple[str, str, str, Column, Column]]:
    """(rule, field, severity, fires when, message) in emission order."""
    currencies = currencies or model.VALID_CURRENCIES
    price = F.col("precio_lista")
    ean = strip(F.col("ean"))
    moneda = strip(F.col("moneda"))
    limit = int(max_price) if float(max_price).is_integer() else max_price
    return [
        ("missing_code", "codigo", "error", _blank(F.col("codigo")), F.lit("Código de producto vacío")),
        (
            "missing_name",
            "nombre_articulo",
            "warning",
            _blank(F.col("nombre_articulo")) & _blank(F.col("modelo")) & _blank(F.col("descripcion")),
            F.lit("Nombre del artículo, modelo y descripción vacíos"),
        ),
        ("missing_price", "precio_lista", "error", price.isNull(), F.lit("Precio ausente")),
        (
            "price_range",
            "precio_lista",
            "error",
            price.isNotNull() & ~((price > 0) & (price <= max_price)),
            F.concat(F.lit("Precio inválido: "), double_repr(price), F.lit(f" (debe ser > 0 y <= {limit})")),
        ),
        (
            "bad_ean",
            "ean",
            "warning",
            ~_blank(F.col("ean")) & ~ean_valid(ean),
            F.concat(F.lit("EAN inválido (checksum incorrecto): "), ean),
        ),
        (
            "bad_currency",
            "moneda",
            "warning",
            ~_blank(F.col("moneda")) & ~moneda.isin(*currencies),
            F.concat(F.lit("Moneda no soportada: "), moneda),
        ),
    ]


def row_issues(products: DataFrame, max_price: float = model.MAX_PRICE, currencies: list[str] | None = None) -> DataFrame:
    """One row per product and broken rule: file_id, row, rule, field, message, severity."""
    structs = [
        F.when(fires, F.struct(F.lit(rule).alias("rule"), F.lit(field).alias("field"), msg.alias("message"), F.lit(sev).alias("severity")))
        for rule, field, sev, fires, msg in issue_rules(max_price, currencies)
    ]
    return products.select("file_id", "row", F.inline(F.array_compact(F.array(*structs))))


def quality_report(files: DataFrame, products: DataFrame, issues: DataFrame, pass_mark: float = model.PASS_MARK) -> DataFrame:
    """Per file of ``files``: products, error and warning issue counts, score and pass."""
    counts = products.groupBy("file_id").agg(F.count("*").alias("total_products"))
    sev = issues.groupBy("file_id").agg(
        F.count_if(F.col("severity") == "error").alias("error_count"),
        F.count_if(F.col("severity") == "warning").alias("warning_count"),
    )
    out = files.select("file_id").join(counts, "file_id", "left").join(sev, "file_id", "left")
    total = F.coalesce("total_products", F.lit(0)).cast("bigint")
    errors = F.coalesce("error_count", F.lit(0)).cast("bigint")
    warnings = F.coalesce("warning_count", F.lit(0)).cast("bigint")
    raw = F.lit(1.0) - (errors * 2.0 + warnings * 0.5) / total
    score = F.when(total == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw)))
    return out.select(
        "file_id",
        total.alias("total_products"),
        errors.alias("error_count"),
        warnings.alias("warning_count"),
        score.alias("quality_score"),
    ).withColumn("passed", F.col("quality_score") >= pass_mark)


COMPLETENESS_FIELDS = [*model.FIELD_NAMES, "confianza_ia"]
MISSING_TEXT = ["", "NaN", "nan"]


def completeness(products: DataFrame) -> DataFrame:
    """Per (file, field) with a value somewhere: the share of products with a value (not
    null and not '', 'NaN' or 'nan'), rounded half to even to 4 decimals."""
    types = dict(products.dtypes)

    def filled(c: str) -> Column:
        if types[c] == "string":
            return F.col(c).isNotNull() & ~F.col(c).isin(*MISSING_TEXT)
        return F.col(c).isNotNull()

    per_file = products.groupBy("file_id").agg(
        F.count("*").alias("_n"), *[F.count_if(filled(c)).alias(c) for c in COMPLETENESS_FIELDS]
    )
    long = per_file.unpivot(["file_id", "_n"], COMPLETENESS_FIELDS, "field", "filled")
    share = F.rint(F.col("filled") / F.col("_n") * 10000) / 10000
    return long.filter(F.col("filled") > 0).select("file_id", "field", share.alias("share"))


def duplicate_codes(products: DataFrame) -> DataFrame:
    """Products whose code appeared at a smaller row of the same file, with that first row.

    The first row per (file, code) is an aggregation (partial per task), joined back; a hot
    code does not gather its products into one window."""
    coded = products.filter(F.col("codigo").isNotNull() & (F.col("codigo") != "")).select("file_id", "row", "codigo")
    first = coded.groupBy("file_id", "codigo").agg(F.min("row").alias("previous_row"))
    return (
        coded.join(first, ["file_id", "codigo"])
        .filter(F.col("row") > F.col("previous_row"))
        .select("file_id", "row", F.col("codigo").alias("code"), "previous_row")
    )


def catalog_summary(report: DataFrame, issues: DataFrame, duplicates: DataFrame) -> DataFrame:
    """One line per file of ``report``: rows, valid rows (can be negative: issues are
    counted, not rows), errors, warnings, rows with errors, duplicates and score."""
    with_errors = issues.filter(F.col("severity") == "error").groupBy("file_id").agg(F.countDistinct("row").alias("rows_with_errors"))
    dups = duplicates.groupBy("file_id").agg(F.count("*").alias("duplicate_count"))
    r = report.join(with_errors, "file_id", "left").join(dups, "file_id", "left")
    return r.select(
        "file_id",
        F.col("total_products").alias("total_rows"),
        (F.col("total_products") - F.col("error_count")).alias("valid_rows"),
        F.col("error_count").alias("error_rows"),
        F.col("warning_count").alias("warning_rows"),
        F.coalesce("rows_with_errors", F.lit(0)).cast("bigint").alias("rows_with_errors"),
        F.coalesce("duplicate_count", F.lit(0)).cast("bigint").alias("duplicate_count"),
        "quality_score",
    )


def product_contract(products: DataFrame, run_time) -> DataFrame:
    """The strict product record: the fields that break it, in order, and its defaults."""
    price = F.col("precio_lista")
    iva = F.col("iva")
    ean = F.col("ean")
    checks = [
        ("codigo", F.col("codigo").isNull()),
        ("nombre_articulo", F.col("nombre_articulo").isNull()),
        ("precio_lista", price.isNull() | ~(price > 0)),
        ("iva", iva.isNotNull() & ~((iva >= 0) & (iva <= 100))),
        ("ean", ean.isNotNull() & ~ean.rlike("^[0-9]{13}$")),
    ]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    ts = run_time if isinstance(run_time, Column) else F.lit(run_time).cast("timestamp")
    return products.select(
        "file_id",
        "row",
        (F.size(violations) == 0).alias("accepted"),
        violations.alias("violations"),
        F.lit(1.0).alias("confianza_mapping"),
        ts.alias("fecha_importacion"),
        F.lit(None).cast("string").alias("proveedor_origen"),
    )


def round_cents(c) -> Column:
    """x*100 rounded to the nearest integer, ties to even, over 100, in double precision."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * 100) / 100

