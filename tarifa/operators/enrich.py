"""Category enrichment: product-line rules, classifier batches, reply parsing and merging.

All of it works on distinct categories, which are far fewer than products, and joins the
labels back: one lookup per category however many products share it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifa import model
from tarifa.functions.cells import strip
from tarifa.operators.ordered import rank_by_range


def category_key(c) -> Column:
    """The lookup form of a category: stripped and upper-cased."""
    return F.upper(strip(F.col(c) if isinstance(c, str) else c))


def _not_blank(c: Column) -> Column:
    return c.isNotNull() & (strip(c) != "")


def rule_labels(categories: DataFrame, line_rules: DataFrame) -> DataFrame:
    """For each distinct stripped category ``c``: the first rule keyword (by priority)
    contained in its upper-case form, with every occurrence deleted (ends stripped)."""
    rules = line_rules.select("priority", "keyword", F.upper("keyword").alias("kw_upper"))
    u = F.upper(F.col("c"))
    hits = categories.join(rules, F.contains(u, F.col("kw_upper")))
    best = hits.groupBy("c").agg(F.min_by(F.struct("keyword", "kw_upper"), "priority").alias("rule"))
    return categories.join(best, "c", "left").select(
        "c",
        F.col("rule.keyword").alias("keyword"),
        strip(F.replace(F.upper(F.col("c")), F.col("rule.kw_upper"), F.lit(""))).alias("rest"),
    )


def rule_categorize(products: DataFrame, line_rules: DataFrame) -> DataFrame:
    """Products with a category: categoria split by the first matching rule into a clean
    category (upper case) and a product line; without a match the line is cleared.
    confianza_ia is 1.0. Products without a category are left out."""
    with_cat = products.filter(_not_blank(F.col("categoria"))).withColumn("c", strip(F.col("categoria")))
    labels = rule_labels(with_cat.select("c").distinct(), line_rules)
    joined = with_cat.join(labels, "c", "left")
    matched = F.col("keyword").isNotNull()
    categoria = F.when(matched & (F.col("rest") != ""), F.col("rest")).otherwise(F.col("c"))
    return joined.select(
        "file_id",
        "row",
        categoria.alias("categoria"),
        F.when(matched, F.col("keyword")).alias("linea_producto"),
        F.lit(1.0).alias("confianza_ia"),
    )


def category_batches(categorized: DataFrame, batch_size: int = model.CLASSIFIER_BATCH) -> DataFrame:
    """Distinct stripped, upper-cased categories in code-point order, numbered into batches
    of ``batch_size``."""
    cats = categorized.select(category_key("categoria").alias("category")).filter(F.col("category") != "").distinct()
    ranked = rank_by_range(cats, [], ["category"], out="pos")
    return ranked.select("category", F.floor((F.col("pos") - 1) / batch_size).cast("bigint").alias("batch_no"))


def _capitalized(word: str) -> str:
    return word[:1].upper() + word[1:].lower()


def keyword_labels(categories: DataFrame, keywords: list[str] | None = None, confidence: float = model.ENRICH_CONFIDENCE) -> DataFrame:
    """Labels without a classifier: the first keyword contained in the category is deleted
    from it (ends stripped; the category stays when nothing is left) and named as the line,
    capitalized. Confidence is fixed."""
    keywords = keywords or model.ENRICH_KEYWORDS
    cat = F.col("category")
    found = F.lit(None).cast("string")
    for kw in reversed(keywords):
        found = F.when(F.contains(cat, F.lit(kw)), F.lit(kw)).otherwise(found)
    with_kw = categories.select("category").withColumn("_kw", found)
    rest = strip(F.replace(cat, F.col("_kw"), F.lit("")))
    line = F.lit(None).cast("string")
    for kw in reversed(keywords):
        line = F.when(F.col("_kw") == kw, F.lit(_capitalized(kw))).otherwise(line)
    return with_kw.select(
        "category",
        F.when(F.col("_kw").isNotNull() & (rest != ""), rest).otherwise(cat).alias("categoria_razonada"),
        line.alias("linea_producto"),
        F.lit(confidence).alias("confianza"),
    )


def apply_enrichment(categorized: DataFrame, labels: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Merge labels (category, categoria_razonada, linea_producto, confianza) into products
    with file_id, row, categoria, linea_producto, confianza_ia. A labelled category takes the
    label's confidence and its non-empty category and line; an unlabelled one gets 0.0.
    Products without a category keep their values. ``carry`` names further label columns to
    add to the products."""
    lab = labels.select(
        *carry,
        F.col("category").alias("_key"),
        F.col("categoria_razonada").alias("_cat"),
        F.col("linea_producto").alias("_line"),
        F.col("confianza").alias("_conf"),
        F.lit(True).alias("_labelled"),
    )
    has_cat = _not_blank(F.col("categoria"))
    joined = categorized.withColumn("_key", F.when(has_cat, category_key("categoria"))).join(lab, "_key", "left")
    labelled = F.coalesce(F.col("_labelled"), F.lit(False))

    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    categoria = F.when(has_cat & labelled & present("_cat"), F.col("_cat")).otherwise(F.col("categoria"))
    linea = F.when(has_cat & labelled & present("_line"), F.col("_line")).otherwise(F.col("linea_producto"))
    conf = F.when(has_cat, F.when(labelled, F.col("_conf")).otherwise(F.lit(0.0))).otherwise(F.col("confianza_ia"))
    others = [c for c in categorized.columns if c not in ("categoria", "linea_producto", "confianza_ia")]
    return joined.select(*others, categoria.alias("categoria"), linea.alias("linea_producto"), conf.alias("confianza_ia"), *carry)


# Classifier replies ------------------------------------------------------------------------

FENCE = r"```(?:json)?\s*([\s\S]*?)\s*```"
LABEL_FIELDS = ["categoria_razonada", "linea_producto", "confianza"]


def _no_constant(name: str):
    raise ValueError(name)


@F.pandas_udf(T.StringType())
def one_json_value(texts: pd.Series) -> pd.Series:
    """The text as JSON without repeated keys (the last one counts), null unless it is exactly
    one JSON value. Spark's own parser refuses repeated keys and ignores what follows a value."""

    def rewritten(text):
        try:
            return json.dumps(json.loads(text, parse_constant=_no_constant))
        except (TypeError, ValueError, RecursionError):
            return None

    return texts.map(rewritten)


def reply_body(response) -> Column:
    """The content of the first fenced block (an optional 'json' tag dropped), stripped,
    else the whole reply stripped."""
    r = F.col(response) if isinstance(response, str) else response
    fenced = r.rlike(FENCE)
    return strip(F.when(fenced, F.regexp_extract(r, FENCE, 1)).otherwise(r))


def latest_replies(classifier_replies: DataFrame) -> DataFrame:
    """The latest reply per batch (received_at, then reply_id, if the replies have one)."""
    if "reply_id" not in classifier_replies.columns:
        classifier_replies = classifier_replies.withColumn("reply_id", F.lit(None).cast("bigint"))
    return classifier_replies.groupBy("batch_id").agg(
        F.max_by(F.struct("reply_id", "categories", "response", "received_at"), F.struct("received_at", "reply_id")).alias("r")
    ).select("batch_id", "r.*")


def parse_replies(classifier_replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels per requested category of each batch's latest reply, and one error row per
    failed batch (null reply, invalid JSON or a top level that is not an object)."""
    latest = latest_replies(classifier_replies)
    parsed = latest.withColumn("_json", F.try_parse_json(one_json_value(reply_body(F.col("response")))))
    obj = F.expr("try_cast(_json AS map<string, variant>)")
    parsed = parsed.withColumn("_obj", obj)
    ok = F.col("_obj").isNotNull()
    per_cat = parsed.select("batch_id", "_obj", ok.alias("ok"), F.explode("categories").alias("category"))
    entry = F.expr("try_cast(try_element_at(_obj, category) AS map<string, variant>)")
    e = per_cat.withColumn("_e", F.when(F.col("ok"), entry))
    has = F.col("_e").isNotNull()

    def field(name: str) -> Column:
        return F.expr(f"try_element_at(_e, '{name}')")

    cat_v = field("categoria_razonada")
    line_v = field("linea_producto")
    conf_v = field("confianza")
    categoria = F.when(cat_v.isNull(), F.col("category")).otherwise(F.try_variant_get(cat_v, "$", "string"))
    conf = F.when(conf_v.isNull(), F.lit(0.0)).otherwise(F.try_variant_get(conf_v, "$", "double"))
    labels = e.select(
        "batch_id",
        "category",
        "ok",
        F.when(~F.col("ok"), F.lit(None)).when(has, categoria).otherwise(F.col("category")).cast("string").alias("categoria_razonada"),
        F.when(has, F.try_variant_get(line_v, "$", "string")).cast("string").alias("linea_producto"),
        F.when(~F.col("ok"), F.lit(None)).when(has, conf).otherwise(F.lit(0.0)).cast("double").alias("confianza"),
    )
    error = (
        F.when(F.col("response").isNull(), F.lit("respuesta vacía"))
        .when(F.col("_json").isNull(), F.lit("JSON inválido"))
        .otherwise(F.lit("la respuesta no es un objeto JSON"))
    )
    failures = parsed.filter(~ok).select("batch_id", "reply_id", "received_at", error.alias("error"))
    return labels, failures


def labels_from_replies(classifier_replies: DataFrame) -> DataFrame:
    """One label per requested category for ``apply_enrichment``, with the batch it came from.

    The latest batch that answered a category counts. A category that only failed batches
    requested gets an empty label of full confidence and no batch, so its products keep the
    values of the rules.
    """
    labels, _ = parse_replies(classifier_replies)
    times = latest_replies(classifier_replies).select("batch_id", "received_at", "reply_id")
    label = F.struct(*LABEL_FIELDS, "batch_id")
    order = F.when(F.col("ok"), F.struct("received_at", "reply_id", "batch_id"))
    best = labels.join(times, "batch_id").groupBy("category").agg(F.bool_or("ok").alias("ok"), F.max_by(label, order).alias("l"))
    return best.select(
        "category",
        *[F.when(F.col("ok"), F.col(f"l.{c}")).alias(c) for c in ("categoria_razonada", "linea_producto")],
        F.when(F.col("ok"), F.col("l.confianza")).otherwise(1.0).alias("confianza"),
        F.when(F.col("ok"), F.col("l.batch_id")).alias("batch_id"),
    )


def unanswered(categories: DataFrame, classifier_replies: DataFrame) -> DataFrame:
    """The rows of ``categories`` (a category column) that no batch's latest reply answers."""
    labels, _ = parse_replies(classifier_replies)
    return categories.join(labels.filter("ok").select("category").distinct(), "category", "left_anti")


def pending_batches(categories: DataFrame, classifier_replies: DataFrame) -> DataFrame:
    """The categories that still need the classifier, in new batches, with the number of
    batches that already requested each: the input of ``classify_batches`` after a stop."""
    sent = classifier_replies.select("batch_id", F.explode("categories").alias("category"))
    attempts = sent.groupBy("category").agg(F.countDistinct("batch_id").alias("attempts"))
    batches = category_batches(unanswered(categories, classifier_replies).withColumnRenamed("category", "categoria"))
    return batches.join(attempts, "category", "left").select("category", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "batch_no")


# Classifier calls --------------------------------------------------------------------------

REQUEST_SCHEMA = "batch_no bigint, categories array<string>"
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("response", T.StringType()),
    ]
)


def batch_requests(batches: DataFrame) -> DataFrame:
    """One request per batch: its sorted categories (at most the batch size)."""
    return batches.groupBy("batch_no").agg(F.sort_array(F.collect_list("category")).alias("categories"))


def classify_batches(
    batches: DataFrame,
    classifier: Callable[[list[str]], str | None],
    answered: DataFrame | None = None,
    batch_prefix: str = "b-",
) -> DataFrame:
    """Send each batch to ``classifier`` (categories in, raw reply text out) on the
    executors and return batch_id, categories, response, received_at.

    A reply that raises is recorded as a null response, so the batch parses as failed and
    keeps its rule labels. ``answered`` (a table of earlier replies) removes the categories
    that a reply answered, so a rerun sends only what is missing or failed; give such a rerun
    its own ``batch_prefix``.
    """
    requests = batch_requests(batches if answered is None else unanswered(batches, answered))

    def call(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for batch_no, cats in zip(frame["batch_no"], frame["categories"]):
                cats = list(cats)
                try:
                    reply = classifier(cats)
                except Exception:
                    # A failed call is a failed batch, not a failed job.
                    reply = None
                out.append((f"{batch_prefix}{int(batch_no)}", cats, reply))
            yield pd.DataFrame(out, columns=["batch_id", "categories", "response"])

    return requests.mapInPandas(call, REPLY_SCHEMA).withColumn("received_at", F.current_timestamp())


def keyword_classifier(keywords: list[str] | None = None, confidence: float = model.ENRICH_CONFIDENCE) -> Callable[[list[str]], str]:
    """A deterministic classifier answering like ``keyword_labels``, as JSON text. It stands
    in for a remote model where none is configured."""
    keywords = keywords or model.ENRICH_KEYWORDS

    def classify(categories: list[str]) -> str:
        out = {}
        for cat in categories:
            hit = next((k for k in keywords if k in cat), None)
            rest = cat.replace(hit, "").strip() if hit else ""
            out[cat] = {
                "categoria_razonada": rest or cat,
                "linea_producto": _capitalized(hit) if hit else None,
                "confianza": confidence,
            }
        return json.dumps(out, ensure_ascii=False)

    return classify
