"""A training corpus from raw documents.

Five stages, each written and read again: low-quality documents go, one document of each
group of near copies stays, benchmark passages go, personal data is redacted, and what
remains is packed into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.llm import decontaminate, near_copies, packing, private_data, queries
from tarifa.session import materialize, shared_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    rejected = queries.scored(docs, queries.quality_model(spark, sf_dir)).filter(F.col("score") < queries.ACCEPTED)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 percent of its five-word
    n-grams. Texts without words are copies of nothing and stay. Of rows with equal id and text
    one stays."""
    groups = near_copies.near_copy_groups(docs, width=5, percent=80)
    kept = docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("_repeated")))
    again = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark passages, without the
    passages of 13 words or more."""
    clean = decontaminate.remove_benchmark_spans(docs, queries.table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and credentials replaced by their kind."""
    clean = private_data.redact(docs, private_data.fit_credentials(docs))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's batch: (doc_id, n_tokens, bucket_length, batch, slot)."""
    return packing.pack_documents(docs, queries.tokenizer_definition())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("private data", redact_private_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, path = queries.table(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
