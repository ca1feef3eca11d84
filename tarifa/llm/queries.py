"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and returns one row per document or dialogue part.
``documents`` holds (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``conversations`` (conv_id, turn, role, text).
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.llm import alignment, decontaminate, dialogues, exact_copies, language, lexical_search, near_copies, packing, quality, shards, token_files
from tarifa.llm.numbering import number_within
from tarifa.session import materialize, shared_folder

#: Quality scores from which a document is accepted.
ACCEPTED = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def held_out(id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, the items met, and whether a
    twentieth or more of the words are hit."""
    found = decontaminate.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(5).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of near-equal bytes, numbered within their shard."""
    placed = shards.shard_documents(table(spark, folder, "documents"), shards=8)
    numbered = number_within(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and read each one's place, size and checksum back."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_definition())
    return token_files.read_documents(spark, path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from labelled documents outside the held-out fold."""
    return scored(table(spark, folder, "documents"), quality_model(spark, folder)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def quality_model(spark: SparkSession, folder: str) -> quality.RuleEnsemble:
    """Rules for ``labels.quality``. Statistics are taken of labelled documents only."""
    labels = table(spark, folder, "labels").filter(~held_out("doc_id", 5, 0) & F.col("quality").isNotNull()).select("doc_id", "quality")
    bounded = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.MOST_LABELLED)
    chosen = table(spark, folder, "documents").join(F.broadcast(bounded), "doc_id", "left_semi")
    return quality.fit_rules(quality.text_statistics(chosen).join(bounded, "doc_id"), "quality", quality.STATISTICS, "doc_id")


def scored(docs: DataFrame, model: quality.RuleEnsemble) -> DataFrame:
    return quality.text_statistics(docs).withColumn("score", model.score())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leading language, learned outside the held-out fold, with its mixture."""
    docs = table(spark, folder, "documents")
    models = language.fit_languages(docs.filter(~held_out("doc_id", 4, 2)))
    found = language.language_mixtures(docs, models)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "mixture")


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, length bucket, batch and place in the batch."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_definition())


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 90 percent similarity on three-word n-grams."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"), width=3, percent=90)


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from the perspective of each of its speakers."""
    return dialogues.rotate_perspectives(table(spark, folder, "conversations"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their ids are."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_definition(), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", *alignment.NUMBERS, digest.alias("groups_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring documents for every benchmark text."""
    return lexical_search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are the same but for white space, and which one of them stays."""
    return exact_copies.exact_copies(table(spark, folder, "documents"))
