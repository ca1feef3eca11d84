"""Exact copies by chunk recipes, with Spark functions only.

Texts are equal if they are the same without ASCII white space. Each text is cut into chunks
where its content says so, after the end of a sentence, and described by its recipe: the ordered
list of its chunks' identifiers. Long texts move once at most, as distinct chunks, to verify that
no identifier stands for two chunks; from then on only recipes are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa.llm.shipping import stored

WHITE = " \t\n\x0b\x0c\r"
#: A chunk ends with the first sentence after 512 characters, and after 4,096 in any case.
CHUNK = r"(?s).{512,4095}?[.!?…。]|.{1,4096}"


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the row with the most characters stays, of those the one with the smallest id;
    ``keep_id`` is its id. Unknown ids come last, and of rows that are equal in all this one stays.
    Null, empty and blank texts equal each other. ``text_sha256`` is the digest of the text without
    white space. Other columns are ignored.

    ``identifier`` maps a chunk to 64 bits. Chunks that share theirs with a different one (of n
    chunks, about n^2 / 2^65 pairs) are written out in the recipes.
    """
    bare = F.translate(F.coalesce(F.col(text), F.lit("")), WHITE, "")
    plain = docs.select(F.col(id).alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("size"), bare.alias("bare"))
    cut = plain.withColumn("chunks", F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)))
    chunks = cut.select(F.explode("chunks").alias("chunk")).select("chunk", identifier(F.col("chunk")).alias("number"))
    shared = [row[0] for row in chunks.groupBy("number").agg(F.count_distinct("chunk").alias("n")).filter("n > 1").select("number").collect()]
    spelled = F.filter("chunks", lambda c: identifier(c).isin(shared)) if shared else F.array().cast("array<string>")
    recipes = stored(
        cut.select(
            "id",
            "size",
            F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
            F.transform("chunks", lambda c: identifier(c)).alias("numbers"),
            spelled.alias("spelled"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    first = F.min(F.struct(-F.col("size"), F.col("id").isNull(), F.col("id").alias("id"), F.col("row").alias("row")))
    groups = recipes.groupBy(F.col("numbers").alias("_numbers"), F.col("spelled").alias("_spelled")).agg(F.count("*").alias("rows"), first.alias("first"))
    same = (F.col("numbers") == F.col("_numbers")) & (F.col("spelled") == F.col("_spelled"))
    placed = recipes.join(groups.filter("rows > 1"), same, "left")
    alone = F.col("rows").isNull()
    return placed.select(
        F.col("id").alias(id),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
