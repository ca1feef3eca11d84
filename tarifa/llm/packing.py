"""Batches with the least padding: optimal length buckets.

Texts of one bucket are padded to the bucket's length. Dynamic programming over the global
histogram of lengths finds the bucket lengths that need the least padding in total. Inside a
bucket, batches take as many texts as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa.llm.encoding import encoder
from tarifa.llm.numbering import number_within
from tarifa.session import materialize

#: Bucket lengths have so many significant bits, which bounds the histogram to some 2,000
#: entries for any data and adds under 2 percent to a length above 127.
BITS = 7


def token_counts(text: Column, definition: str) -> Column:
    """Number of ids of a text in the tokenizer of ``definition`` (its JSON text); null: 0."""

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(definition)
        for batch in texts:
            yield pa.array([len(encode(t.as_py())) // 4 if t.is_valid else 0 for t in batch], pa.int64())

    return F.arrow_udf(count, "long")(text)


def rounded_up(length: Column) -> Column:
    """The least possible bucket length that holds ``length``."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) + 0.5)) - (BITS - 1), F.lit(0)))
    return (F.ceil(F.greatest(length, F.lit(1)) / step) * step).cast("bigint")


def bucket_lengths(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The at most ``buckets`` of the ascending ``lengths`` to pad to, with the least padding."""
    n = len(lengths)
    if n <= buckets:
        return list(lengths)
    size, held = np.array(lengths, float), np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    # cost[i, j]: padded tokens of lengths i..j in one bucket; the texts' own tokens are the same for any choice
    cost = np.where(np.arange(n)[:, None] <= np.arange(n), (held[1:] - held[:-1, None]) * size, np.inf)
    best, cuts = cost[0], []
    for _ in range(buckets - 1):
        total = np.vstack([np.full(n, np.inf), best[:-1, None] + cost[1:]])
        total[0] = cost[0]
        cuts.append(total.argmin(0))
        best = total.min(0)
    chosen, j = [], n - 1
    for cut in reversed([np.zeros(n, int), *cuts]):
        chosen.append(lengths[j])
        if not (i := int(cut[j])):
            break
        j = i - 1
    return chosen[::-1]


def length_batches(rows: DataFrame, length: str, order: list[str], buckets: int = 8, budget: int = 65_536) -> DataFrame:
    """Add ``bucket_length``, ``batch`` and ``slot`` to every row of ``rows`` (a stored table).

    A batch is known by its bucket length and number; it holds at most ``budget`` tokens with
    padding, or one longer text. ``slot`` is the place within it. ``order`` tells rows apart;
    equal rows get different slots. Lengths below 1 count as 1. No rows give no batches.
    """
    sized = rows.withColumn("_most", rounded_up(F.col(length)))
    histogram = sorted((r[0], r[1]) for r in sized.groupBy("_most").count().collect())
    chosen = bucket_lengths([a for a, _ in histogram], [b for _, b in histogram], buckets)
    bucket = F.coalesce(*[F.when(F.col("_most") <= n, F.lit(n)) for n in chosen], F.lit(0)).cast("bigint")
    placed = number_within(sized.withColumn("bucket_length", bucket).drop("_most"), ["bucket_length"], order, "_place")
    each = F.greatest(F.floor(F.lit(budget) / F.col("bucket_length")), F.lit(1))
    return placed.withColumn("batch", F.floor(F.col("_place") / each)).withColumn("slot", F.col("_place") % each).drop("_place")


def pack_documents(docs: DataFrame, definition: str, buckets: int = 8, budget: int = 65_536, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, bucket_length, batch, slot) for every row of ``docs``.

    Null and empty texts have no tokens and lie in the shortest bucket.
    """
    rows = materialize(docs.select(F.col(id), token_counts(F.col(text), definition).alias("n_tokens")))
    return length_batches(rows, "n_tokens", [id], buckets, budget)
