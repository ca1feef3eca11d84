"""Token files with random access: directly addressable codes.

The ids of consecutive documents form segments. A segment stores its ids in levels: the first
holds the low byte of every id, the next the next byte of those ids that have one, and so on.
A continuation bitmap per level marks which ids go on, and a rank directory counts the marks
before every 512th position. The k-th id is read by one byte and one rank per level; nothing
is unpacked. Segments are rows of a Parquet table, so any store that Spark writes to will do:

part, segment   place in the token order
before          number of ids in earlier segments of the part
doc_ids, sizes  the documents and their numbers of ids, end ids included
code            the levels, as laid out by ``pack``
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifa.llm.encoding import encoder

#: Ids after which a segment is closed; documents stay whole.
SEGMENT_IDS = 1 << 18
#: Positions per entry of a rank directory.
RANK_STEP = 512


def pack(ids: np.ndarray) -> bytes:
    """A segment: number of levels, then per level its length, bytes, bitmap and directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else np.empty(0, np.uint32)
        ranks = np.concatenate([np.zeros(1, np.uint32), np.cumsum(steps, dtype=np.uint32)])
        levels.append(np.uint32(len(rest)).tobytes() + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + ranks.astype("<u4").tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return np.uint32(len(levels)).tobytes() + b"".join(levels)


class Segment:
    """Reads ids of a packed segment in place."""

    def __init__(self, code: bytes):
        self.levels, at = [], 4
        for _ in range(int.from_bytes(code[:4], "little")):
            n = int.from_bytes(code[at : at + 4], "little")
            low = np.frombuffer(code, np.uint8, n, at + 4)
            bits = np.frombuffer(code, np.uint8, -(-n // 8), at + 4 + n)
            ranks = np.frombuffer(code, "<u4", -(-n // RANK_STEP) + 1, at + 4 + n + len(bits))
            self.levels.append((low, bits, ranks))
            at += 4 + n + len(bits) + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, k: int) -> int:
        """The k-th id, from one byte and one rank per level."""
        value = 0
        for shift, (low, bits, ranks) in enumerate(self.levels):
            value |= int(low[k]) << 8 * shift
            if not bits[k >> 3] >> (k & 7) & 1:
                break
            k = self._rank(bits, ranks, k)
        return value

    @staticmethod
    def _rank(bits, ranks, k: int) -> int:
        """Number of marks before position k."""
        block = k // RANK_STEP
        before = np.unpackbits(bits[block * RANK_STEP // 8 : (k >> 3) + 1], bitorder="little")[: k - block * RANK_STEP]
        return int(ranks[block]) + int(before.sum())

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from start to end, read from just their places in each level."""
        out, target = np.zeros(end - start, np.uint32), np.arange(end - start)
        for shift, (low, bits, ranks) in enumerate(self.levels):
            if start >= end:
                break
            out[target] |= low[start:end].astype(np.uint32) << np.uint32(8 * shift)
            more = np.unpackbits(bits[start >> 3 : -(-end // 8)], bitorder="little")[start & 7 :][: end - start].astype(bool)
            start, target = self._rank(bits, ranks, start), target[more]
            end = start + len(target)
        return out


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = 0, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text with the tokenizer of ``definition`` (its JSON text), append ``end_id``
    and write the ids in ascending order of ``id`` to a new table at ``path``.

    Null and empty texts give the end id alone. Rows of one id are ordered by text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.uint32(end_id).tobytes()

    def segments(batches):
        from pyspark import TaskContext

        encode, part, number = encoder(definition.value), TaskContext.get().partitionId(), 0
        ids, sizes, codes, held, before = [], [], [], 0, 0

        def segment():
            values = [[part], [number], [before], [ids], [sizes], [pack(np.frombuffer(b"".join(codes), "<u4"))]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds)], names=["part", "segment", "before", "doc_ids", "sizes", "code"])

        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                code = (encode(t.as_py()) if t.is_valid else b"") + end
                ids.append(i)
                sizes.append(len(code) // 4)
                codes.append(code)
                held += sizes[-1]
                if held >= SEGMENT_IDS:
                    yield segment()
                    ids, sizes, codes, held, number, before = [], [], [], 0, number + 1, before + held
        if ids:
            yield segment()

    ordered = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(segments, "part int, segment int, before long, doc_ids array<long>, sizes array<long>, code binary").write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments at ``path`` with ``start``: the number of ids before each."""
    table = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda n, s: n + s)
    parts = table.groupBy(F.col("part").alias("_part")).agg(F.max(F.col("before") + size).alias("_ids"))
    earlier = F.sum("_ids").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start"))  # one row per task that wrote
    return table.join(F.broadcast(starts), F.col("part") == F.col("_part")).withColumn("start", F.col("_start") + F.col("before")).drop("_part", "_start")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from its segment."""

    def documents(batches):
        for batch in batches:
            for ids, sizes, code, start in zip(*[batch.column(k).to_pylist() for k in range(4)]):
                segment, ends = Segment(code), np.cumsum(sizes)
                crc = [zlib.crc32(segment.slice(int(e - n), int(e)).astype("<u4").tobytes()) for n, e in zip(sizes, ends)]
                yield pa.record_batch(
                    [pa.array(ids, pa.int64()), pa.array(start + ends - np.array(sizes), pa.int64()), pa.array(sizes, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    segments = read_segments(spark, path).select("doc_ids", "sizes", "code", "start")
    return segments.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
