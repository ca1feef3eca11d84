"""Ranked lexical search: the highest-scoring documents for every query text.

Documents are indexed in segments: per term the documents that hold it, in ascending order, with
their counts. A segment is searched in two ways at once. Short lists are summed into one array of
accumulators, term by term. Those sums then act as a single list with a known bound beside the
long lists, and documents are scored in order, block by block: a block is skipped, or left early,
once the bounds of the lists can't lift any of its documents into the ranking.

A term of weight w that occurs tf times in a document of n terms adds
``w * (10^9 * tf div (1000 * tf + 8 * m))``, where m is 100 for a document of mean length and
grows with n. Rare terms weigh more. All scores are exact integers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.llm.shipping import shipped, stored

#: Terms: runs of ASCII letters and digits and of any characters beyond ASCII, A-Z lower-cased.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Terms after which a segment is closed; documents stay whole.
SEGMENT_TERMS = 1 << 20
#: Segments in one file of a stored index; a task holds all that it reads or writes of a file.
FILE_SEGMENTS = 4
#: Terms of query texts in one pass over the index.
QUERY_TERMS = 1_000_000
#: Documents that are scored or skipped together.
BLOCK = 256
#: A list is short if it holds at most one in so many documents of its segment.
SHORT = 16
#: Percent of the length correction; the rest holds for documents of any length.
LENGTH_PERCENT = 75


class Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def index_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Segments of the index, one per row.

    ``doc_ids`` and ``lengths`` (terms with repeats) describe the documents, in ascending order of
    id. ``terms`` and ``sizes`` give each term and the length of its list; ``places`` (positions
    in ``doc_ids``) and ``counts`` hold all lists one after the other, as 32-bit integers.
    Documents without terms are left out.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, ids, found, held = Numbers(), [], [], 0

        def segment() -> pa.RecordBatch:
            order = pc.sort_indices(pa.array(ids, pa.int64()), null_placement="at_end").to_numpy()
            lengths = np.array([len(found[k]) for k in order], np.int64)
            keys = np.concatenate([found[k] for k in order]).astype(np.int64) << 32 | np.repeat(np.arange(len(order)), lengths)
            postings, counts = np.unique(keys, return_counts=True)
            values = {
                "doc_ids": pa.array([[ids[k] for k in order]], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "terms": pa.array([list(numbers)], pa.list_(pa.binary())),
                "sizes": pa.array([np.bincount(postings >> 32)], pa.list_(pa.int64())),
                "places": pa.array([postings.astype(np.uint32).tobytes()], pa.binary()),
                "counts": pa.array([counts.astype(np.uint32).tobytes()], pa.binary()),
            }
            return pa.record_batch(list(values.values()), names=list(values))

        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if words := TERM.findall((value.as_py() or b"").lower()):
                    ids.append(doc)
                    found.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                    held += len(words)
                if held >= SEGMENT_TERMS:
                    yield segment()
                    numbers, ids, found, held = Numbers(), [], [], 0
        if ids:
            yield segment()

    plain = docs.select(F.col(id).cast("bigint"), F.col(text).cast("binary"))
    return plain.mapInArrow(segments, "doc_ids array<long>, lengths array<long>, terms array<binary>, sizes array<long>, places binary, counts binary")


@dataclass
class Query:
    number: int
    id: object
    terms: dict[bytes, int]  # with the number of times each occurs


def query_blocks(items: DataFrame, id: str, text: str) -> Iterator[list[Query]]:
    """Query texts that have terms; the driver holds one block at a time."""
    block, size = [], 0
    for number, (item, value) in enumerate(items.select(F.col(id), F.col(text).cast("binary")).toLocalIterator()):
        terms = Counter(TERM.findall((value or b"").lower()))
        if terms:
            block.append(Query(number, item, dict(terms)))
            size += len(terms)
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def document_frequencies(index: DataFrame, terms: list[bytes]) -> np.ndarray:
    """How many documents hold each of ``terms``."""
    wanted = shipped(index.sparkSession, terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = pa.array(wanted(), pa.binary()), np.zeros(len(terms), np.int64)
        for batch in batches:
            at = pc.index_in(batch.column(0).flatten(), known)
            here = at.is_valid().to_numpy(zero_copy_only=False)
            np.add.at(sums, at.drop_null().to_numpy(), batch.column(1).flatten().to_numpy()[here])
        met = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(met), pa.array(sums[met])], names=["term", "docs"])

    every = np.zeros(len(terms), np.int64)
    for number, docs in index.select("terms", "sizes").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        every[number] = docs
    return every


class Ranking:
    """The ``most`` highest-scoring documents so far; of equal scores, those with the smallest ids."""

    def __init__(self, most: int):
        self.most, self.found, self.least = most, [], 1

    def add(self, documents: list[tuple[int, int | None]]) -> None:
        """Take in (score, id) pairs. ``least`` is the score from which a document may still enter."""
        self.found = sorted(self.found + documents, key=lambda d: (-d[0], d[1] is None, d[1]))[: self.most]
        if len(self.found) == self.most:
            self.least = max(1, self.found[-1][0])


class Postings:
    """A term's list in one segment, with what each document gains by it."""

    def __init__(self, places: np.ndarray, gains: np.ndarray, docs: int):
        self.places, self.gains = places, gains
        self.edges = np.searchsorted(places, np.arange(0, docs + BLOCK, BLOCK))
        self.most = np.zeros(len(self.edges) - 1, np.int64)  # highest gain in each block
        filled = np.flatnonzero(np.diff(self.edges))
        self.most[filled] = np.maximum.reduceat(gains, self.edges[filled])


def search_segment(lists: list[tuple[Postings, int]], ids: list[int | None], ranking: Ranking) -> None:
    """Rank the documents of a segment by the given lists, each with a factor."""
    size = -(-len(ids) // BLOCK) * BLOCK
    sums, long = np.zeros(size, np.int64), []
    for postings, times in lists:
        if len(postings.places) * SHORT <= len(ids):
            sums[postings.places] += postings.gains * times
        else:
            long.append((postings, times))
    bounds = [sums.reshape(-1, BLOCK).max(1), *(p.most * times for p, times in long)]
    reach = np.sum(bounds, 0)
    for block in np.flatnonzero(reach >= ranking.least).tolist():
        scores, left = sums[block * BLOCK : (block + 1) * BLOCK].copy(), int(reach[block] - bounds[0][block])
        for (postings, times), bound in sorted(zip(long, (int(b[block]) for b in bounds[1:])), key=lambda p: -p[1]):
            if int(scores.max()) + left < ranking.least:
                break
            own = slice(postings.edges[block], postings.edges[block + 1])
            scores[postings.places[own] - block * BLOCK] += postings.gains[own] * times
            left -= bound
        else:
            if len(high := np.flatnonzero(scores >= ranking.least)):
                ranking.add([(int(scores[k]), ids[block * BLOCK + k]) for k in high.tolist()])


def search(index: DataFrame, items: DataFrame, most: int = 10, id: str = "item_id", text: str = "text") -> DataFrame:
    """(id, rank, doc_id, score): the ``most`` highest-scoring documents of a stored index for every row of ``items``.

    Ranks start at 1 and are unique per row of ``items``; equal scores are ordered by document id,
    unknown ids last. Documents without a common term don't appear, so null, empty and wordless
    queries have no result. Repeated queries and documents are ranked like any others.
    """
    spark, named = index.sparkSession, f"query long, {id} {items.schema[id].dataType.simpleString()}"
    columns = "query long, doc_id long, score long"
    docs, terms = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda n, x: n + x))).first()
    docs, terms = docs or 0, terms or 0
    found, names = spark.createDataFrame([], columns), spark.createDataFrame([], named)
    for block in query_blocks(items, id, text):
        vocabulary = list({t for q in block for t in q.terms})
        held = document_frequencies(index, vocabulary)
        weights = [math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in held]
        names = names.union(spark.createDataFrame([(q.number, q.id) for q in block], named))
        found = found.union(index.mapInArrow(_searching(shipped(spark, (block, vocabulary, weights)), docs, terms, most), columns))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))))
    return ranked.filter(F.col("rank") <= most).join(names, "query").select(id, "rank", "doc_id", "score")


def _searching(queries: Callable, docs: int, terms: int, most: int) -> Callable:
    """Search the segments of a task for all queries."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, vocabulary, weights = queries()
        rankings, known = [Ranking(most) for _ in block], pa.array(vocabulary, pa.binary())
        numbers = {t: k for k, t in enumerate(vocabulary)}
        wanted = [[(numbers[t], times) for t, times in q.terms.items()] for q in block]
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, held, sizes, places, counts = (batch.column(k)[row] for k in range(6))
                ids, lengths = ids.as_py(), lengths.as_py()
                correction = np.array([8 * (100 - LENGTH_PERCENT + LENGTH_PERCENT * n * docs // terms) for n in lengths], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                places, counts = (np.frombuffer(c.as_py(), np.uint32) for c in (places, counts))
                lists: dict[int, Postings] = {}
                for at, term in enumerate(pc.index_in(held.values, known).to_pylist()):
                    if term is not None and weights[term]:
                        own = slice(ends[at], ends[at + 1])
                        where, tf = places[own].astype(np.int64), counts[own].astype(np.int64)
                        lists[term] = Postings(where, weights[term] * (1_000_000_000 * tf // (1000 * tf + correction[where])), len(ids))
                for ranking, query in zip(rankings, wanted):
                    search_segment([(lists[t], times) for t, times in query if t in lists], ids, ranking)
        rows = [(q.number, doc, score) for q, ranking in zip(block, rankings) for score, doc in ranking.found]
        yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["query", "doc_id", "score"])

    return ranked


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """Index ``docs`` (doc_id, text) and :func:`search` it for ``items`` (item_id, text)."""
    return search(stored(index_documents(docs), FILE_SEGMENTS), items, most)
