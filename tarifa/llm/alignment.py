"""Cross-tokenizer alignment: which ids of two tokenizers stand for the same text.

Byte offsets where tokens of both tokenizers end cut a text into groups; every id of the first
in a group is linked with every id of the second. Two passes read the documents:

1. Each task counts in how many of its documents a pair of ids is linked. The distinct pairs get
   a minimal perfect hash, and the counts of all tasks become dense vectors indexed by it, which
   are summed in a tree.
2. The documents are aligned again, and their links looked up. The pair itself is kept beside
   its count, so a pair that was never counted isn't mistaken for another.

Neither tokenizer joins a space with the word before it, so texts are aligned word by word and
repeated words only once.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.llm.encoding import worker_memory
from tarifa.llm.near_copies import mixed
from tarifa.llm.shipping import shipped, stored

#: Distinct pairs whose counts a task holds at once (some 20 bytes each). More take more passes.
MOST_PAIRS = 8_000_000
#: Words that a task remembers between batches of documents.
REMEMBERED = 400_000
#: Pairs that a task gathers before it counts them.
GATHERED = 4_000_000
#: Partial sums that one task adds up.
FAN_IN = 32
#: Texts that are aligned at once.
ROWS = 1_000
#: The lower half of a 64-bit number, where ids stand.
ID = 0xFFFFFFFF
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
#: A space between words: one that ends no run of spaces and starts none of white space.
BETWEEN = re.compile(r"(?<=[^ ]) (?=\S)")
#: Spaces of other kinds.
ELSEWHERE = re.compile(r"^ | \s| $")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokens(definition: str) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes]]:
    """An encoder of words after a space and the bytes of every id, from the JSON text of a
    byte-level BPE whose ids follow the order of its merges. Special tokens are plain text."""
    import tiktoken

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    tokenizer = json.loads(definition)
    special = {t["content"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda words: [encoding.encode_ordinary(" " + w) for w in words], {i: t for t, i in ranks.items()}


def piece_tokens(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes]]:
    """An encoder of words after a space and the bytes of every id, from a sentencepiece model."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def value(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return lambda words: pieces.encode(words, num_threads=1), {i: value(i) for i in range(pieces.get_piece_size())}


def combined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) for the distinct pairs in each group, from tokens as group << 32 | id."""
    (a, times_a), (b, times_b) = (np.unique(x, return_counts=True) for x in (a, b))
    partners = np.bincount(b >> 32, minlength=int(a[-1] >> 32) + 1 if len(a) else 0)
    first = (np.cumsum(partners) - partners)[a >> 32]
    repeats = partners[a >> 32]
    own = np.repeat(np.arange(len(a)), repeats)
    other = np.arange(len(own)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + np.repeat(first, repeats)
    return a[own] >> 32, (a[own] & ID) << 32 | b[other] & ID, times_a[own] * times_b[other]


class Words:
    """Aligned words with a number each, and what is known of them by number."""

    def __init__(self, definition: str, model: bytes):
        self.encoders, self.bytes = zip(byte_level_tokens(definition), piece_tokens(model))
        self.lengths = [np.array([len(known.get(i, b"")) for i in range(max(known) + 1)]) for known in self.bytes]
        # Every id of a and of b as text, followed by one more id of its group or by the end of its side.
        self.shown = [f"{i}{mark}" for known, end in zip(self.lengths, "|;") for mark in ("," + end) for i in range(len(known))]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []  # as text
        self.wrong: set[int] = set()  # words that the tokens don't give back
        self.pairs: list[bytes] = []  # links as a << 32 | b
        self.times: list[bytes] = []  # how often the word has each link
        self.sizes = np.empty((0, 3), np.int64)  # tokens a, tokens b, groups
        self.forget_counts()

    def forget_counts(self) -> None:
        self.facts = np.empty((0, 6), np.int64)

    def numbered(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's words; new words are aligned first."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        split = [(BETWEEN.split(t) if ELSEWHERE.search(t) else t.split(" ")) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.numbers))
        if new:
            self._align(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.groups))))
        return [list(map(self.numbers.__getitem__, words)) for words in split]

    def _align(self, new: list[str]) -> None:
        tokens = [encode(new) for encode in self.encoders]
        whole, wrong = (" " + " ".join(new)).encode(), set()
        for ids, known in zip(tokens, self.bytes):
            if b"".join(map(known.__getitem__, chain.from_iterable(ids))) != whole:
                wrong |= {k for k, (word, own) in enumerate(zip(new, ids)) if b"".join(map(known.__getitem__, own)) != (" " + word).encode()}
        tokens = [[[] if k in wrong else own for k, own in enumerate(ids)] if wrong else ids for ids in tokens]
        sizes = np.array([list(map(len, ids)) for ids in tokens], np.int64)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n) for ids, n in zip(tokens, sizes.sum(1)))
        # Words follow each other, so their tokens end at common offsets, and groups never span two words.
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b))]
        cuts = [np.isin(x, y, assume_unique=True) for x, y in (ends, ends[::-1])]
        group_a, group_b = (np.cumsum(c) - c for c in cuts)
        word = np.repeat(np.arange(len(new)), sizes[0])[cuts[0]]  # of each group
        groups = np.bincount(word, minlength=len(new))
        per_group = [np.bincount(g, minlength=len(word)) for g in (group_a, group_b)]

        text = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = map(len, self.lengths)
        text[np.arange(len(a)) + (np.cumsum(per_group[1]) - per_group[1])[group_a]] = a + n_a * cuts[0]
        text[np.arange(len(b)) + np.cumsum(per_group[0])[group_b]] = b + 2 * n_a + n_b * cuts[1]
        parts, at = list(map(self.shown.__getitem__, text.tolist())), np.cumsum([0, *sizes.sum(0)]).tolist()
        self.wrong |= {len(self.groups) + k for k in wrong}
        self.groups += ["".join(parts[i:j])[:-1] for i, j in pairwise(at)]

        group, pairs, times = combined(group_a << 32 | a, group_b << 32 | b)
        at = (8 * np.searchsorted(word[group], np.arange(len(new) + 1))).tolist()
        for column, values in ((self.pairs, pairs.tobytes()), (self.times, times.tobytes())):
            column += [values[i:j] for i, j in pairwise(at)]
        self.sizes = np.concatenate([self.sizes, np.stack([*sizes, groups], 1)])

    def alignable(self, words: list[int]) -> bool:
        return not self.wrong or self.wrong.isdisjoint(words)

    def counted(self, table: PairTable) -> np.ndarray:
        """Per word: tokens a, tokens b, groups, links, links that are their first id's best, sum of counts."""
        first = len(self.facts)
        pairs, times = (np.frombuffer(b"".join(column[first:]), np.int64) for column in (self.pairs, self.times))
        counts, best = table.look_up(pairs)
        owner = np.repeat(np.arange(len(self.pairs) - first), [len(p) // 8 for p in self.pairs[first:]])
        new = np.zeros((len(self.pairs) - first, 6), np.int64)
        new[:, :3] = self.sizes[first:]
        for column, values in enumerate((times, times * best, times * counts), 3):
            np.add.at(new[:, column], owner, values)
        self.facts = np.concatenate([self.facts, new])
        return self.facts


def counted_pairs(docs: DataFrame, words: Callable[[], Words]) -> DataFrame:
    """(pair, docs): how many documents of a task link a pair of ids. ``docs`` holds texts only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gathered, held = words(), [], 0

        def sums() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.record_batch([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "docs"])

        for batch in (large.slice(at, ROWS) for large in batches for at in range(0, len(large), ROWS)):
            for own in known.numbered(batch.column(0).to_pylist()):
                if own and known.alignable(own):
                    gathered.append(np.unique(np.frombuffer(b"".join(map(known.pairs.__getitem__, set(own))), np.int64)))
                    held += len(gathered[-1])
                if held >= GATHERED:
                    yield sums()
                    gathered, held = [], 0
        if gathered:
            yield sums()

    return docs.mapInArrow(count, "pair long, docs long")


class PerfectHash:
    """Numbers distinct keys from 0 without gaps, in some four bits a key.

    Each level has twice as many places as keys are left. Keys alone in their place stay there,
    the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, first = [], 0
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = self._places(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            marks = np.packbits(alone, bitorder="little").view("<u8")
            ends = first + np.cumsum(np.bitwise_count(marks), dtype=np.int64)
            self.levels.append((marks, np.concatenate([[first], ends[:-1]])))
            first, keys = int(ends[-1]), keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = mixed(np.array([level + 1], np.uint64))
        return (mixed(keys.view(np.uint64) ^ salt) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; a key that wasn't given at the start has any number or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (marks, before) in enumerate(self.levels):
            at = self._places(keys[left], level, 64 * len(marks))
            mark, bit = marks[at >> 6], (at & 63).astype(np.uint64)
            here = (mark >> bit & np.uint64(1)).astype(bool)
            lower = mark & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[at >> 6] + np.bitwise_count(lower))[here]
            left = left[~here]
        return found


@dataclass
class PairTable:
    """Document counts of pairs by their perfect hash, and the highest count of each first id."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair (0 if it is not in the table) and whether its first id has no higher."""
        if not len(self.keys) or not len(pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.hash(pairs)
        known = self.keys[at] == pairs
        counts = np.where(known, self.counts[at], 0)
        return counts, known & (counts == self.best[np.where(known, pairs >> 32, 0)])


def pair_tables(seen: DataFrame, most: int = MOST_PAIRS) -> Iterator[PairTable]:
    """Tables of about ``most`` pairs from the stored counts of all tasks. All pairs of one first id are in one table."""
    tables = max(1, -(-seen.select("pair").distinct().count() // most))
    for number in range(tables):
        own = seen.filter(F.pmod(F.shiftright("pair", 32), F.lit(tables)) == number)
        pairs = own.select("pair").distinct().toArrow().column("pair").to_numpy()
        order = PerfectHash(pairs)
        keys = np.empty(len(pairs), np.int64)
        keys[order(pairs)] = pairs
        hashed = shipped(seen.sparkSession, order)

        def vector(batches: Iterator[pa.RecordBatch], size: int = len(keys), hashed=hashed) -> Iterator[pa.RecordBatch]:
            place, counts = hashed(), np.zeros(size, np.int64)
            for batch in batches:
                np.add.at(counts, place(batch.column(0).to_numpy()), batch.column(1).to_numpy())
            yield pa.record_batch([pa.array([counts.tobytes()], pa.binary())], names=["counts"])

        vectors = own.select("pair", "docs").mapInArrow(vector, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
        depth = max(2, math.ceil(math.log(max(2, vectors.getNumPartitions()), FAN_IN)))
        counts = vectors.treeReduce(np.add, depth) if len(keys) else np.empty(0, np.int64)
        best = np.zeros(int(keys.max() >> 32) + 1 if len(keys) else 0, np.int64)
        np.maximum.at(best, keys >> 32, counts)
        yield PairTable(order, keys, counts, best)


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, id: str = "doc_id", text: str = "text", most_pairs: int = MOST_PAIRS) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of ``docs``.

    ``definition`` is the JSON text of a byte-level BPE (a), ``model`` a sentencepiece model (b).
    A text is encoded with a space in front. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.
    A link's count is the number of rows of ``docs`` that hold its two ids linked: ``count_sum``
    adds the counts of a text's links, ``n_best`` is the number of links whose count is the
    highest of their first id. Null and empty texts, and texts that the tokens of one of the
    tokenizers don't give back, have no tokens: zeros and an empty string. Rows with one id stay
    separate; other columns are ignored.
    """
    spark = docs.sparkSession
    kind = docs.schema[id].dataType.simpleString()
    parts = shipped(spark, (definition, model))

    def words() -> Words:
        memory, given = worker_memory("aligned words"), parts()
        key = hash(given)
        if key not in memory:
            memory.clear()
            memory[key] = Words(*given)
        return memory[key]

    plain = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    seen = stored(counted_pairs(plain.select("text"), words))
    found = plain.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    earlier = None
    for table in pair_tables(seen, most_pairs):
        if earlier is not None:  # stored in between, so that a task holds one table at a time
            found = stored(found.mapInArrow(_adding(words, earlier), f"id {kind}, text string, n_best long, count_sum long"))
        earlier = shipped(spark, table)
    numbers = ", ".join(f"{n} long" for n in NUMBERS)
    return found.mapInArrow(_adding(words, earlier, whole=True), f"id {kind}, {numbers}, groups string").withColumnRenamed("id", id)


def _adding(words: Callable[[], Words], table: Callable[[], PairTable], whole: bool = False) -> Callable:
    """Adds the counts of one table; ``whole`` gives the result's columns."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs = words(), table()
        known.forget_counts()
        for batch in (large.slice(at, ROWS) for large in batches for at in range(0, len(large), ROWS)):
            texts = [own if known.alignable(own) else [] for own in known.numbered(batch.column(1).to_pylist())]
            facts = known.counted(pairs)
            sums = np.array([facts[own].sum(0) for own in texts], np.int64).reshape(-1, 6)
            sums[:, 4] += batch.column(2).to_numpy()
            sums[:, 5] += batch.column(3).to_numpy()
            columns = [pa.array(np.ascontiguousarray(c)) for c in sums.T]
            if whole:
                groups = pa.array([";".join(map(known.groups.__getitem__, own)) for own in texts], pa.string())
                yield pa.record_batch([batch.column(0), *columns, groups], names=["id", *NUMBERS, "groups"])
            else:
                yield pa.record_batch([batch.column(0), batch.column(1), *columns[4:]], names=["id", "text", *NUMBERS[4:]])

    return add
