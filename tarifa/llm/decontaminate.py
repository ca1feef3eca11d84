"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every word sequence of the normalised test items. Document words stream
through it while it tracks the longest match that ends at each word. A document word is hit
if it lies in an occurrence of a window: ``window`` consecutive words of an item, or a whole
item of fewer words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.llm.shipping import shipped
from tarifa.session import materialize

#: Words: runs of ASCII letters and digits and of any characters beyond ASCII, A-Z lower-cased.
WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of test items in one automaton (some 300 MB in a task). More items take more passes.
AUTOMATON_WORDS = 300_000
#: Texts of a batch that a task holds as Python objects at once.
TEXTS_AT_ONCE = 500


class ItemAutomaton:
    """Suffix automaton over the word sequences of (id, words) items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window, self.vocabulary = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for i, words in items if words]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.owners: dict[int, set[str]] = {}  # state of a window -> items that hold it
        self.whole: dict[int, list[tuple[int, set[str]]]] = {}  # state of a short item -> (words, items)
        self.shortest = min((min(len(words), window) for _, words in coded), default=window)
        for item, words in coded:
            state = length = 0
            for w in words:
                state, length = self.step(state, length, w)
                if length >= window:
                    self.owners.setdefault(self.ancestor(state, window), set()).add(item)
            if len(words) < window:
                ends = self.whole.setdefault(self.ancestor(state, len(words)), [])
                next((ids for n, ids in ends if n == len(words)), None) or ends.append((len(words), set()))
                next(ids for n, ids in ends if n == len(words)).add(item)

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, w: int) -> int:
        """The state of p's longest sequence followed by w, cut off from longer ones if needed."""
        q = self.next[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def step(self, state: int, length: int, w: int) -> tuple[int, int]:
        """The longest match that ends with word w, after the match (state, length)."""
        while state and w not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        return (self.next[state][w], length + 1) if w in self.next[state] else (0, 0)

    def ancestor(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match at ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Disjoint spans [start, end) of hit words, and the items whose windows occur."""
        known = bytes(map(self.vocabulary.__contains__, words))
        spans: list[list[int]] = []
        items: set[str] = set()
        for run in re.finditer(rb"\x01{%d,}" % self.shortest, known):  # a match holds known words only
            state = length = 0
            for at in range(*run.span()):
                state, length = self.step(state, length, self.vocabulary[words[at]])
                longest = 0
                if length >= self.window:
                    longest = self.window
                    items |= self.owners[self.ancestor(state, self.window)]
                if self.whole:
                    up = state
                    while up > 0:
                        for n, ids in self.whole.get(up, ()):
                            if n <= length:
                                longest = max(longest, n)
                                items |= ids
                        up = self.link[up]
                if longest:
                    start = at + 1 - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append([start, at + 1])
        return spans, items


def item_blocks(items: DataFrame, id: str, text: str):
    """Test items as blocks of (id, words); the driver holds one block at a time."""
    block, size = [], 0
    for row in items.select(F.coalesce(F.col(id).cast("string"), F.lit("")), F.col(text).cast("binary")).toLocalIterator():
        words = re.findall(WORD, (row[1] or b"").lower())
        block.append((row[0], words))
        size += len(words)
        if size >= AUTOMATON_WORDS:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = 13, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(id, n_words, spans, items) for every row of ``docs``.

    ``spans`` are disjoint [start, end) word ranges that lie in test items, in order; ``items``
    the sorted ids (strings) of the items met. Null, empty and wordless texts have no words and
    no matches; so have null items. A null item id counts as an empty one. Rows with one id
    stay separate, except where the items need more than one automaton: then each row is known
    by its id and text.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    passes = []
    for block in item_blocks(items, item_id, item_text):
        automaton = shipped(docs.sparkSession, ItemAutomaton(block, window))

        def search(batches, automaton=automaton):
            find, known = re.compile(WORD).findall, automaton()
            for batch in batches:
                found = []
                for t in batch.column(1).to_pylist():
                    words = find((t or b"").lower())
                    found.append((len(words), *known.matches(words)))
                yield pa.record_batch(
                    [batch.column(0), pa.array([n for n, _, _ in found], pa.int64()), pa.array([s for _, s, _ in found], pa.list_(pa.list_(pa.int32()))),
                     pa.array([sorted(i) for _, _, i in found], pa.list_(pa.string())), batch.column(2)],
                    names=["id", "n_words", "spans", "items", "row"],
                )

        kind = docs.schema["id"].dataType.simpleString()
        with_row = docs.withColumn("row", F.xxhash64("id", "text"))
        passes.append(with_row.mapInArrow(search, f"id {kind}, n_words long, spans array<array<int>>, items array<string>, row long"))
    if len(passes) == 1:
        return passes[0].select(F.col("id").alias(id), "n_words", "spans", "items")
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    met = every.groupBy("id", "row").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = F.aggregate(
        F.array_sort("spans"),
        F.array().cast("array<array<int>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)[1] >= s[0]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(done, -1)[1], s[1]))))).otherwise(F.concat(done, F.array(s))),
    )
    return met.select(F.col("id").alias(id), "n_words", F.when(F.size("spans") > 0, joined).otherwise(F.col("spans")).alias("spans"), "items")


def hit_words():
    """Number of words in the spans of :func:`benchmark_matches`."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])


def is_contaminated(percent: int = 5):
    """True for rows of :func:`benchmark_matches` with hits in at least ``percent`` percent of the words."""
    return (hit_words() > 0) & (hit_words() * 100 >= F.lit(percent) * F.col("n_words"))


def remove_benchmark_spans(
    docs: DataFrame, items: DataFrame, window: int = 13, most_words: int = 13, most_percent: int = 5, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without what they share with the test items.

    Rows whose hit words reach ``most_percent`` percent of their words go. In the others,
    matches of ``most_words`` words or more are cut out of the text; shorter ones stay. Null
    texts stay null, and other columns stay as they are.
    """

    def hits(known, words, before):
        """A byte per word: 1 within a match of this or an earlier automaton."""
        hit = bytearray(before or len(words))
        for start, end in known.matches(words)[0]:
            hit[start:end] = b"\x01" * (end - start)
        return bytes(hit) if any(hit) else None

    def marks(automaton):
        def mark(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            find, known = re.compile(WORD).findall, automaton()
            for texts, earlier in batches:
                pairs = zip(texts.cast(pa.binary()).to_pylist(), earlier.to_pylist())
                yield pa.array([hits(known, find((value or b"").lower()), before) for value, before in pairs], pa.binary())

        return F.arrow_udf(mark, "binary")(F.col(text), F.col("_hit"))

    def cuts(automaton):
        """Marks of the last automaton and the cut text in one step, so that a task needs one Python process."""

        def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            word, known = re.compile(WORD), automaton()

            def cleaned(value: bytes | None, before: bytes | None) -> str | None:
                hit = hits(known, word.findall((value or b"").lower()), before)
                if value is None:
                    return None
                if hit is None:
                    return value.decode("utf-8", "replace")
                if sum(hit) * 100 >= most_percent * len(hit):
                    return None
                places, pieces, at = [m.span() for m in word.finditer(value.lower())], [], 0
                for run in re.finditer(rb"\x01{%d,}" % most_words, hit):
                    pieces.append(value[at : places[run.start()][0]])
                    at = places[run.end() - 1][1]
                return b"".join([*pieces, value[at:]]).decode("utf-8", "replace")

            for texts, earlier in batches:
                done = [pa.array([], pa.string())]
                for at in range(0, len(texts), TEXTS_AT_ONCE):
                    some = texts.slice(at, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist()
                    done.append(pa.array(map(cleaned, some, earlier.slice(at, TEXTS_AT_ONCE).to_pylist()), pa.string()))
                yield pa.concat_arrays(done)

        # Otherwise Spark would cut once for the filter on the result and again for the result.
        return F.arrow_udf(cut, "string").asNondeterministic()(F.col(text), F.col("_hit"))

    marked, last = docs.withColumn("_hit", F.lit(None).cast("binary")), None
    for block in item_blocks(items, "item_id", "text"):
        if last:  # stored in between, so that a task holds one automaton at a time
            marked = materialize(marked.withColumn("_hit", marks(last)))
        last = shipped(docs.sparkSession, ItemAutomaton(block, window))
    cleaned = marked.withColumn("_cut", cuts(last))
    return cleaned.filter(F.col("_cut").isNotNull() | F.col(text).isNull()).withColumn(text, F.col("_cut")).drop("_cut", "_hit")
