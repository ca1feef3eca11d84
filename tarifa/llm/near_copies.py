"""Exact Jaccard self-join of documents on word n-grams, with signature trees.

Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of distinct
word n-grams. The work runs in three steps:

1. Equal sets form one class; only classes are compared from here on, so any number of
   copies costs as much as one text.
2. A set is cut into parts by the hash of its n-grams. Linked sets differ in at most D
   n-grams, so with more than D filled parts they share a whole part. Classes that share a
   part meet in the neighbourhood of the smallest class that has it. Common parts are left
   out as long as more than D others remain.
3. Each neighbourhood builds a signature tree: nodes hold the OR of their sets' token
   bitmaps and the range of their sizes. A dual traversal drops node pairs whose largest
   possible overlap is too small; an exact count follows for the pairs that stay. Pairs
   that are already connected are skipped. A neighbourhood above ``BLOCK`` classes is cut
   into blocks, and each pair of blocks is a group of its own.

N-grams and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.operators.components import components
from tarifa.session import materialize

#: Largest number of classes that one task compares at once.
BLOCK = 4096
#: Sets that share a part before it counts as common.
COMMON = 8
#: Bytes of a text that are hashed at once.
SPAN = 1 << 18
#: Longest token bitmap of a signature; up to so many shared n-grams its overlaps are exact.
MOST_BITS = 1 << 14
FACTOR = 0x5851F42D4C957F2D
WHITE = b" \t\n\x0b\x0c\r"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingler(width: int) -> Callable[[bytes], np.ndarray]:
    """A function from a text's UTF-8 bytes to the sorted distinct hashes of its n-grams.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer
    than ``width`` words has its whole word sequence as one n-gram; one without words, none.
    """
    power = np.multiply.accumulate(np.full(SPAN, FACTOR, np.uint64))
    inverse = np.multiply.accumulate(np.full(SPAN, pow(FACTOR, -1, 1 << 64), np.uint64))
    is_word = np.ones(256, bool)
    is_word[list(WHITE)] = False

    def word_hashes(text: bytes) -> np.ndarray:
        text, found, at = text.lower(), [], 0
        while at < len(text):
            end = at + SPAN
            if end <= len(text):  # cut before the last word, which may go on
                end = max(text.rfind(bytes([w]), at, end) for w in WHITE) + 1
                if end <= at:  # a word longer than a span: hashed by itself
                    end = min((p for w in WHITE if (p := text.find(bytes([w]), at)) >= 0), default=len(text))
                    found.append(np.array([int.from_bytes(text[at:end], "little") % ((1 << 61) - 1)], np.uint64))
                    at = end
                    continue
            data = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
            edges = np.flatnonzero(np.diff(is_word[data].view(np.int8), prepend=0, append=0))
            starts, ends = edges[::2], edges[1::2]
            if len(starts):
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
                found.append(mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)))
            at = end
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    def shingles(text: bytes) -> np.ndarray:
        words = word_hashes(text)
        if not len(words):
            return words
        n = min(width, len(words))
        total = words[: len(words) - n + 1]
        for k in range(1, n):
            total = mixed(total * np.uint64(FACTOR) + words[k : len(words) - n + 1 + k])
        return np.unique(total)

    return shingles


def set_digest(grams: np.ndarray) -> int:
    """One signed 64-bit number for a set of hashes."""
    return int(mixed(np.array([mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def most_different(a: int, b: int, percent: int) -> int:
    """How many n-grams linked sets of sizes a and b can differ in."""
    return (a + b) * (100 - percent) // (100 + percent)


def size_classes(percent: int) -> Callable[[int], list[tuple[int, int]]]:
    """A function from a set's size to the (least, most) sizes of the classes where it can
    meet a linked set of its size or above. Bounds grow by a half."""
    edges = [1]

    def reached(size: int) -> list[tuple[int, int]]:
        most = size * 100 // percent
        while edges[-1] <= most:
            edges.append(edges[-1] + max(1, edges[-1] // 2))
        return [(a, b - 1) for a, b in zip(edges, edges[1:]) if b > size and a <= most]

    return reached


def part_keys(grams: np.ndarray, percent: int, reached: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the set's parts; linked sets that aren't equal have one in common.

    If a set fills no more parts than linked sets can differ in, its single n-grams are keys
    too: two such sets meet there. With each key comes its size class (upper half) and how many
    parts of that class the set can spare and still share one with every linked set (lower half).
    """
    keys, spare = [np.empty(0, np.uint64)], []
    for least, most in reached(len(grams)):
        apart = most_different(most, most, percent)
        if not apart:
            continue
        parts = apart + apart // 4 + 2
        own = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # grams are sorted, so parts are runs
        first = np.flatnonzero(np.diff(own, prepend=np.uint64(parts)))
        salt = mixed(np.array([least], np.uint64))
        keys.append(mixed(np.add.reduceat(mixed(grams), first) + own[first] * np.uint64(FACTOR) + salt))
        if len(first) <= apart:
            keys.append(mixed(grams ^ salt))
        spare += [(least << 32) + max(0, len(first) - apart - 1)] * (len(first) + (len(grams) if len(first) <= apart else 0))
    return np.concatenate(keys).view(np.int64), np.array(spare, np.int64)


def bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, bool]:
    """Token bitmaps of the n-grams that several sets share, how many more n-grams than
    bits each set has at most in common with others, and whether the maps are exact."""
    every, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    bits = min(MOST_BITS, -(-max(1, int(shared[-1]) + 1) // 64) * 64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    use = count[place] > 1
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    at = shared[place[use]] % bits
    np.bitwise_or.at(maps, (owner[use], at >> 3), (1 << (at & 7)).astype(np.uint8))
    maps = maps.view(np.uint64)
    more = np.bincount(owner[use], minlength=len(sets)) - np.bitwise_count(maps).sum(1, dtype=np.int64)
    return maps, more, int(shared[-1]) < bits


def signature_tree(maps, sizes, more, fan: int = 8) -> list[tuple]:
    """Levels from the sets up to the root: bitmaps, least and most size, most extra n-grams."""
    levels = [(maps, sizes, sizes, more)]
    while len(levels[-1][0]) > 1:
        m, low, high, extra = levels[-1]
        at = np.arange(0, len(m), fan)
        levels.append((np.bitwise_or.reduceat(m, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))
    return levels


def linked_roots(sets: list[np.ndarray], percent: int, fan: int = 8) -> np.ndarray:
    """For each set, the position of the first set that it is connected with by links."""
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort(([int(s[0]) for s in sets], sizes))
    maps, more, exact = bitmaps([sets[i] for i in order])
    levels = signature_tree(maps, sizes[order], more, fan)
    root = np.arange(len(sets))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > (step := max(64, (1 << 21) // maps.shape[1])):  # bounds the memory of the bitmaps below
            stack += [(level, a[i : i + step], b[i : i + step]) for i in range(0, len(a), step)]
            continue
        m, low, high, extra = levels[level]
        if not level:
            keep = (a != b) & (root[a] != root[b])
            a, b = a[keep], b[keep]
        common = np.bitwise_count(m[a] & m[b]).sum(1, dtype=np.int64) + np.minimum(extra[a], extra[b])
        keep = (common * (100 + percent) >= percent * (low[a] + low[b])) & (high[a] * 100 >= percent * low[b]) & (high[b] * 100 >= percent * low[a])
        a, b = a[keep], b[keep]
        if level:
            below, k = len(levels[level - 1][0]), np.arange(fan)
            x = np.repeat(a[:, None] * fan + k, fan, axis=1).ravel()
            y = np.tile(b[:, None] * fan + k, (1, fan)).ravel()
            keep = (x < below) & (y < below) & (x <= y)
            if len(x := x[keep]):
                stack.append((level - 1, x, y[keep]))
            continue
        for i, j in zip(a.tolist(), b.tolist()):
            if (p := find(i)) != (q := find(j)):
                if not exact:
                    s, t = sets[order[i]], sets[order[j]]
                    both = len(np.intersect1d(s, t, assume_unique=True))
                    if both * 100 < percent * (len(s) + len(t) - both):
                        continue
                root[max(p, q)] = min(p, q)
    found = np.empty(len(sets), np.int64)
    found[order] = order[[find(i) for i in range(len(sets))]]
    return found


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links of at least ``percent`` percent
    Jaccard similarity on ``width``-word n-grams, the row's own id included. Null, empty and
    blank texts have no n-grams and link with nothing. Other columns are ignored. Ids are
    integers; rows that repeat an id are grouped like any other rows.
    """
    docs = docs.select(F.col(id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    most_block = BLOCK

    def measure(batches):
        shingles = shingler(width)
        for batch in batches:
            sets = [shingles(t or b"") for t in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_digest(s) if len(s) else None for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "class"],
            )

    def parts(batches):
        shingles, reached, seen = shingler(width), size_classes(percent), set()
        for batch in batches:
            classes, keys = [], []
            for t in batch.column(0).to_pylist():
                s = shingles(t or b"")
                if len(s) and (c := set_digest(s)) not in seen:  # copies in this task are met once
                    if len(seen) < 200_000:
                        seen.add(c)
                    classes.append(c)
                    keys.append(part_keys(s, percent, reached))
            lengths = np.cumsum([0] + [len(k) for k, _ in keys])
            flat, spare = (np.concatenate([np.empty(0, np.int64), *[k[i] for k in keys]]) for i in (0, 1))
            for at in range(0, len(flat), 1 << 18):
                own = np.searchsorted(lengths, np.arange(at, min(at + (1 << 18), len(flat))), "right") - 1
                yield pa.record_batch([pa.array(np.array(classes, np.int64)[own]), pa.array(flat[at : at + (1 << 18)]), pa.array(spare[at : at + (1 << 18)])], names=["class", "part", "spare"])

    sets = materialize(docs.mapInArrow(measure, "doc_id long, n_shingles long, class long"))
    by_part = Window.partitionBy("part")
    hot = F.count("*").over(by_part) > COMMON
    met = docs.select("text").mapInArrow(parts, "class long, part long, spare long").select("class", "spare", F.min("class").over(by_part).alias("hub"), F.max("class").over(by_part).alias("last"), hot.alias("hot"))
    # Passages that many texts share make common parts; sets leave those out that they can spare.
    own_hot = F.count_if("hot").over(Window.partitionBy("class", "spare"))
    kept = met.filter("hub != last").withColumn("hots", own_hot).filter(~F.col("hot") | (F.col("hots") > F.col("spare").bitwiseAND(F.lit(0xFFFFFFFF))))
    near = materialize(kept.select("class", "hub").distinct())
    first = sets.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    blocks = near.groupBy("hub").agg(F.ceil(F.count("*") / most_block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = near.join(blocks, "hub").select("class", "hub", F.explode(pairs).alias("pair")).select("class", "hub", "pair.*")
    members = dealt.join(first, "class").withColumnRenamed("doc_id", "member")

    memory: dict = {}

    def link(table: pa.Table) -> pa.Table:
        shingles = memory["shingles"] if memory else memory.setdefault("shingles", shingler(width))
        classes, own = set(table.column("class").to_pylist()), {}
        for text in table.column("text").to_pylist():
            s = shingles(text)
            if (c := set_digest(s) if len(s) else None) in classes:  # a repeated id brings texts of other classes
                own[c] = s
        ids = np.array(list(own), np.int64)
        roots = linked_roots(list(own.values()), percent)
        return pa.table({"a": pa.array(ids), "b": pa.array(ids[roots])})

    texts = members.join(docs.filter("text is not null"), F.col("member") == F.col("doc_id")).select("class", "hub", "i", "j", "text")
    links = texts.groupBy("hub", "i", "j").applyInArrow(link, "a long, b long").filter("a != b")
    roots = components(links)
    grouped = first.join(roots, F.col("class") == F.col("node"), "left").withColumn("_root", F.coalesce("root", "class"))
    smallest = grouped.groupBy("_root").agg(F.min("doc_id").alias("component_id"))
    answer = grouped.join(smallest, "_root").select(F.col("class").alias("_class"), "component_id")
    return sets.join(answer, F.col("class") == F.col("_class"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
