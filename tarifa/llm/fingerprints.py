"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes cuts a text where its leading bits are zero, so an
edit moves only the boundaries near it. Cutting is normalised: below the usual chunk size more
bits must be zero, above it fewer, which keeps chunk sizes close together. The fingerprint is
the set of chunk digests with their lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Least, usual and largest bytes of a chunk.
SIZES = (8, 24, 96)
#: Bytes that are hashed at once.
SPAN = 1 << 20


def chunker(sizes: tuple[int, int, int] = SIZES) -> Callable[[bytes], list[int]]:
    """A function from a text's bytes to the ends of its chunks."""
    least, usual, most = sizes
    gear = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)
    bits = max(1, usual.bit_length() - 1)
    hard, easy = np.uint32(32 - bits - 1), np.uint32(32 - bits + 1)

    def cuts(text: bytes) -> tuple[list[int], list[int]]:
        """Where the hash allows a cut below and above the usual size."""
        low, high = [], []
        for at in range(0, len(text), SPAN):
            first = max(0, at - 31)
            h = gear[np.frombuffer(text, np.uint8, min(at + SPAN, len(text)) - first, first)]
            for k in (1, 2, 4, 8, 16):  # sums over 2, 4, ... 32 bytes
                h[k:] = h[k:] + (h[:-k] << np.uint32(k))
            h = h[at - first :]
            high += (np.flatnonzero(h >> easy == 0) + (at + 1)).tolist()
            low += (np.flatnonzero(h >> hard == 0) + (at + 1)).tolist()
        return low, high

    def ends(text: bytes) -> list[int]:
        low, high = cuts(text)
        out, start, i, j = [], 0, 0, 0
        while start < len(text):
            while i < len(low) and low[i] < start + least:
                i += 1
            if i < len(low) and low[i] <= start + usual:
                end = low[i]
            else:
                while j < len(high) and high[j] <= start + usual:
                    j += 1
                end = min(high[j] if j < len(high) else len(text), start + most, len(text))
            out.append(end)
            start = end
        return out

    return ends


def digester() -> Callable[[bytes], str]:
    """A function from a text's bytes to its fingerprint: 10 hexadecimal digits per distinct
    chunk, 8 of its digest and 2 of its length, in ascending order."""
    from zlib import crc32

    ends = chunker()

    def digest(text: bytes) -> str:
        cut = ends(text)
        chunks = {text[a:b] for a, b in zip([0, *cut], cut)}
        return "".join(sorted(f"{crc32(c):08x}{len(c):02x}" for c in chunks))

    return digest


def containment(a: str, b: str) -> float:
    """The bytes of the chunks that two fingerprints share over the bytes of the one that has
    fewer, 0 to 1. Two empty fingerprints are alike; one is like no other."""
    split = lambda s: {s[i : i + 10] for i in range(0, len(s), 10)}
    weight = lambda chunks: sum(int(c[8:], 16) for c in chunks)
    p, q = split(a), split(b)
    least = min(weight(p), weight(q))
    return weight(p & q) / least if least else float(p == q)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text. Null and empty texts have an empty one."""

    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        digest = digester()
        for batch in texts:
            yield pa.array([digest(t or b"") for t in batch.cast(pa.binary()).to_pylist()], pa.string())

    return F.arrow_udf(digests, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """The ``containment`` of two fingerprints; null if either is null."""

    def contained(prints: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in prints:
            pairs = zip(left.to_pylist(), right.to_pylist())
            yield pa.array([None if x is None or y is None else containment(x, y) for x, y in pairs], pa.float64())

    return F.arrow_udf(contained, "double")(a, b)
