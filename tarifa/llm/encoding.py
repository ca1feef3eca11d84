"""Token ids of texts, with a byte-level BPE of the tokenizers library."""

from __future__ import annotations

import re
import sys
import types
from array import array
from collections.abc import Callable

#: Words whose ids a Python worker remembers (some 100 MB), and half as many pieces of words.
REMEMBERED = 500_000

#: Words of Latin letters, digits, ASCII punctuation and line ends, and how a byte-level BPE cuts them.
LATIN = re.compile(r"[\n!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|\n+(?!\S)|\n+")
#: The printable characters by which byte-level vocabularies write the other bytes.
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


def worker_memory(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, so that later tasks find it."""
    home = sys.modules.setdefault("_tarifa_worker_memory", types.ModuleType("_tarifa_worker_memory"))
    return home.__dict__.setdefault(name, {})


def encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    ``definition`` is the JSON text of a tokenizer file. Special tokens are recognized
    in the text, but none are put around it. A byte-level BPE never joins a single space with the
    word before it, so words are encoded once and remembered; texts that hold an added token,
    other texts and other tokenizers take the whole-text path.
    """
    memory = worker_memory("encoders").setdefault(hash(definition), {})
    if not memory:
        from tokenizers import Tokenizer

        t = Tokenizer.from_str(definition)
        memory |= {"tokenizer": t, "words": {}, "pieces": {}, "added": [a.content for a in t.get_added_tokens_decoder().values()]}
    tokenizer, words, pieces, added = memory["tokenizer"], memory["words"], memory["pieces"], memory["added"]
    split, model = tokenizer.pre_tokenizer, tokenizer.model
    by_word = tokenizer.normalizer is None and repr(split).startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in repr(split)

    def packed(ids: list[int]) -> bytes:
        a = array("I", ids)
        if sys.byteorder == "big":
            a.byteswap()
        return a.tobytes()

    def piece_ids(piece: str) -> bytes:
        ids = pieces.get(piece)
        if ids is None:
            name = piece.replace(" ", "Ġ").replace("\n", "Ċ") if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_NAMES)
            ids = packed([token.id for token in model.tokenize(name)])
            if len(pieces) < REMEMBERED // 2 and len(piece) < 64:
                pieces[piece] = ids
        return ids

    def word_ids(word: str) -> bytes:
        if LATIN.fullmatch(word, word[:1] == " "):
            return b"".join(map(piece_ids, PIECES.findall(word)))
        return packed([token.id for piece, _ in split.pre_tokenize_str(word) for token in model.tokenize(piece)])

    def encode(text: str) -> bytes:
        if not by_word or any(map(text.__contains__, added)):
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        ids = list(map(words.get, rest))
        if None in ids:
            for i, known in enumerate(ids):
                if known is None:
                    word = rest[i]
                    if not word or word[0].isspace():  # the space belongs to a longer run of white space
                        return packed(tokenizer.encode(text, add_special_tokens=False).ids)
                    ids[i] = word_ids(" " + word)
                    if len(words) < REMEMBERED and len(word) < 64:
                        words[word] = ids[i]
        return word_ids(first) + b"".join(ids)

    return encode
