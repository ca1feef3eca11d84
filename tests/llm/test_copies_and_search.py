"""Exact copies, lexical search and tokenizer alignment against plain versions of their rules.
All texts are made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarifa.llm import alignment, exact_copies, lexical_search
from tarifa.llm.shipping import stored

WORDS = "la casa el perro rojo verde mesa luz agua sol mar río über señal fin uno dos tres".split()
ODD = [None, "", " \n\t ", "uno", "uno dos", "Uno DOS", "unodos", "uno dos", "x" * 300_000, "a b c. " * 20_000, "a b c. " * 20_000 + "\n"]
COLUMNS = "doc_id long, text string, rows int, numbers string, terms int"


def text(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ".", "7"]) for _ in range(n))


def documents(spark, texts, ids=None):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x", None) for i, t in zip(ids or range(len(texts)), texts)], COLUMNS)


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_copies(spark, bits):
    rng = random.Random(4)
    texts = list(ODD) + [text(rng, rng.choice([3, 200, 900])) for _ in range(30)]
    texts += [t.replace(" ", rng.choice(["  ", "\n", ""])) for t in texts[20:] for _ in range(2)] + [texts[25][:-1] + "!", texts[26] * 2]
    ids = [*range(len(texts)), 3, None]
    texts += ["uno", "uno"]
    groups = defaultdict(list)
    for i, t in zip(ids, texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    expected = Counter()
    for bare, rows in groups.items():
        rows.sort()
        for k, (_, _, i) in enumerate(rows):
            expected[i, rows[0][2], len(rows), k == 0, hashlib.sha256(bare.encode()).hexdigest()] += 1
    weak = lambda c: F.xxhash64(c) if bits == 64 else F.pmod(F.xxhash64(c), F.lit(1 << bits))
    assert Counter(map(tuple, exact_copies.exact_copies(documents(spark, texts, ids), identifier=weak).collect())) == expected
    assert exact_copies.exact_copies(documents(spark, [])).count() == 0


def best_documents(texts, ids, query, most):
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    docs = [(i, c, sum(c.values())) for i, c in zip(ids, map(terms, texts)) if c]
    count, total = len(docs), sum(n for *_, n in docs)
    held = Counter(t for _, c, _ in docs for t in c)
    scored = []
    for i, c, n in docs:
        m = 25 + 75 * n * count // total
        score = sum(k * math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in terms(query).items() if c[t])
        scored += [(-score, i is None, i)] if score else []
    return [(k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scored)[:most])]


@pytest.mark.parametrize(("segment", "queries", "block", "short"), [(1 << 20, 10**6, 256, 16), (60, 5, 4, 3), (400, 9, 1, 10**9), (400, 10**6, 8, 1)])
def test_search_equals_scoring_every_document(spark, monkeypatch, segment, queries, block, short):
    for name, value in {"SEGMENT_TERMS": segment, "QUERY_TERMS": queries, "BLOCK": block, "SHORT": short}.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(9)
    texts = list(ODD) + [text(rng, rng.randrange(1, 40)) for _ in range(150)]
    texts += texts[-20:]
    ids = [*range(len(texts) - 2), None, 3]
    items = [(1, "Casa roja, CASA verde 7"), (2, None), (3, "..."), (4, "nada aquí"), (5, text(rng, 30)), (5, "über über señal"), (None, "uno uno dos x")]
    index = stored(lexical_search.index_documents(documents(spark, texts, ids).repartition(3)))
    got = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), most=7).collect()
    assert Counter(map(tuple, got)) == Counter((i, *r) for i, q in items for r in best_documents(texts, ids, q, 7))


def test_search_of_nothing(spark):
    none, some = documents(spark, []), documents(spark, ["uno dos"])
    items = spark.createDataFrame([(1, "uno")], "item_id long, text string")
    assert lexical_search.search_documents(none, items).count() == 0
    assert lexical_search.search_documents(some, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8"), Path(folder, "piece_bpe_32k.model").read_bytes()


@pytest.mark.parametrize("most", [alignment.MOST_PAIRS, 40])
def test_alignment_equals_whole_texts(spark, tokenizers, most, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "REMEMBERED", 30)
    monkeypatch.setattr(alignment, "ROWS", 5)
    definition, model = tokenizers
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    rng = random.Random(2)
    texts = [*ODD, "a  b", "a \n b\n\n  c\t", "\n a", "uno ▁ dos", "uno <|endoftext|> <s> dos", "a\x1cb\x00 c", "东京 は  夜 🙂　x \xa0 y  z", "it's  3.14!!  ", "x" + "ab" * 400]
    texts += [" ".join("".join(rng.choices("abcdeé. \n\t", k=rng.randrange(9))) for _ in range(30)) for _ in range(30)]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(n): n for n in shown} | {chr(256 + k): n for k, n in enumerate(n for n in range(256) if n not in shown)}
    byte = lambda piece: bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    def ends(tokens):
        return [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]

    rows, held = [], Counter()
    for t in texts:
        ids = [a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)] if t and len(t) < 2000 else [[], []]
        parts = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [byte(b.id_to_piece(i)) for i in ids[1]]]
        if any(b"".join(p) != (" " + (t or "")).encode() for p in parts):
            rows.append(([], [], []))
            continue
        at, groups = [ends(p) for p in parts], []
        for cut in sorted(set(at[0]) & set(at[1])):
            groups.append([[i for i, e in zip(ids[k], at[k]) if e <= cut][sum(len(g[k]) for g in groups) :] for k in (0, 1)])
        rows.append((ids[0], ids[1], groups))
        held.update({(i, j) for x, y in groups for i in x for j in y})
    best = Counter()
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    short = [i for i, t in enumerate(texts) if not t or len(t) < 2000]
    got = alignment.align_tokenizers(documents(spark, [texts[i] for i in short], short), definition, model, most_pairs=most).collect()
    assert len(got) == len(short)
    for r in got:
        x, y, groups = rows[r["doc_id"]]
        links = [(i, j) for g in groups for i in g[0] for j in g[1]]
        listed = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        assert tuple(r)[1:] == (len(x), len(y), len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), listed)


def test_alignment_of_long_and_missing_texts(spark, tokenizers):
    got = alignment.align_tokenizers(documents(spark, ODD), *tokenizers).collect()
    assert len(got) == len(ODD) and all(r["n_a"] > 0 for r in got if ODD[r["doc_id"]])
    assert alignment.align_tokenizers(documents(spark, []), *tokenizers).count() == 0


def test_perfect_hash_has_no_gaps():
    import numpy as np

    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 5000))
    assert sorted(alignment.PerfectHash(keys)(keys)) == list(range(len(keys)))


def test_files_hold_few_large_rows(spark):
    kept = stored(spark.range(0, 10, 1, 1), 4)
    sizes = [r["count"] for r in kept.groupBy(F.input_file_name()).count().collect()]
    assert sorted(sizes) == [2, 4, 4]
