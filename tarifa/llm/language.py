"""Language mixtures of documents.

Each language has a model of character n-grams. A document is a mixture of languages:
expectation-maximisation finds the proportions under which its words are likeliest. Each word
takes the likelihood of its n-grams. Languages enter the document's set only if they raise the
likelihood by more than their penalty.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.llm.shipping import shipped

#: Most documents per language that its model is fitted on.
MOST_PER_LANGUAGE = 1500
#: Places in a model's table of n-grams.
TABLE = 1 << 16
#: What is not part of a word: ASCII other than letters.
APART = re.compile(rb"[\x00-\x40\x5b-\x60\x7b-\x7f]+")


def gram_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the n-grams of three and four bytes that end at each byte, [n, 2], and
    where words start. Words are lower-cased and set off by two spaces."""
    b = np.frombuffer(b"  " + APART.sub(b"  ", text.lower()).strip() + b" ", np.uint8).astype(np.uint32)
    code, places = b.copy(), np.zeros((len(b), 2), np.uint32)
    for k in range(1, 4):
        code[k:] += (b[:-k] + np.uint32(1)) * np.uint32(pow(263, k, 1 << 32))
        if k > 1:
            places[:, k - 2] = ((code + np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return places, np.flatnonzero((b[:-1] == 32) & (b[1:] == 32)) + 1


@dataclass
class LanguageModels:
    """Languages with the log-likelihood of every table place, [TABLE, languages]."""

    languages: list[str]
    table: np.ndarray

    def word_likelihoods(self, text: bytes) -> np.ndarray:
        """Log-likelihood of each word in each language, [words, languages]."""
        grams, starts = gram_places(text)
        return np.add.reduceat(self.table[grams[:, 0]] + self.table[grams[:, 1]], starts, axis=0) / 2

    def mixture(self, text: bytes, penalty: float, rounds: int = 30) -> tuple[np.ndarray, float]:
        """The document's proportions (0 for languages outside its set) and the mean
        probability that its words are in the leading one."""
        words = np.maximum(self.word_likelihoods(text), -200.0)
        words -= words.max(1, keepdims=True)
        like = np.exp(words)

        def fit(members: np.ndarray) -> tuple[np.ndarray, float]:
            share, own = np.full(len(members), 1 / len(members)), like[:, members] + 1e-30
            for _ in range(rounds):
                total = own @ share
                new = share * ((own / total[:, None]).mean(0))
                moved, share = np.abs(new - share).max(), new
                if moved < 1e-3:
                    break
            return share, float(np.log(own @ share).sum())

        every, _ = fit(np.arange(like.shape[1]))
        order = np.argsort(-every, kind="stable")
        members, (share, best) = order[:1], fit(order[:1])
        cost = penalty * np.log(len(like) + 1)
        for k in range(2, len(order) + 1):
            if every[order[k - 1]] * len(like) < 1:  # less than a word
                break
            more, value = fit(order[:k])
            if value - cost <= best:
                break
            members, share, best = order[:k], more, value
        out = np.zeros(like.shape[1])
        out[members] = share
        return out, float(out.max())


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id", most: int = MOST_PER_LANGUAGE) -> LanguageModels:
    """Models of the languages in ``labelled``, from at most ``most`` rows of each: the first by
    a hash of ``order``. Rows without a language or a text teach nothing."""
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(order).alias("order"))
    salted = Window.partitionBy("lang", "salt").orderBy("hash", "order")
    first = rows.withColumn("hash", F.xxhash64("order")).withColumn("salt", F.pmod("hash", F.lit(64))).withColumn("n", F.row_number().over(salted)).filter(F.col("n") <= most)
    chosen = first.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "order"))).filter(F.col("n") <= most).select("order")
    sample = labelled.join(F.broadcast(chosen.distinct()), F.col(order) == F.col("order")).select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text"))

    def count(batches):
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name is not None and t:
                    grams, _ = gram_places(t)
                    counts = tables.setdefault(name, np.zeros(TABLE, np.int64))
                    counts += np.bincount(grams.ravel(), minlength=TABLE)
        for name, counts in tables.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(counts[at])], names=["lang", "place", "n"])

    counted = sample.mapInArrow(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.full((TABLE, len(languages)), 0.5)
    table[counted["place"].to_numpy(int), np.searchsorted(languages, counted["lang"].to_numpy(str)) if languages else []] += counted["n"].to_numpy(float)
    return LanguageModels(languages, np.log(table / table.sum(0)).astype(np.float32))


def language_mixtures(docs: DataFrame, models: LanguageModels, penalty: float = 1.0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score, mixture) for every row of ``docs``.

    ``mixture`` maps the languages of the document's set to their proportions, ``lang_pred`` is
    the leading one and ``score`` its proportion. Texts that are null or have no letter, and
    all texts if no language is known, get ``und``, 0 and an empty map.
    """
    sent = shipped(docs.sparkSession, models)

    def infer(batches):
        known = sent()
        for batch in batches:
            names, scores, shares = [], [], []
            for t in batch.column(1):
                value = t.as_py() or ""
                if not known.languages or not any(map(str.isalpha, value)) or not APART.sub(b"", value.encode()):
                    names.append("und"), scores.append(0.0), shares.append([])
                    continue
                share, score = known.mixture(value.encode(), penalty)
                names.append(known.languages[int(share.argmax())]), scores.append(min(1.0, score))
                shares.append([(known.languages[i], float(share[i])) for i in np.flatnonzero(share)])
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))], names=["id", "lang_pred", "score", "mixture"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(infer, f"id {kind}, lang_pred string, score double, mixture map<string,double>").withColumnRenamed("id", id)
