"""Quality classifier: a sparse ensemble of rules over text statistics.

A random forest on labelled documents proposes rules: each path from a root to a node is a
conjunction of comparisons. Logistic regression with a lasso penalty weighs the rules and
drops most of them. What remains is one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
MOST_LABELLED = 20_000
STATISTICS = [
    "log_bytes", "letters", "upper", "digits", "symbols", "stops", "lines", "word_bytes",
    "long_words", "distinct_words", "top_word", "repeats", "marked_words", "repeated_lines", "capital_words",
]


def text_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, *STATISTICS) for every row: shares and means over the whole text, all finite.

    Null and empty texts have zeros throughout.
    """

    def measure(batches):
        lower, upper, digits = (bytes(range(a, b)) for a, b in ((97, 123), (65, 91), (48, 58)))
        stops, symbols, high = b".,;:?", b"#$%&*+/<=>@[\\]^_`{|}~!", bytes(range(128, 256))
        capital = re.compile(rb"(?:^|\s)[A-Z]{2}").findall
        marked = re.compile(rb"[#$%&*|!~^=<>]{1,}(?=\s|$)").findall

        def one(t: bytes) -> list[float]:
            n, words = max(1, len(t)), t.split()
            count = lambda chars: len(t) - len(t.translate(None, chars))
            w, seen = max(1, len(words)), Counter(words)
            lines = [x for x in t.split(b"\n") if x]
            big = count(upper)
            letters = count(lower) + big + count(high)
            return [
                math.log1p(len(t)), letters / n, big / max(1, letters), count(digits) / n, count(symbols) / n, count(stops) / w, len(lines) / w,
                sum(map(len, words)) / w, sum(1 for x in words if len(x) > 24) / w, len(seen) / w ** 0.8, max(seen.values(), default=0) / w,
                sum(map(bytes.__eq__, words, words[1:])) / w, len(marked(t)) / w, 1 - len(set(lines)) / max(1, len(lines)), len(capital(t)) / w,
            ]

        for batch in batches:
            rows = [one(t.as_py()) if t.is_valid and len(t.as_buffer()) else [0.0] * len(STATISTICS) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), *[pa.array(c, pa.float64()) for c in (zip(*rows) if rows else [[]] * len(STATISTICS))]], names=["id", *STATISTICS])

    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, " + ", ".join(f"{c} double" for c in STATISTICS)).withColumnRenamed("id", id)


@dataclass
class RuleEnsemble:
    """Weighted rules; a rule is a tuple of (statistic, is_above, threshold)."""

    intercept: float
    rules: list[tuple[tuple[tuple[str, bool, float], ...], float]]

    def score(self) -> Column:
        """Probability of label 1, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def condition(rule) -> Column:
    out = F.lit(True)
    for name, above, at in rule:
        out = out & (F.col(name) > at if above else F.col(name) <= at)
    return out


def tree_rules(description: str, names: list[str]) -> set[tuple]:
    """The paths to all nodes but the root in Spark's printed form of its trees."""
    rules, path = set(), []
    for depth, feature, sign, at in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        del path[next((i for i, (d, _) in enumerate(path) if d >= len(depth)), len(path)) :]
        path.append((len(depth), (names[int(feature)], sign == ">", float(at))))
        tightest = {}
        for _, (name, above, value) in path:
            now = tightest.get((name, above), value)
            tightest[name, above] = max(now, value) if above else min(now, value)
        rules.add(tuple(sorted((name, above, value) for (name, above), value in tightest.items())))
    return rules


def fit_rules(labelled: DataFrame, label: str, names: list[str], order: str, most: int = MOST_LABELLED, trees: int = 12, depth: int = 4, penalty: float = 0.001) -> RuleEnsemble:
    """Fit on at most ``most`` rows with a label, the first by a hash of ``order``.

    Without rows the score is 0.5 everywhere, and with one kind of label that label's share
    (smoothed) everywhere.
    """
    rows = labelled.filter(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *names, order)
    sample = rows.orderBy(F.xxhash64(order), order).limit(most).drop(order).repartition(6).cache()
    try:
        ones, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
        if ones in (0, n):
            return RuleEnsemble(math.log((ones + 1) / (n - ones + 1)), [])
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=7)
        grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(sample))
        rules = sorted(tree_rules(grown.toDebugString, names))
        if not rules:
            return RuleEnsemble(math.log((ones + 1) / (n - ones + 1)), [])
        held = sample.select("label", *[condition(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
        fitted = lasso.fit(VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features"))
        weights = fitted.coefficients.toArray().tolist()
        return RuleEnsemble(fitted.intercept, [(r, w) for r, w in zip(rules, weights) if w])
    finally:
        sample.unpersist()
