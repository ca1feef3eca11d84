"""Schema mapping: source column names to taxonomy fields.

A name first looks for an exact synonym (stripped, lower-cased); the rest are scored against
every synonym with a weighted string similarity and take the best one at or above the
threshold. Scoring runs once per distinct name of the whole corpus, not per file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifa import model
from tarifa.functions.cells import strip
from tarifa.functions.fuzzy import best_match

MATCH_TYPE = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("below_field", T.StringType()),
        T.StructField("below_score", T.DoubleType()),
    ]
)


def synonym_table(field_aliases: DataFrame) -> DataFrame:
    """One row per distinct alias; a repeated alias belongs to the field of its last
    occurrence. ``ord`` is the alias's first position (the tie-break order)."""
    return field_aliases.groupBy("alias").agg(
        F.max_by("field", "ord").alias("field"),
        F.min("ord").alias("ord"),
    )


def query_key(name) -> Column:
    return F.lower(strip(F.col(name) if isinstance(name, str) else name))


class NameMatcher:
    """Exact and fuzzy lookup of names against a synonym table."""

    def __init__(self, field_aliases: DataFrame, threshold: float = model.FUZZY_THRESHOLD):
        self.synonyms = synonym_table(field_aliases)
        self.threshold = threshold

    def synonym_list(self) -> list[tuple[str, str]]:
        """Synonyms in tie-break order, for the scorer. The table is hand-kept reference data."""
        return [(r["alias"], r["field"]) for r in self.synonyms.orderBy("ord").collect()]

    def fuzzy_udf(self, threshold: float):
        synonyms = self.synonym_list()
        cutoff = float(int(round(threshold * 100)))

        @F.pandas_udf(MATCH_TYPE)
        def score(queries: pd.Series) -> pd.DataFrame:
            out = [best_match(q, synonyms, cutoff) if isinstance(q, str) else (None, 0.0, None, 0.0) for q in queries]
            return pd.DataFrame(out, columns=["field", "score", "below_field", "below_score"])

        return score

    def exact(self, names: DataFrame, name_col: str = "name") -> DataFrame:
        """Add ``exact_field`` (null without a match)."""
        syn = self.synonyms.select(F.col("alias").alias("_q"), F.col("field").alias("exact_field"))
        return names.withColumn("_q", query_key(name_col)).join(syn, "_q", "left").drop("_q")

    def fuzzy_scores(self, names: DataFrame, name_col: str = "name", threshold: float | None = None) -> DataFrame:
        """Best synonym per distinct query of ``names``: columns ``_q`` and ``m`` (the match)."""
        th = self.threshold if threshold is None else threshold
        tasks = max(names.sparkSession.sparkContext.defaultParallelism, int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        # Scoring is slow per name, so names spread over all tasks however few bytes they are.
        distinct = names.select(query_key(name_col).alias("_q")).distinct().repartition(tasks, "_q")
        return distinct.withColumn("m", self.fuzzy_udf(th)(F.col("_q")))

    def map_names(self, names: DataFrame, name_col: str = "name", threshold: float | None = None) -> DataFrame:
        """Add ``exact_field``, ``field``, ``confidence`` and the best below-threshold match
        (``below_field``, ``below_score``) to each name."""
        with_exact = self.exact(names, name_col)
        unmatched = with_exact.filter(F.col("exact_field").isNull())
        scores = self.fuzzy_scores(unmatched, name_col, threshold)
        joined = with_exact.withColumn("_q", query_key(name_col)).join(scores, "_q", "left")
        field = F.coalesce(F.col("exact_field"), F.col("m.field"))
        conf = F.when(F.col("exact_field").isNotNull(), F.lit(1.0)).otherwise(F.coalesce(F.col("m.score"), F.lit(0.0)) / 100)
        return joined.select(
            *[c for c in names.columns],
            "exact_field",
            field.alias("field"),
            conf.alias("confidence"),
            F.when(F.col("exact_field").isNull(), F.col("m.below_field")).alias("below_field"),
            F.when(F.col("exact_field").isNull(), F.col("m.below_score")).alias("below_score"),
        )
