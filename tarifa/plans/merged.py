"""Stored tables that grow by merging, such as the current version of every price list.

A merged table keeps the facts it was given, one row per fact, and the result derived from them.
Both are split into buckets by key. A merge adds facts, derives the buckets they touch anew and
leaves all others alone. Since results always follow from the facts, it makes no difference in
which order uploads arrive, and merging an upload again changes nothing.

Each merge writes to a folder of its own. A manifest, one small file, says which folder holds each
bucket; it is written last, so a merge that stopped half-way never shows. One merge runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.operators import corpus
from tarifa.session import materialize
from tarifa.sources.catalogs import latest_versions

MANIFEST = "number long, bucket int, buckets int, run string, rows long, checksum string"


@dataclass
class MergedTable:
    """The table at ``path``. ``keys`` decide a row's bucket; ``fact`` names the columns that tell
    facts apart; ``derive`` maps facts to the result and must treat every key on its own.
    ``buckets`` counts for a new table only."""

    spark: SparkSession
    path: str
    keys: list[str]
    fact: list[str]
    derive: Callable[[DataFrame], DataFrame]
    buckets: int = 64

    def manifest(self) -> dict[int, tuple]:
        """The latest manifest's rows by bucket; as many as the table has buckets at most."""
        try:
            every = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        last = every.agg(F.max("number")).first()[0]
        return {row["bucket"]: row for row in every.filter(F.col("number") == F.lit(last)).collect()}

    def _stored(self, name: str, buckets: list) -> DataFrame | None:
        paths = [f"{self.path}/{name}/run={b['run']}/bucket={b['bucket']}" for b in buckets]
        return self.spark.read.option("basePath", f"{self.path}/{name}").parquet(*paths).drop("run", "bucket") if paths else None

    def read(self) -> DataFrame | None:
        """The derived rows; None while there are none."""
        return self._stored("result", [b for b in self.manifest().values() if b["rows"]])

    def merge(self, facts: DataFrame) -> int:
        """Add ``facts`` and return how many buckets changed.

        A fact that is given twice counts once; one that is stored already is replaced.
        """
        facts, known = materialize(facts.dropDuplicates(self.fact)), self.manifest()
        buckets = next(iter(known.values()))["buckets"] if known else self.buckets
        bucket, run = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int"), f"r-{uuid.uuid4().hex}"
        touched = [row[0] for row in facts.select(bucket).distinct().collect()]
        if not touched:
            return 0
        every = facts
        if (old := self._stored("facts", [known[b] for b in touched if b in known])) is not None:
            given = facts.select([F.col(c).alias(f"_{c}") for c in self.fact])
            every = facts.unionByName(old.join(given, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.fact], "left_anti"))
        stored = self._write(every.withColumn("bucket", bucket), "facts", run)

        digest = F.sum(F.xxhash64(*sorted(facts.columns)).cast("decimal(38,0)")).cast("string")
        sums = {row["bucket"]: row["checksum"] for row in stored.groupBy("bucket").agg(digest.alias("checksum")).collect()}
        changed = {b: checksum for b, checksum in sums.items() if b not in known or checksum != known[b]["checksum"]}
        if changed:
            derived = self.derive(stored.filter(F.col("bucket").isin(*changed)).drop("bucket"))
            result = self._write(derived.withColumn("bucket", bucket), "result", run)
            rows = dict(result.groupBy("bucket").count().collect())
            number = 1 + max((b["number"] for b in known.values()), default=0)
            now = [(number, *b[1:]) for b in known.values() if b["bucket"] not in changed]
            now += [(number, b, buckets, run, rows.get(b, 0), checksum) for b, checksum in changed.items()]
            self.spark.createDataFrame(now, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        return len(changed)

    def _write(self, rows: DataFrame, name: str, run: str) -> DataFrame:
        path = f"{self.path}/{name}/run={run}"
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def current_catalog(spark: SparkSession, path: str, buckets: int = 64) -> MergedTable:
    """The current version of every price list. Its facts are rows of the upload log."""
    return MergedTable(spark, path, ["supplier_id", "file_name"], ["upload_id"], latest_versions, buckets)


def product_master(spark: SparkSession, path: str, buckets: int = 64) -> MergedTable:
    """One current record per supplier and code. Its facts are :func:`master_facts`."""
    key = ["supplier_id", "codigo"]
    return MergedTable(spark, path, key, [*key, "upload_id"], lambda facts: corpus.upsert_master(facts).drop("upload_ids"), buckets)


def master_facts(products: DataFrame, catalog_files: DataFrame) -> DataFrame:
    """Of each upload and code the product with the smallest row."""
    offers = corpus.master_candidates(products, corpus.file_suppliers(catalog_files))
    first = offers.groupBy("supplier_id", "codigo", "upload_id").agg(F.min_by(F.struct(*[c for c in corpus.MASTER_COLUMNS if c != "upload_id"]), "row").alias("p"))
    return first.select("supplier_id", "codigo", "upload_id", "p.*")


def price_history(spark: SparkSession, path: str, buckets: int = 64) -> MergedTable:
    """Periods of equal price per price list and code. Its facts are :func:`history_facts`."""

    def periods(facts: DataFrame) -> DataFrame:
        uploads = facts.select("supplier_id", "file_name", "upload_id", "uploaded_at", "file_id").distinct()
        return corpus.price_periods(facts.filter("codigo is not null").select("file_id", "codigo", "offer.*", F.lit(0).alias("row")), uploads)

    return MergedTable(spark, path, ["supplier_id", "file_name"], ["upload_id", "codigo"], periods, buckets)


def history_facts(products: DataFrame, accepted_uploads: DataFrame) -> DataFrame:
    """Each version of a price list with its offers, one per code; a version without codes has one fact without."""
    uploads = accepted_uploads.select("supplier_id", "file_name", "upload_id", "uploaded_at", "file_id")
    return uploads.join(corpus.code_offers(products, "nombre_articulo"), "file_id", "left")


def merged(table: MergedTable, facts: DataFrame) -> DataFrame:
    """Merge ``facts`` and return the table's rows."""
    table.merge(facts)
    rows = table.read()
    return table.derive(facts) if rows is None else rows
