"""Access to the input tables of a catalog folder (one Parquet dataset per table)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "catalog_files",
    "sheet_rows",
    "cell_styles",
    "csv_lines",
    "field_aliases",
    "line_rules",
    "classifier_replies",
)


@dataclass
class CatalogTables:
    """Lazily opened input tables of one folder; each is read once per instance."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def restricted(self, files: DataFrame) -> "CatalogTables":
        """The same tables limited to the files in ``files`` (a file_id column); reference
        tables stay whole."""
        out = CatalogTables(self.spark, self.folder)
        for name in ("catalog_files", "sheet_rows", "cell_styles", "csv_lines"):
            out._cache[name] = self.table(name).join(files.select("file_id"), "file_id", "left_semi")
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
