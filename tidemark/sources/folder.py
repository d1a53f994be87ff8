"""A source whose tables are files or folders, such as a bulk export from a data warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.files import exists, escape_table_name, list_names
from tidemark.sources.base import Source
from tidemark.sources.catalog import LISTING_SCHEMA, Catalog


@dataclass(frozen=True)
class FolderSource(Source):
    """Reads table ``T`` from the file or folder ``<folder>/<prefix>T.<file_format>``.

    Tables of any other schema ``S`` in the listing use the same layout under ``<folder>/S``.

    Attributes:
        schema_name: the name of the source schema.
        listing: the path of a Parquet listing with ``LISTING_SCHEMA``, which also supplies column types for text files.
            If omitted, tables are discovered from the folder's contents.
        schemas: explicit schemas by table name; other tables have their schemas inferred from the files.
        file_format: any format that Spark can read, configured through the reader ``options``.
    """

    spark: SparkSession
    folder: str
    schema_name: str
    prefix: str = ""
    listing: str | None = None
    schemas: Mapping[str, StructType] = field(default_factory=dict)
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def discover(self) -> Catalog:
        """Discover tables from the listing if there is one, otherwise from the folder's contents."""
        if self.listing:
            return Catalog.from_listing(self._listed(), self.schema_name)
        if not exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no source folder {self.folder}")
        suffix = f".{self.file_format}"
        files = [
            name
            for name in list_names(self.spark, self.folder)
            if name.startswith(self.prefix)
        ]
        tables = [
            name.removeprefix(self.prefix).removesuffix(suffix)
            for name in files
            if name.endswith(suffix)
        ]
        return Catalog.of(self.schema_name, dict.fromkeys(tables))

    def schema_names(self) -> list[str]:
        """Return the schema names in the listing, or only this schema's name if there is no listing."""
        if not self.listing:
            return [self.schema_name]
        return [
            name
            for (name,) in self._listed().select("table_schema").distinct().collect()
        ]

    def in_schema(self, name: str) -> FolderSource:
        """Return a source for the given schema."""
        if name == self.schema_name:
            return self
        return replace(
            self,
            folder=f"{self.folder}/{escape_table_name(name)}",
            schema_name=name,
            schemas={},
        )

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""
        path = f"{self.folder}/{self.prefix}{table}.{self.file_format}"
        if not exists(self.spark, path):
            raise FileNotFoundError(f"the source has no data for table {table}")
        return self.spark.read.load(
            path, self.file_format, self.schemas.get(table), **self.options
        )

    def _listed(self) -> DataFrame:
        return self.spark.read.schema(LISTING_SCHEMA).parquet(self.listing)
