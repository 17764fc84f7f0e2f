"""Typed readers for the raw tables.

Each raw table is one Parquet dataset ``<base>/<name>.parquet``. Reads use the
declared schema, so Spark never infers types from the files, and a file whose
column types differ from the declaration fails the job instead of being
silently reinterpreted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.sources.schemas import RAW_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared column types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless every declared column is present with the declared type."""
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


# Paths whose stored schema matched the declaration in this process.
_VERIFIED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, base: str, name: str, verify: bool = True) -> DataFrame:
    """Read raw table ``name`` below ``base`` with its declared schema.

    With ``verify`` the stored schema (from the Parquet footers, no data is
    read) is compared with the declaration first, once per path and process.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(base, name)
    if verify and (path, name) not in _VERIFIED:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _VERIFIED.add((path, name))
    return spark.read.schema(declared).parquet(path)


class SourceTables:
    """The raw tables below one folder, read lazily and once each."""

    def __init__(self, spark: SparkSession, base: str, verify: bool = True):
        self.spark = spark
        self.base = base
        self.verify = verify

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.verify)

    @cached_property
    def order_header(self) -> DataFrame:
        return self._read("order_header")

    @cached_property
    def order_detail(self) -> DataFrame:
        return self._read("order_detail")

    @cached_property
    def product(self) -> DataFrame:
        return self._read("product")

    @cached_property
    def price_history(self) -> DataFrame:
        return self._read("price_history")

    @cached_property
    def cost_history(self) -> DataFrame:
        return self._read("cost_history")

    @cached_property
    def territory(self) -> DataFrame:
        return self._read("territory")

    @cached_property
    def offer(self) -> DataFrame:
        return self._read("offer")

    @cached_property
    def subcategory(self) -> DataFrame:
        return self._read("subcategory")

    @cached_property
    def category(self) -> DataFrame:
        return self._read("category")

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        return getattr(self, name)
