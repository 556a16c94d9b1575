"""Read the supply-catalog tables with their declared schemas.

Each table is read by name with an explicit schema. Before each read, the
schema of every file is compared with the declared one, so a missing or
mistyped column stops the job instead of silently turning into NULLs (which
is what a plain ``spark.read.schema(...)`` would do).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplycat.schemas import TABLE_NAMES, TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise SchemaMismatch unless every declared column is present with its declared type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _file_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column names in each parquet file's footer."""
    for batch in batches:
        found = []
        for uri in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(uri)
            found.append(sorted(pq.read_schema(path, filesystem=store).names))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], names=["columns"])


def check_files(name: str, table: DataFrame, declared: StructType) -> None:
    """Raise SchemaMismatch if a file of a parquet table lacks a declared column that others have."""
    files = table.inputFiles()
    if len(files) > 1:
        spark = table.sparkSession
        footers = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
        for row in footers.mapInArrow(_file_columns, "columns array<string>").distinct().collect():
            if missing := [f.name for f in declared.fields if f.name not in row.columns]:
                raise SchemaMismatch(f"table {name}: a file lacks " + ", ".join(missing))


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table from ``base/<name>.<fmt>`` with its declared schema, after checking all its files."""
    declared = TABLES[name]
    path = table_path(base, name) if fmt == "parquet" else f"{base.rstrip('/')}/{name}"
    found = spark.read.format(fmt).option("mergeSchema", True).load(path)
    check_schema(name, found.schema, declared)
    if fmt == "parquet":
        check_files(name, found, declared)
    return spark.read.format(fmt).schema(declared).load(path)


class Catalog:
    """The input tables, read lazily and at most once per catalog."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None, base: str | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Catalog":
        """A catalog where some tables are swapped, e.g. stock at another instant."""
        merged = dict(self._frames)
        merged.update(frames)
        return Catalog(self.spark, merged, self.base)


def load_catalog(spark: SparkSession, base: str) -> Catalog:
    """A catalog over ``base/<table>.parquet`` files."""
    return Catalog(spark, base=base)


def load_tables(catalog: Catalog) -> DataFrame:
    """One row per table with the number of rows read (repeats counted).

    Every table is read with its declared schema and checked first, so a
    missing or mistyped column raises before any row is produced.
    """
    parts = [
        catalog[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLE_NAMES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the table counts, used by the tests.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES
)
