"""Read the catalog tables straight from the source database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.schemas import TABLES


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC split into ``partitions`` ranges of ``column`` between ``lower`` and ``upper``.

    Rows outside the bounds are still read (by the first and last ranges);
    the bounds only shape the split. Columns are cast to the declared schema
    when the table is one of the catalog tables.
    """
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    schema = TABLES.get(table.lower())
    if schema is None:
        return df
    lower_names = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower_names[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])
