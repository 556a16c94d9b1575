"""Land results in fixed staging schemas, and resolve the default tenant.

``conform`` binds columns by name (never by position), casts each to the
staging type and fails on a missing column. Numbers that land in text
columns are rendered like the staging tables do: plain text with up to four
decimals by default, or six significant digits with ``legacy=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from supplycat.functions.numbers import plain_number_text, six_digit_text
from supplycat.scope import Scope
from supplycat.sources.tables import Catalog


class MissingColumn(ValueError):
    """The result lacks a column the staging schema requires."""


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# The all-text staging table that receives the location catalog.
LOCATION_STAGING = _text_schema(
    "item_no", "item_desc", "um_cd", "mfr_name", "price", "sloc_stat", "vend_name", "vend_ctlg_no",
    "pat_chrg_no", "pat_chrg_price", "loc_name",
)

# The all-text staging table that receives the item master summary.
ITEM_STAGING = _text_schema(
    "item_no", "item_descr", "name", "vend_id", "vend_ctlg_no", "mfr_ctlg_no", "mfr_name", "mfr_id",
    "order_um_cd", "um_cd1", "to_qty1", "um_cd2", "to_qty2", "um_cd3",
)


def conform(df: DataFrame, schema: StructType, legacy: bool = False) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; raise MissingColumn if one is absent."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumn("missing columns: " + ", ".join(missing))
    cols = []
    for f in schema.fields:
        src = have[f.name]
        if isinstance(f.dataType, StringType) and isinstance(src, NumericType):
            text = six_digit_text(F.col(f.name)) if legacy else plain_number_text(F.col(f.name))
            cols.append(text.alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def resolve_tenant(ids: DataFrame, requested: int | None = None) -> DataFrame:
    """One row with the tenant to use: ``requested`` unless it is 0 or None, else the smallest nonzero id.

    Fails when no usable id exists.
    """
    if requested:
        return ids.sparkSession.range(1).select(F.lit(requested).cast("int").alias("tenant"))
    smallest = F.min(F.when(F.col("db_id") != 0, F.col("db_id")))
    return ids.agg(smallest.alias("tenant")).select(
        F.when(F.col("tenant").isNull(), F.raise_error(F.lit("no nonzero tenant id"))).otherwise(F.col("tenant"))
        .cast("int").alias("tenant")
    )


def with_tenant(t: Catalog, scope: Scope) -> Scope:
    """The scope with a tenant: its own, or the default one of the tenant list if it names none or 0."""
    return scope if scope.tenant else scope.with_(tenant=resolve_tenant(t.db_id).first().tenant)


# Reference SQL (DuckDB) for the default tenant, used by the tests.
RESOLVE_TENANT_SQL = "SELECT CAST(min(db_id) FILTER (WHERE db_id <> 0) AS INTEGER) AS tenant FROM db_id"
