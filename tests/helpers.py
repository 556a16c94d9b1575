"""Build small catalogs from hand-made rows for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from supplycat.schemas import TABLES
from supplycat.sources.tables import Catalog


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = TABLES[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def catalog(spark: SparkSession, **tables: list[dict]) -> Catalog:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in TABLES}
    return Catalog(spark, frames)


def factors(spec: str, link=(1, 1)) -> list[dict]:
    """Factor rows from 'BX>EA:10 EA>BX:0.1'; one U holds Q of V."""
    rows = []
    for part in spec.split():
        pair, q = part.split(":")
        u, v = pair.split(">")
        rows.append({"item_vend_id": link[0], "item_vend_idb": link[1], "um_cd": u, "to_um_cd": v, "to_qty": float(q)})
    return rows
