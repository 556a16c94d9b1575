"""Code dictionary lookups: commodity and hazard code names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prefixes the location catalog requires of commodity and hazard codes.
COMMODITY_PREFIX = "CMDY10"
HAZARD_PREFIX = "HZRD10"


def decode_codes(df: DataFrame, codes: DataFrame, column: str, name: str, prefix: str | None = None) -> DataFrame:
    """Left-join a code dictionary ``(type_cd, name)`` on ``column``, adding ``name``.

    With ``prefix``, only dictionary codes starting with it take part (the
    location catalog's rule); the item master matches on the code alone.
    A code listed twice in the dictionary gives two rows, as a join does.
    """
    d = codes.select(F.col("type_cd").alias("_code"), F.col("name").alias(name))
    if prefix:
        d = d.where(F.col("_code").startswith(prefix))
    return df.join(d, df[column] == d["_code"], "left").drop("_code")


def decode_item_codes(items: DataFrame, codes: DataFrame, with_prefix: bool = True) -> DataFrame:
    """Items with their commodity and hazard names looked up in one dictionary."""
    out = decode_codes(items, codes, "comdty_cd", "comdty_name", COMMODITY_PREFIX if with_prefix else None)
    return decode_codes(out, codes, "hazard_cd", "hazard_name", HAZARD_PREFIX if with_prefix else None)


# Reference SQL (DuckDB) for the codes of all items, used by the tests.
DECODE_CODES_SQL = """
SELECT i.*, c.name AS comdty_name, h.name AS hazard_name
FROM (SELECT DISTINCT item_id, item_idb, comdty_cd, hazard_cd FROM item) i
LEFT JOIN code_table c ON c.type_cd = i.comdty_cd AND starts_with(c.type_cd, 'CMDY10')
LEFT JOIN code_table h ON h.type_cd = i.hazard_cd AND starts_with(h.type_cd, 'HZRD10')
"""
