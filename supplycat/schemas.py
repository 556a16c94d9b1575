"""Declared schemas of the twelve supply-catalog tables and of those kept beside them.

Keys are pairs ``(x_id, x_idb)``: ``x_id`` is the row's id and ``x_idb`` the
source database (tenant) it came from. Ids are 64-bit, tenants 32-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


ID, IDB, TEXT, QTY = LongType(), IntegerType(), StringType(), DoubleType()
MONEY = DecimalType(19, 4)

TABLES: dict[str, StructType] = {
    "item": _schema(
        ("item_id", ID), ("item_idb", IDB), ("item_no", TEXT), ("descr", TEXT), ("ctlg_no", TEXT),
        ("comdty_cd", TEXT), ("hazard_cd", TEXT), ("mfr_id", ID), ("mfr_idb", IDB),
        ("stat", ShortType()), ("import_status", IntegerType()), ("latex_ind", TEXT), ("ndc", TEXT),
        ("generic_cd", TEXT), ("therapeutic_cd", TEXT), ("generic_stat", IntegerType()),
    ),
    "item_vend": _schema(
        ("item_vend_id", ID), ("item_vend_idb", IDB), ("item_id", ID), ("item_idb", IDB),
        ("vend_id", ID), ("vend_idb", IDB), ("corp_id", ID), ("corp_idb", IDB),
        ("contract_id", ID), ("contract_idb", IDB), ("seq_no", IntegerType()), ("order_um_cd", TEXT),
    ),
    "item_vend_pkg": _schema(
        ("item_vend_id", ID), ("item_vend_idb", IDB), ("um_cd", TEXT), ("ctlg_no", TEXT), ("price", MONEY),
    ),
    "item_vend_pkg_factor": _schema(
        ("item_vend_id", ID), ("item_vend_idb", IDB), ("um_cd", TEXT), ("to_um_cd", TEXT), ("to_qty", QTY),
    ),
    "item_corp_acct": _schema(
        ("item_id", ID), ("item_idb", IDB), ("corp_id", ID), ("corp_idb", IDB),
        ("pat_chrg_no", TEXT), ("pat_chrg_price", QTY),
    ),
    "sloc_item": _schema(
        ("loc_id", ID), ("loc_idb", IDB), ("item_id", ID), ("item_idb", IDB),
        ("item_vend_id", ID), ("item_vend_idb", IDB), ("sub_acct_id", ID), ("sub_acct_idb", IDB),
        ("um_cd", TEXT), ("qty", QTY), ("stat", ShortType()), ("pat_chrg_no", TEXT),
        ("pat_chrg_price", QTY), ("reuse_ind", TEXT), ("consign_ind", TEXT), ("upd_ts", TimestampType()),
    ),
    "sloc_item_bin": _schema(
        ("loc_id", ID), ("loc_idb", IDB), ("item_id", ID), ("item_idb", IDB),
        ("bin_loc_no", IntegerType()), ("bin_loc", TEXT), ("bin_type", IntegerType()),
    ),
    "layer_price": _schema(("loc_id", ID), ("item_id", ID), ("price", QTY)),
    "loc": _schema(
        ("loc_id", ID), ("loc_idb", IDB), ("corp_id", ID), ("corp_idb", IDB), ("name", TEXT), ("loc_type", TEXT),
    ),
    "vend": _schema(
        ("vend_id", ID), ("vend_idb", IDB), ("name", TEXT), ("vend_code", TEXT),
        ("vend_grp_id", ID), ("vend_grp_idb", IDB),
    ),
    "mfr": _schema(("mfr_id", ID), ("mfr_idb", IDB), ("name", TEXT), ("mfr_no", TEXT)),
    "sub_acct": _schema(("sub_acct_id", ID), ("sub_acct_idb", IDB), ("acct_fmt", TEXT)),
}

# The tables that the catalogs and reports are built from.
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

TABLES |= {
    "sloc_item_log": _schema(
        ("log_id", ID), ("loc_id", ID), ("loc_idb", IDB), ("item_id", ID), ("item_idb", IDB),
        ("field", TEXT), ("old_val", TEXT), ("new_val", TEXT), ("chg_ts", TimestampType()),
    ),
    "code_table": _schema(("type_cd", TEXT), ("name", TEXT)),
    "db_id": _schema(("db_id", IDB)),
    "contract": _schema(("contract_id", ID), ("contract_idb", IDB), ("contract_no", TEXT)),
}

# Columns of a stock row, in table order.
STOCK_COLUMNS: tuple[str, ...] = tuple(f.name for f in TABLES["sloc_item"].fields)

# Key of a stocked location-item pair.
STOCK_KEY: tuple[str, ...] = ("loc_id", "loc_idb", "item_id", "item_idb")

# Order in which equal-time versions of a stock pair are ranked; the greatest wins.
STOCK_TIE_ORDER: tuple[str, ...] = (
    "stat", "qty", "pat_chrg_price", "item_vend_id", "sub_acct_id", "um_cd",
    "pat_chrg_no", "reuse_ind", "consign_ind",
)
