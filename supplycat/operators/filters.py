"""Scope filters. A ``None`` or empty list means no filter (``isin`` of nothing would match nothing)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycat.functions.text import has_text


def _isin(c: Column, values: Sequence | None) -> Column | None:
    if not values:
        return None
    return c.isin(list(values))


def _and(*conds: Column | None) -> Column | None:
    out = None
    for c in conds:
        if c is None:
            continue
        out = c if out is None else (out & c)
    return out


def where_all(df: DataFrame, *conds: Column | None) -> DataFrame:
    cond = _and(*conds)
    return df if cond is None else df.where(cond)


def corp_filter(corp_ids: Sequence[int] | None, tenant: int | None, prefix: str = "") -> Column | None:
    """Listed corporations of the tenant; the tenant applies only with a corporation list."""
    c = _isin(F.col(f"{prefix}corp_id"), corp_ids)
    if c is not None and tenant is not None:
        c = c & (F.col(f"{prefix}corp_idb") == F.lit(tenant))
    return c


def location_filter(loc_ids: Sequence[int] | None, tenant: int | None, prefix: str = "") -> Column | None:
    """Listed locations of the tenant; the tenant applies only with a location list."""
    c = _isin(F.col(f"{prefix}loc_id"), loc_ids)
    if c is not None and tenant is not None:
        c = c & (F.col(f"{prefix}loc_idb") == F.lit(tenant))
    return c


def status_filter(column: str, statuses: Sequence[int] | None) -> Column | None:
    return _isin(F.col(column), statuses)


def chargeable_filter(code: Column | str, mode: str | None) -> Column | None:
    """'Y': the charge code has text; 'N': it is NULL or blank; anything else: no filter."""
    present = has_text(code)
    if mode == "Y":
        return present
    if mode == "N":
        return ~present
    return None


def imported_filter(column: str = "import_status", allow_null: bool = False) -> Column:
    c = F.col(column)
    return (F.coalesce(c, F.lit(0)) == 0) if allow_null else (c == 0)
