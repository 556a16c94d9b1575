"""Location catalog and dropped-row reasons on one hand-made stock row per routing case."""

from __future__ import annotations

import datetime as dt

import pytest

from supplycat.plans.dropped import dropped_stock_rows
from supplycat.plans.location_catalog import location_catalog
from supplycat.scope import Scope
from tests.helpers import catalog

SCOPE = Scope(tenant=1, corp_ids=(1000,), loc_ids=(100,), stock_statuses=(1, 2, 3))
CODE = "50001_70000001_A1234"


def _tables(spark, stat, link, um="PKGU10EA", code=CODE):
    return catalog(
        spark,
        loc=[{"loc_id": 100, "loc_idb": 1, "corp_id": 1000, "corp_idb": 1, "name": "CENTRAL", "loc_type": "S"}],
        item=[{"item_id": 1, "item_idb": 1, "item_no": "I-1", "descr": "GLOVE", "mfr_id": 7, "mfr_idb": 1,
               "stat": 1, "import_status": 0}],
        mfr=[{"mfr_id": 7, "mfr_idb": 1, "name": "Maker", "mfr_no": "M7"}],
        sub_acct=[{"sub_acct_id": 3, "sub_acct_idb": 1, "acct_fmt": "GL-3"}],
        vend=[{"vend_id": 5, "vend_idb": 1, "name": "Vendor", "vend_code": "V5"}],
        item_vend=[
            {"item_vend_id": 10, "item_vend_idb": 1, "item_id": 1, "item_idb": 1, "vend_id": 5, "vend_idb": 1,
             "corp_id": 1000, "corp_idb": 1, "seq_no": 1},
            {"item_vend_id": 11, "item_vend_idb": 1, "item_id": 1, "item_idb": 1, "vend_id": 5, "vend_idb": 1,
             "corp_id": 1000, "corp_idb": 1, "seq_no": 2},
            {"item_vend_id": 12, "item_vend_idb": 1, "item_id": 1, "item_idb": 1, "vend_id": 5, "vend_idb": 1,
             "corp_id": 1001, "corp_idb": 1, "seq_no": 1},
        ],
        item_vend_pkg=[{"item_vend_id": 10, "item_vend_idb": 1, "um_cd": "PKGU10EA", "ctlg_no": "CAT-EA"}],
        layer_price=[{"loc_id": 100, "item_id": 1, "price": 2.5}],
        sloc_item=[{"loc_id": 100, "loc_idb": 1, "item_id": 1, "item_idb": 1, "item_vend_id": link,
                    "item_vend_idb": 1 if link else None, "sub_acct_id": 3, "sub_acct_idb": 1, "um_cd": um,
                    "qty": 4.0, "stat": stat, "pat_chrg_no": code, "pat_chrg_price": 9.0,
                    "upd_ts": dt.datetime(2025, 1, 1)}],
    )


@pytest.mark.parametrize("stat, link, um, code, row, reason", [
    (1, 10, "PKGU10EA", CODE, (2.5, "CAT-EA"), None),
    (2, 10, "PKGU10EA", CODE, (2.5, "CAT-EA"), None),
    (1, 10, "PKGU10BX", CODE, None, "no_package"),
    (1, 11, "PKGU10EA", CODE, None, "no_link"),
    (1, 12, "PKGU10EA", CODE, None, "no_link"),
    (1, None, "PKGU10EA", CODE, None, "no_link"),
    (2, None, "PKGU10EA", CODE, (0.0, None), None),
    (3, None, "PKGU10EA", CODE, (0.0, None), None),
    (3, 10, "PKGU10EA", CODE, None, "route_dropped"),
    (1, 10, "PKGU10EA", "    ", None, "no_charge_code"),
])
def test_routing_case(spark, stat, link, um, code, row, reason):
    t = _tables(spark, stat, link, um, code)
    rows = [(r.price, r.vend_ctlg_no) for r in location_catalog(t, SCOPE).collect()]
    assert rows == ([row] if row else [])
    reasons = [r.reason for r in dropped_stock_rows(t, SCOPE).collect()]
    assert reasons == ([reason] if reason else [])


def _report_tables(spark, extra_mfr=0, extra_vend=0, import_status=0):
    t = _tables(spark, 1, 10)
    from tests.helpers import frame
    mfr = [{"mfr_id": 7, "mfr_idb": 1, "name": "Maker", "mfr_no": "M7"}] + [
        {"mfr_id": 70 + i, "mfr_idb": 2, "name": "MAKER  ", "mfr_no": f"M{70 + i}"} for i in range(extra_mfr)]
    vend = [{"vend_id": 5, "vend_idb": 1, "name": "Vendor", "vend_code": "V5"}] + [
        {"vend_id": 50 + i, "vend_idb": 2, "name": "vendor ", "vend_code": f"V{50 + i}"} for i in range(extra_vend)]
    item = [{"item_id": 1, "item_idb": 1, "item_no": "I-1", "descr": "GLOVE", "mfr_id": 7, "mfr_idb": 1,
             "stat": 1, "import_status": import_status, "ctlg_no": "MC-1"}]
    return t.replace(
        mfr=frame(spark, "mfr", mfr),
        vend=frame(spark, "vend", vend),
        item=frame(spark, "item", item),
        item_vend_pkg_factor=frame(spark, "item_vend_pkg_factor", [
            {"item_vend_id": 10, "item_vend_idb": 1, "um_cd": "PKGU10EA", "to_um_cd": "PKGU10EA", "to_qty": 1.0}]),
        item_corp_acct=frame(spark, "item_corp_acct", [
            {"item_id": 1, "item_idb": 1, "corp_id": 1000, "corp_idb": 1, "pat_chrg_no": CODE, "pat_chrg_price": 9.0}]),
    )


@pytest.mark.parametrize("extra_mfr, extra_vend, import_status, rows", [
    (0, 0, 0, 1), (1, 0, 0, 2), (1, 2, 0, 6), (0, 0, None, 1),
])
def test_report_join_cases(spark, extra_mfr, extra_vend, import_status, rows):
    from supplycat.plans.reports import charge_report, charge_report_billing
    scope = SCOPE.with_(stock_statuses=(1, 2), item_statuses=(1, 2))
    t = _report_tables(spark, extra_mfr, extra_vend, import_status)
    full = charge_report(t, scope).collect()
    assert len(full) == rows and len(charge_report_billing(t, scope).collect()) == rows
    if import_status is None:
        assert all(r.mfr_ctlg_no is None and r.um_cd1 is None for r in full)
    else:
        assert all(r.mfr_ctlg_no == "MC-1" and r.um_cd1 == "PKGU10EA" for r in full)
