"""Export formats against an independent Python rendering of the same report rows."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from supplycat.plans import exports, reports
from supplycat.sources.tables import load_catalog
from tests.conftest import data_dir

WS = "\t\n\x0b\x0c\r\x85"


def _ws(ch: str) -> bool:
    import unicodedata
    return ch in WS or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def T(x) -> str:
    s = "" if x is None else x
    i, j = 0, len(s)
    while i < j and _ws(s[i]):
        i += 1
    while j > i and _ws(s[j - 1]):
        j -= 1
    return s[i:j]


def N(x) -> str:
    if x is None:
        return ""
    if x == 0:
        return "0"
    d = Decimal(repr(abs(x)))
    e = d.adjusted()
    r = d.quantize(Decimal(1).scaleb(e - 5), rounding=ROUND_HALF_UP)
    if r.adjusted() != e:
        e = r.adjusted()
    sign = "-" if x < 0 else ""
    if e >= 6 or e < -4:
        digits = str(r.scaleb(-e).quantize(Decimal("1.00000")))
        mant = digits.rstrip("0").rstrip(".")
        return f"{sign}{mant}e{'-' if e < 0 else '+'}{abs(e):03d}"
    text = format(r, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return sign + text


def XML(s: str) -> str:
    return "".join(c for c in s if c in "\t\n\r" or 0x20 <= ord(c) <= 0xD7FF or 0xE000 <= ord(c) <= 0xFFFD)


def U(s: str) -> str:
    return s[6:8] if len(s) >= 8 else s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_billing_extract_matches_python(spark, folder):
    t = load_catalog(spark, os.path.join(data_dir(), folder))
    rep = reports.charge_report_billing(t)
    got = sorted(tuple(r) for r in exports.billing_extract(t, report=rep).collect())
    want = []
    for r in rep.collect():
        f = lambda v: XML(T(v))
        want.append((f(r.pat_chrg_no), f(r.item_no), f(r.item_desc), f(r.vend_name), f(r.vend_ctlg_no),
                     f(r.mfr_name), f(r.mfr_ctlg_no).split("\r\n")[0], U(f(r.um_cd)), f(N(r.price) or None),
                     f(N(r.pat_chrg_price) or None), f(r.loc_name)))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supply_feed_matches_python(spark, folder):
    t = load_catalog(spark, os.path.join(data_dir(), folder))
    rep = reports.charge_report(t)
    got = sorted(tuple(r) for r in exports.supply_feed(t, report=rep).collect())
    want = []
    for r in rep.collect():
        code = r.pat_chrg_no
        hcpcs = (code[15:20] if code is not None and len(code) >= 20 else code)
        fields = [T(code), T(code)[:5], T(r.item_no), T(r.item_desc), T(hcpcs), "", "", "MAIN", T(r.vend_name),
                  T(r.vend_code), T(r.vend_ctlg_no).split("\r\n")[0], T(r.mfr_no), T(r.mfr_ctlg_no).split("\r\n")[0],
                  U(T(r.order_um_cd)), U(T(r.um_cd3)), T(N(r.to_qty2)), U(T(r.um_cd2)), T(N(r.to_qty1)),
                  U(T(r.um_cd1)), U(T(r.um_cd)), T(N(r.price)), T(N(r.pat_chrg_price))]
        want.append(tuple(re.sub(r"[\t\r\n]", " ", v) for v in fields))
    assert got == sorted(want)
