"""The default tenant, chosen scopes, ages across a clock change, and the checkpoint folder of a cluster session."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from supplycat import jobs, load_catalog
from supplycat.plans import item_master, location_catalog
from supplycat.plans.stock_analytics import stale_stock
from supplycat.scope import DEFAULT_SCOPE
from supplycat.session import ensure_checkpoint_dir


@pytest.mark.parametrize("tenant", [None, 0])
@pytest.mark.parametrize("plan", [item_master.item_detail, location_catalog.location_catalog])
def test_no_tenant_means_the_default_one(spark, sf0001, tenant, plan):
    t = load_catalog(spark, sf0001)
    given = plan(t, DEFAULT_SCOPE)
    chosen = plan(t, DEFAULT_SCOPE.with_(tenant=tenant))
    assert given.count() > 0 and chosen.exceptAll(given).isEmpty() and given.exceptAll(chosen).isEmpty()


def test_report_scope(spark, sf001):
    default = jobs.charge_report(spark, sf001)
    same = jobs.charge_report_by_scope(spark, sf001, None, (1000, 1000), tuple(range(106, 99, -1)))
    assert same.exceptAll(default).isEmpty() and default.exceptAll(same).isEmpty()
    other = jobs.charge_report_by_scope(spark, sf001)
    foreign = jobs.charge_report_by_scope(spark, sf001, loc_ids=(*range(5000, 5007), 100))
    assert other.count() == foreign.count() > 0


def test_age_does_not_depend_on_the_clock_change(spark):
    stock = spark.sql("SELECT 1L loc_id, 1 loc_idb, 1L item_id, 1 item_idb, TIMESTAMP '2026-01-01 00:00:00+00' upd_ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert stale_stock(stock, "2026-07-01 00:00:00+00", 181).isEmpty()
            assert stale_stock(stock, "2026-07-01 00:00:01+00", 181).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cluster_session_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
