"""Table loading fails on a missing or mistyped column; staging conformance binds by name."""

from __future__ import annotations

import tempfile

import pytest

from supplycat.sources import staging
from supplycat.sources.tables import SchemaMismatch, load_catalog, load_tables, read_table


def _write(spark, folder, name, df):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(spark, folder, "mfr", spark.createDataFrame([(1, 1, "M")], "mfr_id bigint, mfr_idb int, name string"))
    with pytest.raises(SchemaMismatch, match="missing column mfr_no"):
        read_table(spark, folder, "mfr")


def test_mistyped_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(spark, folder, "sub_acct",
           spark.createDataFrame([("1", 1, "GL")], "sub_acct_id string, sub_acct_idb int, acct_fmt string"))
    with pytest.raises(SchemaMismatch, match="sub_acct_id is string"):
        read_table(spark, folder, "sub_acct")


def test_extra_columns_are_ignored_and_values_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(1, 1, " Name  ", "M1", "extra")]
    _write(spark, folder, "mfr", spark.createDataFrame(rows, "mfr_id bigint, mfr_idb int, name string, mfr_no string, x string"))
    df = read_table(spark, folder, "mfr")
    assert df.columns == ["mfr_id", "mfr_idb", "name", "mfr_no"]
    assert df.first().name == " Name  "


def test_load_tables_counts_repeats(spark, sf0001):
    counts = {r.table_name: r.row_count for r in load_tables(load_catalog(spark, sf0001)).collect()}
    assert len(counts) == 12 and counts["sloc_item"] == load_catalog(spark, sf0001).sloc_item.count()


def test_conform_binds_by_name_and_fails_on_missing(spark):
    df = spark.createDataFrame([(2.5, "x")], "price double, item_no string")
    out = staging.conform(df.select("item_no", "price"), staging._text_schema("price", "item_no"))
    assert out.first().asDict() == {"price": "2.5", "item_no": "x"}
    with pytest.raises(staging.MissingColumn):
        staging.conform(df, staging._text_schema("price", "loc_name"))


def test_resolve_tenant_takes_smallest_nonzero(spark):
    ids = spark.createDataFrame([(0,), (2,), (None,), (1,)], "db_id int")
    assert staging.resolve_tenant(ids).first().tenant == 1
    assert staging.resolve_tenant(ids, requested=2).first().tenant == 2
    with pytest.raises(Exception):
        staging.resolve_tenant(spark.createDataFrame([(0,)], "db_id int")).collect()


def test_replaced_file_is_checked_again(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    full = spark.createDataFrame([(1, 1, "M", "1")], "mfr_id bigint, mfr_idb int, name string, mfr_no string")
    _write(spark, folder, "mfr", full)
    assert read_table(spark, folder, "mfr").count() == 1
    full.drop("mfr_no").write.mode("overwrite").parquet(f"{folder}/mfr.parquet")
    with pytest.raises(SchemaMismatch, match="mfr_no"):
        read_table(spark, folder, "mfr")


def test_every_file_of_a_table_is_checked(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    full = spark.createDataFrame([(1, 1, "M", "1")], "mfr_id bigint, mfr_idb int, name string, mfr_no string")
    _write(spark, folder, "mfr", full)
    full.drop("mfr_no").write.mode("append").parquet(f"{folder}/mfr.parquet")
    with pytest.raises(SchemaMismatch, match="a file lacks mfr_no"):
        read_table(spark, folder, "mfr")
