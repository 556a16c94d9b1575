"""Export writers: headers, empty output, no overwrite, feed field counts and publishing."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from supplycat.plans.exports import BILLING_FIELDS, FEED_FIELDS
from supplycat.sinks import writers


def _billing_rows(spark, n):
    cols = [name for name, _ in BILLING_FIELDS]
    rows = [tuple(f"{c}-{i}" if c != "item_description" else f'say "hi", {i}' for c in cols) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)) if n else \
        spark.createDataFrame([], ", ".join(f"{c} string" for c in cols))


def test_billing_extract_writes_quoted_text_with_headers(spark):
    root = tempfile.mkdtemp(prefix="run-")
    out = writers.write_billing_extract(_billing_rows(spark, 5), root, "2024-03-01")
    assert out["rows"] == 5 and out["path"].endswith("20240301")
    lines = []
    for part in sorted(glob.glob(f"{out['path']}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            lines += list(csv.reader(fh))
    header = [label for _, label in BILLING_FIELDS]
    assert lines[0] == header
    data = [r for r in lines if r != header]
    assert len(data) == 5 and data[0][2].startswith('say "hi"')
    with open(glob.glob(f"{out['path']}/part-*.csv")[0], encoding="utf-8") as fh:
        assert fh.readline().startswith('"Charge Code"')
    with pytest.raises(Exception):
        writers.write_billing_extract(_billing_rows(spark, 1), root, "2024-03-01")


def test_empty_billing_extract_is_header_only(spark):
    root = tempfile.mkdtemp(prefix="run-")
    out = writers.write_billing_extract(_billing_rows(spark, 0), root, "2024-01-01")
    assert out["rows"] == 0
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{out['path']}/part-*.csv"))
    assert text.strip().startswith('"Charge Code"') and len(text.strip().splitlines()) == 1


def _feed(spark, n):
    cols = [name for name, _ in FEED_FIELDS]
    return spark.range(n).select(*[F.concat(F.lit(c[:3]), F.col("id").cast("string")).alias(c) for c in cols])


def test_feed_lines_have_22_fields_and_crlf(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "feed")
    assert writers.write_feed(_feed(spark, 7), path) == 7
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{path}/part-*")))
    lines = raw.split(b"\r\n")
    assert lines[-1] == b"" and len(lines) == 9
    assert all(len(line.split(b"\t")) == 22 for line in lines[:-1])
    assert raw.startswith(b"Charge Code \t Department Number\t")


def test_empty_feed_writes_nothing_and_publish_skips(spark):
    base = tempfile.mkdtemp(prefix="run-")
    assert writers.write_feed(_feed(spark, 0), f"{base}/feed") == 0
    assert not os.path.exists(f"{base}/feed")
    out = writers.publish_feed(_feed(spark, 0), f"{base}/archive", f"{base}/delivery", "2024-03-01")
    assert out["rows"] == 0 and not os.path.exists(f"{base}/delivery")


def test_publish_archives_delivers_and_marks(spark):
    base = tempfile.mkdtemp(prefix="run-")
    out = writers.publish_feed(_feed(spark, 4), f"{base}/archive", f"{base}/delivery", "2024-03-01")
    assert out["rows"] == 4
    read = lambda p: sorted(spark.read.text(p).collect())
    assert read(out["archive"]) == read(out["delivery"])
    assert os.path.exists(f"{out['marker']}/_SUCCESS")
    with pytest.raises(Exception):
        writers.publish_feed(_feed(spark, 4), f"{base}/archive", f"{base}/delivery", "2024-03-01")
