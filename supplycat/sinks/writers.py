"""Write the exports in parallel, one output folder per run date, never overwriting a run.

Row counts for the run record come from an ``Observation`` on the written
DataFrame, so counting costs no second pass over the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from supplycat.plans.exports import BILLING_FIELDS, FEED_FIELDS
from supplycat.session import settle

# Most rows one spreadsheet sheet holds below its header row.
SHEET_ROWS = 1_048_575


def stamp(run_date: dt.date | str) -> str:
    """yyyymmdd of the run date."""
    d = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
    return d.strftime("%Y%m%d")


def label_columns(df: DataFrame, labels: list[str]) -> DataFrame:
    """Rename columns, in order, to their display headers."""
    if len(labels) != len(df.columns):
        raise ValueError(f"{len(labels)} labels for {len(df.columns)} columns")
    return df.toDF(*labels)


def write_billing_extract(df: DataFrame, root: str, run_date: dt.date | str, prefix: str = "billing_extract_", suffix: str = "") -> dict:
    """Write the cleaned billing extract with display headers as all-text CSV parts.

    Each part holds at most ``SHEET_ROWS`` data rows plus its header; an empty
    extract still yields a header-only file. The folder is named by run
    date, then ``suffix``, and an existing one is never replaced. Returns the path and the
    number of rows written.
    """
    path = f"{root.rstrip('/')}/{prefix}{stamp(run_date)}{suffix}"
    labels = [label for _, label in BILLING_FIELDS]
    obs = Observation("billing_extract")
    out = label_columns(df.select(*[name for name, _ in BILLING_FIELDS]), labels).observe(
        obs, F.count(F.lit(1)).alias("rows")
    )
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", SHEET_ROWS)
        .csv(path)
    )
    return {"path": path, "rows": int(obs.get.get("rows", 0))}


def feed_header() -> str:
    return "\t".join(label for _, label in FEED_FIELDS)


def feed_lines(df: DataFrame) -> DataFrame:
    """One text column: the 22 fields joined by tabs (fields already hold no tab, CR or LF)."""
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(n), F.lit("")) for n, _ in FEED_FIELDS]).alias("value"))


def _write_lines(lines: DataFrame, path: str) -> None:
    """Write the header and then the lines as CR LF text parts; the header is the first line of the first part."""
    header = lines.sparkSession.createDataFrame([(feed_header(),)], "value string").coalesce(1)
    header.union(lines).write.mode("errorifexists").option("lineSep", "\r\n").text(path)


def write_feed(df: DataFrame, *paths: str) -> int:
    """Write the feed to each path, its header line first; no rows, no feed.

    The feed is computed once, and no path is overwritten. Returns the number
    of rows written, the header not counted.
    """
    lines = settle(feed_lines(df), "feed_lines")
    rows = lines.count()
    if rows:
        for path in paths:
            _write_lines(lines, path)
    return rows


def publish_feed(df: DataFrame, archive_root: str, delivery_root: str, run_date: dt.date | str,
                 prefix: str = "supply_feed_", suffix: str = "") -> dict:
    """Archive the feed under the run date and ``suffix``, deliver a copy, then mark completion.

    Neither copy overwrites an earlier run. The completion marker (a one-row
    JSON dataset with the row count) is written last; an empty feed publishes
    nothing.
    """
    name = f"{prefix}{stamp(run_date)}{suffix}"
    archive = f"{archive_root.rstrip('/')}/{name}"
    delivery = f"{delivery_root.rstrip('/')}/{name}"
    rows = write_feed(df, archive, delivery)
    if rows == 0:
        return {"rows": 0, "archive": None, "delivery": None, "marker": None}
    marker = f"{delivery_root.rstrip('/')}/{name}.done"
    df.sparkSession.createDataFrame([(name, rows)], "feed string, rows long").coalesce(1).write.mode("errorifexists").json(marker)
    return {"rows": rows, "archive": archive, "delivery": delivery, "marker": marker}
