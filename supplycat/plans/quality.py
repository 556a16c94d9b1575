"""Data-quality checks over the catalog tables: codes, names, references and dirty text.

Each check is a scan plus a grouped aggregation or a key join, so it grows
linearly with the tables. Lists in the output (item ids behind a shared
code) are built after a distinct pre-aggregation on the full key, which
spreads a popular code over many tasks before the final grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.operators.links import left_join_links
from supplycat.functions.text import CONTROL_CHARS, WS_CLASS, department_number, hcpcs_code, match_key, trim_ws
from supplycat.sources.tables import Catalog

# A valid charge code: department (5 digits), sequence (8 digits) and billing
# code (5 upper-case letters or digits), separated by underscores. Patterns
# end in \z: in Java, $ also matches before a final line break.
CHARGE_CODE_PATTERN = r"\A[0-9]{5}_[0-9]{8}_[A-Z0-9]{5}\z"
CHARGE_CODE_NO_HCPCS = r"\A[0-9]{5}_[0-9]{8}\z"


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def charge_code_parts(t: Catalog) -> DataFrame:
    """Department number and billing code of every distinct charge code in use."""
    codes = (
        t.sloc_item.select("pat_chrg_no")
        .unionByName(t.item_corp_acct.select("pat_chrg_no"))
        .where(F.col("pat_chrg_no").isNotNull())
        .distinct()
    )
    return codes.select(
        "pat_chrg_no",
        department_number(trim_ws("pat_chrg_no")).alias("department"),
        trim_ws(hcpcs_code("pat_chrg_no")).alias("hcpcs"),
    )


def invalid_charge_codes(t: Catalog) -> DataFrame:
    """Stock and corporate rows whose charge code is missing or malformed (repeats stay)."""
    code = F.col("pat_chrg_no")
    trimmed = F.rtrim(code)
    problem = (
        F.when(code.isNull() | (F.length(trim_ws(code)) == 0), F.lit("missing"))
        .when(trimmed.rlike(CHARGE_CODE_PATTERN), F.lit(None))
        .when(trimmed.rlike(CHARGE_CODE_NO_HCPCS), F.lit("no_hcpcs"))
        .otherwise(F.lit("malformed"))
    )
    null_id, null_idb = F.lit(None).cast("bigint"), F.lit(None).cast("int")
    stock = t.sloc_item.select(
        F.lit("stock").alias("source"), "loc_id", "loc_idb", null_id.alias("corp_id"), null_idb.alias("corp_idb"),
        "item_id", "item_idb", "pat_chrg_no", problem.alias("problem"),
    )
    corp = t.item_corp_acct.select(
        F.lit("corporate").alias("source"), null_id.alias("loc_id"), null_idb.alias("loc_idb"), "corp_id",
        "corp_idb", "item_id", "item_idb", "pat_chrg_no", problem.alias("problem"),
    )
    return stock.unionByName(corp).where(F.col("problem").isNotNull())


def charge_code_collisions(t: Catalog) -> DataFrame:
    """Charge codes used by two or more different items of one tenant."""
    key = F.upper(F.rtrim("pat_chrg_no"))
    uses = (
        t.sloc_item.select(F.col("item_idb").alias("tenant"), key.alias("code_key"), "item_id", "item_idb")
        .unionByName(
            t.item_corp_acct.select(F.col("item_idb").alias("tenant"), key.alias("code_key"), "item_id", "item_idb")
        )
        .where(F.length("code_key") > 0)
        .distinct()
    )
    return (
        uses.groupBy("tenant", "code_key")
        .agg(F.count(F.lit(1)).alias("items"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .where(F.col("items") >= 2)
    )


def _shared_names(df: DataFrame, idb: str, code: str) -> DataFrame:
    return (
        df.where(F.col("name").isNotNull())
        .groupBy(match_key("name").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(idb).alias("tenants"),
             F.countDistinct(code).alias("codes"))
        .where(F.col("rows") >= 2)
    )


def shared_vendor_names(t: Catalog) -> DataFrame:
    """Vendor names (trailing blanks and case ignored) carried by several vendor rows."""
    return _shared_names(t.vend, "vend_idb", "vend_code")


def shared_manufacturer_names(t: Catalog) -> DataFrame:
    """Manufacturer names (trailing blanks and case ignored) carried by several manufacturer rows."""
    return _shared_names(t.mfr, "mfr_idb", "mfr_no")


# Every reference between the tables: (relation, referencing table, its
# columns, referenced table, the referenced key columns).
REFERENCES = (
    ("item.mfr", "item", ("mfr_id", "mfr_idb"), "mfr", ("mfr_id", "mfr_idb")),
    ("item_vend.item", "item_vend", ("item_id", "item_idb"), "item", ("item_id", "item_idb")),
    ("item_vend.vend", "item_vend", ("vend_id", "vend_idb"), "vend", ("vend_id", "vend_idb")),
    ("item_vend_pkg.item_vend", "item_vend_pkg", ("item_vend_id", "item_vend_idb"), "item_vend",
     ("item_vend_id", "item_vend_idb")),
    ("item_vend_pkg_factor.item_vend", "item_vend_pkg_factor", ("item_vend_id", "item_vend_idb"), "item_vend",
     ("item_vend_id", "item_vend_idb")),
    ("item_corp_acct.item", "item_corp_acct", ("item_id", "item_idb"), "item", ("item_id", "item_idb")),
    ("sloc_item.loc", "sloc_item", ("loc_id", "loc_idb"), "loc", ("loc_id", "loc_idb")),
    ("sloc_item.item", "sloc_item", ("item_id", "item_idb"), "item", ("item_id", "item_idb")),
    ("sloc_item.item_vend", "sloc_item", ("item_vend_id", "item_vend_idb"), "item_vend",
     ("item_vend_id", "item_vend_idb")),
    ("sloc_item.sub_acct", "sloc_item", ("sub_acct_id", "sub_acct_idb"), "sub_acct", ("sub_acct_id", "sub_acct_idb")),
    ("sloc_item_bin.stock", "sloc_item_bin", ("loc_id", "loc_idb", "item_id", "item_idb"), "sloc_item",
     ("loc_id", "loc_idb", "item_id", "item_idb")),
    ("layer_price.stock", "layer_price", ("loc_id", "item_id"), "sloc_item", ("loc_id", "item_id")),
)


def orphan_references(t: Catalog) -> DataFrame:
    """Per reference: rows pointing at nothing, and rows whose reference has a NULL part.

    Referenced keys are deduplicated before a left join, so each referencing
    row is counted once however many rows share its key.
    """
    parts = []
    for relation, src, cols, dst, keys in REFERENCES:
        aliases = [f"_k{i}" for i in range(len(cols))]
        target = t[dst].select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)]).distinct().withColumn("_hit", F.lit(True))
        refs = t[src].select(*[F.col(c).alias(a) for c, a in zip(cols, aliases)])
        any_null = F.lit(False)
        for a in aliases:
            any_null = any_null | F.col(a).isNull()
        joined = left_join_links(refs, target, aliases)
        parts.append(
            joined.agg(
                F.count(F.when(~any_null & F.col("_hit").isNull(), 1)).alias("rows"),
                F.count(F.when(any_null, 1)).alias("null_refs"),
            ).select(F.lit(relation).alias("relation"), "rows", "null_refs")
        )
    return _union_all(parts)


def ndc_check(t: Catalog) -> DataFrame:
    """Drug codes that are not exactly eleven ASCII digits."""
    ndc = F.col("ndc")
    problem = F.when(ndc.rlike(r"\A[0-9]+\z"), F.lit("length")).otherwise(F.lit("non_digit"))
    return (
        t.item.where(ndc.isNotNull() & ~ndc.rlike(r"\A[0-9]{11}\z"))
        .select("item_id", "item_idb", "ndc", problem.alias("problem"))
        .distinct()
    )


UNIT_SOURCES = (
    ("item_vend_pkg.um_cd", "item_vend_pkg", "um_cd"),
    ("item_vend_pkg_factor.um_cd", "item_vend_pkg_factor", "um_cd"),
    ("item_vend_pkg_factor.to_um_cd", "item_vend_pkg_factor", "to_um_cd"),
    ("sloc_item.um_cd", "sloc_item", "um_cd"),
    ("item_vend.order_um_cd", "item_vend", "order_um_cd"),
)


def unit_code_anomalies(t: Catalog) -> DataFrame:
    """Unit codes that are not eight characters ending in two upper-case letters."""
    parts = []
    for source, table, col in UNIT_SOURCES:
        c = F.col(col)
        bad = c.isNotNull() & ((F.length(c) != 8) | ~c.rlike(r"[A-Z]{2}\z"))
        parts.append(
            t[table].where(bad).groupBy(c.alias("um_cd")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "um_cd", "rows")
        )
    return _union_all(parts)


def vendor_catalog_number_conflicts(t: Catalog) -> DataFrame:
    """Vendor catalog numbers one vendor uses for two or more different items."""
    key = F.upper(trim_ws("ctlg_no"))
    uses = (
        t.item_vend_pkg.select("item_vend_id", "item_vend_idb", key.alias("ctlg_key"))
        .where(F.length("ctlg_key") > 0)
        .join(t.item_vend.select("item_vend_id", "item_vend_idb", "item_id", "item_idb", "vend_id", "vend_idb"),
              ["item_vend_id", "item_vend_idb"])
        .select("vend_id", "vend_idb", "ctlg_key", "item_id", "item_idb")
        .distinct()
    )
    return (
        uses.groupBy("vend_id", "vend_idb", "ctlg_key")
        .agg(F.count(F.lit(1)).alias("items"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .where(F.col("items") >= 2)
    )


def primary_vendor_conflicts(t: Catalog) -> DataFrame:
    """Item-corporation pairs with no primary vendor link or with several."""
    return (
        t.item_vend.groupBy("item_id", "item_idb", "corp_id", "corp_idb")
        .agg(F.count(F.lit(1)).alias("links"), F.count(F.when(F.col("seq_no") == 1, 1)).alias("primaries"))
        .where(F.col("primaries") != 1)
    )


# Text columns that reach an export, as (table, column).
EXPORTED_TEXT = (
    ("item", "item_no"), ("item", "descr"), ("item", "ctlg_no"), ("item_vend_pkg", "ctlg_no"),
    ("vend", "name"), ("mfr", "name"), ("loc", "name"), ("sloc_item", "pat_chrg_no"),
    ("item_corp_acct", "pat_chrg_no"), ("sloc_item_bin", "bin_loc"),
)


def dirty_text_fields(t: Catalog) -> DataFrame:
    """Counts of values with edge blanks, line breaks, control characters or characters above U+FFFF."""
    checks = {
        "edge_space": rf"^{WS_CLASS}|{WS_CLASS}\z",
        "line_break": r"[\r\n]",
        "control": CONTROL_CHARS,
        "non_bmp": r"[\x{10000}-\x{10FFFF}]",
    }
    parts = []
    for table, col in EXPORTED_TEXT:
        c = F.col(col)
        counts = t[table].where(c.isNotNull()).agg(
            *[F.count(F.when(c.rlike(p), 1)).alias(name) for name, p in checks.items()]
        )
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("problem"), F.col(n).alias("rows")) for n in checks])).alias("p")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "p.problem", "p.rows"))
    return _union_all(parts).where(F.col("rows") > 0)


# Reference SQL (DuckDB) for the quality checks, used by the tests.
_WS = r"[\x09-\x0D\x{85}\p{Z}]"
def _trim_ws_sql(c: str) -> str:
    return "regexp_replace(regexp_replace(" + c + ", '^" + _WS + "+', ''), '" + _WS + "+$', '')"


CHARGE_CODE_PARTS_SQL = f"""
SELECT pat_chrg_no, substr({_trim_ws_sql('pat_chrg_no')}, 1, 5) AS department,
  {_trim_ws_sql("CASE WHEN length(pat_chrg_no) >= 20 THEN substr(pat_chrg_no, 16, 5) ELSE pat_chrg_no END")} AS hcpcs
FROM (SELECT pat_chrg_no FROM sloc_item UNION SELECT pat_chrg_no FROM item_corp_acct) WHERE pat_chrg_no IS NOT NULL
"""

_PROBLEM_SQL = f"""CASE WHEN pat_chrg_no IS NULL OR length({_trim_ws_sql('pat_chrg_no')}) = 0 THEN 'missing'
  WHEN regexp_full_match(rtrim(pat_chrg_no, ' '), '[0-9]{{5}}_[0-9]{{8}}_[A-Z0-9]{{5}}') THEN NULL
  WHEN regexp_full_match(rtrim(pat_chrg_no, ' '), '[0-9]{{5}}_[0-9]{{8}}') THEN 'no_hcpcs' ELSE 'malformed' END"""

INVALID_CHARGE_CODES_SQL = f"""
SELECT * FROM (
  SELECT 'stock' AS source, loc_id, loc_idb, NULL::BIGINT AS corp_id, NULL::INTEGER AS corp_idb, item_id, item_idb,
    pat_chrg_no, {_PROBLEM_SQL} AS problem FROM sloc_item
  UNION ALL
  SELECT 'corporate', NULL::BIGINT, NULL::INTEGER, corp_id, corp_idb, item_id, item_idb, pat_chrg_no, {_PROBLEM_SQL}
  FROM item_corp_acct) WHERE problem IS NOT NULL
"""

CHARGE_CODE_COLLISIONS_SQL = """
WITH u AS (
  SELECT DISTINCT item_idb AS tenant, upper(rtrim(pat_chrg_no, ' ')) AS code_key, item_id, item_idb FROM (
    SELECT item_id, item_idb, pat_chrg_no FROM sloc_item UNION ALL SELECT item_id, item_idb, pat_chrg_no FROM item_corp_acct)
  WHERE length(rtrim(pat_chrg_no, ' ')) > 0)
SELECT tenant, code_key, count(*) AS items, list_sort(list_distinct(list(item_id))) AS item_ids
FROM u GROUP BY tenant, code_key HAVING count(*) >= 2
"""

SHARED_VENDOR_NAMES_SQL = """
SELECT lower(rtrim(name, ' ')) AS name_key, count(*) AS rows, count(DISTINCT vend_idb) AS tenants,
  count(DISTINCT vend_code) AS codes
FROM vend WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

SHARED_MANUFACTURER_NAMES_SQL = """
SELECT lower(rtrim(name, ' ')) AS name_key, count(*) AS rows, count(DISTINCT mfr_idb) AS tenants,
  count(DISTINCT mfr_no) AS codes
FROM mfr WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def _orphan_sql(relation: str, src: str, cols: tuple, dst: str, keys: tuple) -> str:
    null = " OR ".join(f"s.{c} IS NULL" for c in cols)
    match = " AND ".join(f"d.{k} = s.{c}" for c, k in zip(cols, keys))
    return (
        f"SELECT '{relation}' AS relation, "
        f"count(*) FILTER (WHERE NOT ({null}) AND NOT EXISTS (SELECT 1 FROM {dst} d WHERE {match})) AS rows, "
        f"count(*) FILTER (WHERE {null}) AS null_refs FROM {src} s"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in REFERENCES)

NDC_CHECK_SQL = """
SELECT DISTINCT item_id, item_idb, ndc,
  CASE WHEN regexp_full_match(ndc, '[0-9]+') THEN 'length' ELSE 'non_digit' END AS problem
FROM item WHERE ndc IS NOT NULL AND NOT regexp_full_match(ndc, '[0-9]{11}')
"""

UNIT_CODE_ANOMALIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, {col} AS um_cd, count(*) AS rows FROM {table} "
    f"WHERE {col} IS NOT NULL AND (length({col}) <> 8 OR NOT regexp_matches({col}, '[A-Z]{{2}}$')) GROUP BY {col}"
    for source, table, col in UNIT_SOURCES
)

VENDOR_CATALOG_NUMBER_CONFLICTS_SQL = f"""
WITH u AS (
  SELECT DISTINCT iv.vend_id, iv.vend_idb, upper({_trim_ws_sql('p.ctlg_no')}) AS ctlg_key, iv.item_id, iv.item_idb
  FROM item_vend_pkg p JOIN item_vend iv ON iv.item_vend_id = p.item_vend_id AND iv.item_vend_idb = p.item_vend_idb
  WHERE length({_trim_ws_sql('p.ctlg_no')}) > 0)
SELECT vend_id, vend_idb, ctlg_key, count(*) AS items, list_sort(list_distinct(list(item_id))) AS item_ids
FROM u GROUP BY ALL HAVING count(*) >= 2
"""

PRIMARY_VENDOR_CONFLICTS_SQL = """
SELECT item_id, item_idb, corp_id, corp_idb, count(*) AS links, count(*) FILTER (WHERE seq_no = 1) AS primaries
FROM item_vend GROUP BY ALL HAVING count(*) FILTER (WHERE seq_no = 1) <> 1
"""

DIRTY_TEXT_FIELDS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, problem, rows FROM (UNPIVOT (SELECT "
    f"count(*) FILTER (WHERE regexp_matches({col}, '^{_WS}|{_WS}$')) AS edge_space, "
    f"count(*) FILTER (WHERE regexp_matches({col}, '[\\r\\n]')) AS line_break, "
    f"count(*) FILTER (WHERE regexp_matches({col}, '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F]')) AS control, "
    f"count(*) FILTER (WHERE regexp_matches({col}, '[\\x{{10000}}-\\x{{10FFFF}}]')) AS non_bmp "
    f"FROM {table} WHERE {col} IS NOT NULL) ON edge_space, line_break, control, non_bmp INTO NAME problem VALUE rows)"
    for table, col in EXPORTED_TEXT
) + ") WHERE rows > 0"


def vendor_price_spread(t: Catalog) -> DataFrame:
    """Lowest, highest and spread of package prices per item and unit over all vendor links."""
    links = t.item_vend.select("item_vend_id", "item_vend_idb", "item_id", "item_idb", "vend_id", "vend_idb").distinct()
    priced = t.item_vend_pkg.where(F.col("price").isNotNull()).join(links, ["item_vend_id", "item_vend_idb"])
    return priced.groupBy("item_id", "item_idb", "um_cd").agg(
        F.countDistinct("item_vend_id", "item_vend_idb").alias("links"), F.countDistinct("vend_id", "vend_idb").alias("vendors"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), (F.max("price") - F.min("price")).cast("decimal(20,4)").alias("spread"))


VENDOR_PRICE_SPREAD_SQL = """
SELECT item_id, item_idb, um_cd, count(DISTINCT (item_vend_id, item_vend_idb)) AS links, count(DISTINCT (vend_id, vend_idb)) AS vendors,
  min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread
FROM item_vend_pkg JOIN (SELECT DISTINCT item_vend_id, item_vend_idb, item_id, item_idb, vend_id, vend_idb FROM item_vend) USING (item_vend_id, item_vend_idb)
WHERE price IS NOT NULL GROUP BY ALL
"""
