"""Item matching: the same product kept twice, across tenants or inside one tenant.

* ``cross_tenant_item_matches``: tenant-1 and tenant-2 items with the same
  item number (trailing blanks and case ignored) or the same drug code.
* ``item_equivalence_groups``: connected components of items linked by
  shared item numbers or drug codes, through any number of hops. Items are
  linked through key nodes (item -- key -- item), never pair by pair, so a
  key shared by many items costs one row per item; component labels spread
  by repeated min-label aggregation until nothing changes.
* ``similar_item_descriptions``: items of one tenant and manufacturer whose
  description word sets have Jaccard similarity of at least 0.8. Items with
  the same words are compared as one. Candidates come from a pigeonhole
  filter on hashed parts of the vocabulary (``candidate_sets``), then each is
  verified exactly, so no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycat.functions.text import match_key
from supplycat.session import settle
from supplycat.sources.tables import Catalog


def _distinct_items(t: Catalog, *cols: str) -> DataFrame:
    return t.item.select("item_id", "item_idb", *cols).distinct()


def cross_tenant_item_matches(t: Catalog) -> DataFrame:
    """Pairs of a tenant-1 and a tenant-2 item matching on item number, drug code or both."""
    items = _distinct_items(t, "item_no", "ndc").select(
        "item_id", "item_idb", match_key("item_no").alias("k"), "ndc"
    )
    one = items.where(F.col("item_idb") == 1)
    two = items.where(F.col("item_idb") == 2)
    by_no = one.select(F.col("item_id").alias("item_id_1"), "k").join(
        two.select(F.col("item_id").alias("item_id_2"), "k"), "k"
    ).select("item_id_1", "item_id_2", F.lit(1).alias("no"), F.lit(0).alias("ndc_hit"))
    by_ndc = one.where(F.col("ndc").isNotNull()).select(F.col("item_id").alias("item_id_1"), "ndc").join(
        two.where(F.col("ndc").isNotNull()).select(F.col("item_id").alias("item_id_2"), "ndc"), "ndc"
    ).select("item_id_1", "item_id_2", F.lit(0).alias("no"), F.lit(1).alias("ndc_hit"))
    pairs = by_no.unionByName(by_ndc).groupBy("item_id_1", "item_id_2").agg(
        F.max("no").alias("no"), F.max("ndc_hit").alias("ndc_hit")
    )
    how = (
        F.when((F.col("no") == 1) & (F.col("ndc_hit") == 1), F.lit("both"))
        .when(F.col("no") == 1, F.lit("item_no"))
        .otherwise(F.lit("ndc"))
    )
    return pairs.select("item_id_1", "item_id_2", how.alias("how"))


def _settle(df: DataFrame) -> DataFrame:
    """Land a round's result in the shared checkpoint folder, cutting its lineage."""
    return settle(df, "item_groups")


def item_equivalence_groups(t: Catalog) -> DataFrame:
    """Every item in a group of two or more, with the group's smallest member and size."""
    items = _distinct_items(t, "item_no", "ndc")
    node = F.struct(F.col("item_idb"), F.col("item_id"))
    edges = _settle(
        items.select(node.alias("node"), F.concat(F.lit("n:"), match_key("item_no")).alias("key"))
        .unionByName(
            items.where(F.col("ndc").isNotNull()).select(node.alias("node"), F.concat(F.lit("d:"), F.col("ndc")).alias("key"))
        )
        .where(F.col("key").isNotNull())
        .distinct()
    )
    labels = _settle(edges.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl"))
        offered = edges.join(key_label, "key").groupBy("node").agg(F.min("kl").alias("offer"))
        new = _settle(
            labels.join(offered, "node", "left").select(
                "node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("_moved")
            )
        )
        if new.where("_moved").isEmpty():
            break
        # A label is itself a node: moving on to that node's label halves a chain each round.
        onward = new.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = _settle(new.join(onward, "label").select("node", F.col("next").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("size") >= 2)
        .select(
            F.col("node.item_id").alias("item_id"), F.col("node.item_idb").alias("item_idb"),
            F.col("label.item_id").alias("group_item_id"), F.col("label.item_idb").alias("group_item_idb"), "size",
        )
    )


def description_words(descr) -> object:
    """Distinct words of a description: maximal runs of Unicode letters or digits, upper-cased."""
    words = F.split(F.upper(descr), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))


def candidate_sets(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of word sets of one tenant and manufacturer, all those with Jaccard >= num/den among them.

    Two sets with Jaccard >= t differ in at most ``H = floor((|x| + |y|) (1 - t)
    / (1 + t))`` words, and their sizes satisfy ``t <= |x| / |y| <= 1 / t``. Split
    the vocabulary by a word hash into ``P = floor(H / 2) + 1`` parts: on at least
    one part the two sets differ in one word or none (pigeonhole). So each set
    signs every part as a whole and with each one word left out, and sets are
    candidates if one's whole part has a signature of the other's. While ``H`` is
    0 or 1 there is one part, and all candidates are true pairs.
    """
    group = ["tenant", "mfr_id", "mfr_idb"]
    n = F.size("words")
    # Partner sizes m with den*m >= num*n and den*n >= num*m, and the part count each pair needs.
    lo = F.floor((n * num + den - 1) / den)
    hi = F.floor(n * den / num)
    parts_for = lambda both: F.floor(F.floor(both * (den - num) / (den + num)) / 2) + 1
    part_counts = F.array_distinct(F.transform(F.sequence(lo.cast("int"), hi.cast("int")), lambda m: parts_for(n + m)))
    parts = (
        sets.select(*group, "set", n.alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.explode(part_counts).alias("P"))
        .withColumn("g", F.explode(F.sequence(F.lit(0).cast("long"), F.col("P") - 1)))
        .withColumn("hashes", F.filter("hashes", lambda h: F.pmod(h, F.col("P")) == F.col("g")))
        .withColumn("all", F.aggregate("hashes", F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h)))
    )
    signature = lambda words: F.xxhash64(*group, "P", "g", words).alias("sig")
    whole = parts.select("tenant", signature(F.col("all")), F.col("set").alias("set_a"), F.col("n").alias("n_a"), "P")
    left_out = F.explode(F.concat(F.array(F.lit(0).cast("long")), "hashes"))
    signed = parts.withColumn("out", left_out).select(
        "tenant", signature(F.col("all").bitwiseXOR(F.col("out"))), F.col("set").alias("set_b"), F.col("n").alias("n_b"), (F.col("out") != 0).alias("shorter")
    )
    return (
        whole.join(signed, ["tenant", "sig"])
        .where(F.col("shorter") | (F.col("set_a") < F.col("set_b")))
        .where((F.col("n_a") * den >= F.col("n_b") * num) & (F.col("n_b") * den >= F.col("n_a") * num))
        .where(F.col("P") == parts_for(F.col("n_a") + F.col("n_b")))
        .select("tenant", F.least("set_a", "set_b").alias("set_a"), F.greatest("set_a", "set_b").alias("set_b"))
        .repartition("tenant", "set_a").distinct()
    )


def similar_item_descriptions(t: Catalog, num: int = 4, den: int = 5, pack: int = 1000) -> DataFrame:
    """Pairs of items (same tenant and manufacturer) whose word sets have Jaccard >= num/den.

    Exact, without comparing all pairs of a manufacturer. Items with equal
    words are compared as one set, ``pack`` items at most, and only pairs of
    sets that have been verified become pairs of items.
    """
    group = ["tenant", "mfr_id", "mfr_idb"]
    items = (
        t.item.where(F.col("descr").isNotNull() & F.col("mfr_id").isNotNull() & F.col("mfr_idb").isNotNull())
        .groupBy("item_id", "item_idb")
        .agg(F.max("descr").alias("descr"), F.max("mfr_id").alias("mfr_id"), F.max("mfr_idb").alias("mfr_idb"))
        .select("item_id", F.col("item_idb").alias("tenant"), "mfr_id", "mfr_idb", F.array_sort(description_words("descr")).alias("words"))
        .where(F.size("words") > 0)
    )
    place = F.row_number().over(Window.partitionBy(*group, "words").orderBy("item_id"))
    sets = settle(
        items.withColumn("pack", F.floor((place - 1) / pack)).groupBy(*group, "words", "pack")
        .agg(F.min("item_id").alias("set"), F.collect_list("item_id").alias("ids")),
        "description_words",
    )
    side = lambda s: sets.select("tenant", *(F.col(c).alias(f"{c}_{s}") for c in ("set", "mfr_id", "mfr_idb", "words", "ids")))
    inter = F.size(F.array_intersect("words_a", "words_b"))
    union = F.size("words_a") + F.size("words_b") - F.col("inter")
    across = (
        candidate_sets(sets, num, den).join(side("a"), ["tenant", "set_a"]).join(side("b"), ["tenant", "set_b"])
        .where("mfr_id_a = mfr_id_b AND mfr_idb_a = mfr_idb_b")
        .withColumn("inter", inter)
        .where(F.col("inter") * den >= union * num)
        .select("tenant", F.col("mfr_id_a").alias("mfr_id"), "ids_a", "ids_b", (F.col("inter") / union).alias("similarity"))
    )
    within = sets.where(F.size("ids") > 1).select("tenant", "mfr_id", F.explode("ids").alias("a"), "ids", F.lit(1.0).alias("similarity"))
    pairs = across.select("tenant", "mfr_id", F.explode("ids_a").alias("a"), F.col("ids_b").alias("ids"), "similarity").select("tenant", "mfr_id", "a", F.explode("ids").alias("b"), "similarity")
    pairs = pairs.union(within.select("tenant", "mfr_id", "a", F.explode("ids").alias("b"), "similarity").where("a < b"))
    return pairs.select("tenant", "mfr_id", F.least("a", "b").alias("item_id_a"), F.greatest("a", "b").alias("item_id_b"), "similarity")


# Reference SQL (DuckDB), used by the tests.
CROSS_TENANT_ITEM_MATCHES_SQL = """
WITH it AS (SELECT DISTINCT item_id, item_idb, lower(rtrim(item_no, ' ')) AS k, ndc FROM item),
p AS (
  SELECT a.item_id AS item_id_1, b.item_id AS item_id_2, max(a.k = b.k) AS no_hit,
    max(coalesce(a.ndc = b.ndc, false)) AS ndc_hit
  FROM it a JOIN it b ON a.item_idb = 1 AND b.item_idb = 2 AND (a.k = b.k OR a.ndc = b.ndc) GROUP BY ALL)
SELECT item_id_1, item_id_2, CASE WHEN no_hit AND ndc_hit THEN 'both' WHEN no_hit THEN 'item_no' ELSE 'ndc' END AS how
FROM p
"""

ITEM_EQUIVALENCE_GROUPS_SQL = """
WITH RECURSIVE it AS (SELECT DISTINCT item_id, item_idb, lower(rtrim(item_no, ' ')) AS k, ndc FROM item),
e AS (SELECT DISTINCT a.item_idb AS ab, a.item_id AS a, b.item_idb AS bb, b.item_id AS b
      FROM it a JOIN it b ON a.k = b.k OR a.ndc = b.ndc),
r(ab, a, bb, b) AS (SELECT ab, a, bb, b FROM e
      UNION SELECT r.ab, r.a, e.bb, e.b FROM r JOIN e ON e.ab = r.bb AND e.a = r.b),
g AS (SELECT ab AS item_idb, a AS item_id, min((bb, b)) AS grp, count(*) AS size FROM r GROUP BY ALL)
SELECT item_id, item_idb, grp[2] AS group_item_id, grp[1] AS group_item_idb, size FROM g WHERE size >= 2
"""

SIMILAR_ITEM_DESCRIPTIONS_SQL = """
WITH it AS (
  SELECT item_id, item_idb AS tenant, mfr_id, mfr_idb,
    list_distinct(list_filter(regexp_split_to_array(upper(descr), '[^\\p{L}\\p{N}]+'), lambda x: length(x) > 0)) AS w
  FROM (SELECT DISTINCT item_id, item_idb, descr, mfr_id, mfr_idb FROM item)
  WHERE descr IS NOT NULL AND mfr_id IS NOT NULL AND mfr_idb IS NOT NULL),
p AS (
  SELECT a.tenant, a.mfr_id, a.item_id AS item_id_a, b.item_id AS item_id_b,
    len(list_intersect(a.w, b.w)) AS i, len(a.w) + len(b.w) - len(list_intersect(a.w, b.w)) AS u
  FROM it a JOIN it b ON a.tenant = b.tenant AND a.mfr_id = b.mfr_id AND a.mfr_idb = b.mfr_idb
   AND a.item_id < b.item_id
  WHERE len(a.w) > 0 AND len(b.w) > 0)
SELECT tenant, mfr_id, item_id_a, item_id_b, i / u AS similarity FROM p WHERE 5 * i >= 4 * u
"""
