"""Allow or block URLs by rules for sites and by a list of single URLs, both of any length.

A rule names a host and the beginning of a path; it fits URLs of that host and
all its subdomains whose path starts so, and the longest rule that fits decides.
Every URL could match the list under each ending of its host and each path
length that the list has. A blocked Bloom filter of the list, whose size is
fixed, drops almost all of those that aren't listed before an exact join, which
removes the filter's false positives.

URLs that no rule fits are looked up in the list of single URLs in the same two
steps. They are compared in a canonical form, so that other spellings of a listed
URL are found too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.llm.membership import possible_members


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or number sign; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


TRACKING = "^(utm_[^=]*|ref|gclid|fbclid|sessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host, path and query without what rarely changes the page; null without a host.

    Scheme, ``www.``, the scheme's usual port, slashes at the path's end, the
    fragment and parameters for tracking go; the other parameters are sorted.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), "^www\\.", ""), ":(80|443)?$", "")
    query = F.regexp_extract(_after_scheme(url), "^[^?#]*\\?([^#]*)", 1)
    kept = F.array_join(F.sort_array(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING))), "&")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def listed_urls(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """The distinct values in ``canonical`` of ``urls`` that ``listed`` (url) holds in some spelling."""
    entries = listed.select(canonical_url(F.col("url")).alias("canonical")).filter("canonical IS NOT NULL").distinct().withColumn("entry", F.xxhash64("canonical"))
    asked = urls.select("canonical", F.xxhash64("canonical").alias("entry")).filter("canonical IS NOT NULL")
    return possible_members(asked, "entry", entries).select("canonical").distinct().join(entries.select("canonical"), "canonical")


def longest_rules(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides for each distinct (host, path) of ``sites`` that has one.

    ``rules`` has rule_host, rule_path and verdict. Returns host, path, rule and
    verdict. Of fitting rules with equally long text, that with the longer host
    wins, and of contradicting copies of a rule the blocking one.
    """
    listed = rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")).withColumn("entry", F.xxhash64("rule_host", "rule_path"))
    lengths = [row[0] for row in listed.select(F.length("rule_path")).distinct().collect()]  # no more than the longest path has characters
    labels = F.split("host", "\\.")
    tried = (
        sites.select("host", "path").distinct()
        .withColumn("rule_host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>")))
        .filter(F.length("path") >= F.col("length"))
        .withColumn("rule_path", F.expr("substring(path, 1, length)"))
    )
    possible = possible_members(tried.withColumn("entry", F.xxhash64("rule_host", "rule_path")), "entry", listed)
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    return (
        possible.join(listed.drop("entry"), ["rule_host", "rule_path"])
        .groupBy("host", "path").agg(F.max_by(F.struct("rule_host", "rule_path", "verdict"), rank).alias("best"))
        .select("host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"), "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Judge the ``url`` of each row of ``pages`` (page_id, url) by ``rules`` (rule_host, rule_path, verdict) and ``blocked`` (url).

    Returns page_id, host, path, the deciding ``rule`` (null if none fits) and
    the ``verdict``. Where no rule fits, URLs listed in ``blocked`` are blocked and
    all others allowed. A null url or one without ``://`` has an empty host and
    path and is never listed. Repeated rows give a row each, an empty table none,
    and without rules and listed URLs all are allowed. Other columns are ignored.
    """
    url = F.col("url")
    sites = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical_url(url).alias("canonical"))
    found = listed_urls(sites, blocked).withColumn("listed", F.lit("block"))
    return sites.join(longest_rules(sites, rules), ["host", "path"], "left").join(found, "canonical", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "listed", F.lit("allow")).alias("verdict"))
