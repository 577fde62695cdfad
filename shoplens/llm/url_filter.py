"""Allow and block decisions on addresses, carried over to their aliases.

A rule names a host, which stands for all its subdomains, and the start of a
path. Addresses without a rule take the decision of addresses that lead to
the same page: redirects and canonical links join them into components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components

RULES_SCHEMA = "verdict string, host string, path string"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host of an address, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path of an address up to its query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda so_far, step: (
        F.when(step == ".", so_far).when(step != "..", F.concat(so_far, F.array(step)))
        .when(F.size(so_far) > 1, F.slice(so_far, 1, F.size(so_far) - 1)).otherwise(so_far)))
    return F.when(path.contains("/."), F.array_join(walked, "/")).otherwise(path)


def absolute(link: Column, page: Column) -> Column:
    """The address that ``link`` means on ``page``; null if it leads to none or stays on the page."""
    scheme, site = F.regexp_extract(page, r"(?s)^(.*?:)//", 1), F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    path, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(page), r"(?s)^(.*/)", 1), F.lit("")), F.lit("/"))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("#") | (link == "") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(site, without_dots(path), rest))
            .when(link.startswith("?"), F.concat(site, path_of(page), link))
            .otherwise(F.concat(site, without_dots(F.concat(folder, path)), rest)))


def usual_target(url: Column) -> Column:
    """The address that servers usually redirect ``url`` to.

    One scheme, no ``www.``, no fragment, tracking part, ``.html`` or
    trailing slash; other queries stay, as they can name another page.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), r"(^|&)utm_[^&]*", "")
    return F.concat(F.lit("https://"), F.regexp_replace(host_of(url), r"^www\.", ""),
                    F.regexp_replace(path_of(url), r"(/|\.html?)$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(a, b)``: each address with its usual redirect target, its canonical link and its refresh target."""
    known = pages.filter(F.col(url_col).contains("://")).select(F.col(url_col).alias("a"), F.col(html_col).alias("html"))
    usual = known.select("a", usual_target(F.col("a")).alias("b"))
    # What stands in a comment is no link; an open comment reaches to the end.
    html = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?s)<!--.*?(?:-->|\z)", " ")
    declared = known.select("a", F.explode(F.array(F.regexp_extract(html, _CANONICAL, 1),
                                                   F.regexp_extract(html, _REFRESH, 1))).alias("target"))
    targets = declared.select("a", absolute(F.col("target"), F.col("a")).alias("target")).filter("target is not null")
    return (usual.unionByName(targets.select("a", F.col("target").alias("b")))
            .unionByName(targets.select(F.col("target").alias("a"), usual_target(F.col("target")).alias("b")))
            .distinct())


def ruled(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, decision)`` for each of the different ``url`` that a rule fits; the longest rule wins.

    Each host is looked up with all its parent domains, so the number of
    rules does not matter. Of rules of equal length, allow wins.
    """
    parts = F.split(host_of(F.col("url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fits = (addresses.select("url", path_of(F.col("url")).alias("url_path"), F.explode(domains).alias("host"))
            .join(rules, "host").filter(F.col("url_path").startswith(F.col("path"))))
    text = F.concat("host", "path")
    best = F.max(F.struct(F.length(text), F.col("verdict") == "allow", text.alias("rule"), F.col("verdict").alias("decision")))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.decision")


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Where a rule fits, its decision stands. Any other address is blocked if
    an alias of it is blocked by a rule and none is allowed by one: an
    explicit allow goes before any number of blocks. Without decided aliases
    it is allowed, as is a null or malformed address. Columns of these four
    names are replaced; repeated pages get equal verdicts.
    """
    links = alias_links(pages, url_col, html_col)
    groups = connected_components(links).withColumnRenamed("node", "url")
    known = pages.select(F.col(url_col).alias("url")).unionByName(groups.select("url")).filter("url is not null").distinct()
    decided = ruled(known, rules).checkpoint()
    votes = (groups.join(decided, "url").groupBy("component")
             .agg(F.min("decision").alias("carried")))  # "allow" sorts before "block"
    carried = groups.join(votes, "component").select("url", "carried")
    by_url = decided.join(carried, "url", "full").select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.coalesce("decision", "carried").alias("_verdict"))
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.join(by_url, pages[url_col] == by_url["_url"], "left").select(
        *kept, host_of(pages[url_col]).alias("host"), path_of(pages[url_col]).alias("path"),
        F.col("_rule").alias("rule"), F.coalesce("_verdict", F.lit("allow")).alias("verdict"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules ``(allow or block, host, path)`` as a table."""
    return spark.createDataFrame(rules, RULES_SCHEMA)
