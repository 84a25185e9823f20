"""URL filtering by host and path rules, extended over redirects.

Pages that redirect to each other or name one canonical address are one page under several
URLs. Connected components over those links carry a block decision to every alias, unless
one of them is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import connected_components, staged

ALLOW, BLOCK = "allow", "block"

_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host, path, action`` (allow or block). A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. The longest rule decides
    (then the longer host, then allow). A URL that no rule fits is blocked if a redirect or
    canonical link, of whatever length, connects it to a blocked URL and to no allowed one;
    all others are allowed. An explicit rule always outweighs the links.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Repeated
    pages stay. Without rules, or links, everything that they would decide is allowed.
    """
    urls = pages.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    links = staged(spark, _links(pages), "url-links")
    known = urls.unionByName(
        links.select(F.explode(F.array("a", "b")).alias("url")).select(
            "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
        )
    )
    ruled = staged(spark, match_rules(known.where("host <> ''").select("host", "path").distinct(), rules), "url-rules")

    # Decisions on linked URLs only; pages elsewhere never meet their component.
    members = connected_components(links)
    groups = (
        members.withColumn("host", url_host(F.col("node")))
        .withColumn("path", url_path(F.col("node")))
        .join(ruled, ["host", "path"])
        .groupBy("component")
        .agg(F.min("action").alias("inherited"))
    )
    inherited = members.join(groups, "component").select(F.col("node").alias("address"), "inherited")
    kept = pages.select("page_id", "url")
    return (
        kept.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")), "address": _address(F.col("url"))})
        .join(ruled, ["host", "path"], "left")
        .join(inherited, "address", "left")
        .withColumn("verdict", F.coalesce("action", "inherited", F.lit(ALLOW)))
        .select(*kept.columns, "host", "path", "rule", "verdict")
    )


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, action`` of the distinct ``host, path`` that a rule fits.

    Each host is joined by its parent domains, so the work doesn't grow with the number of
    rules."""
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    theirs = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "action")
    best = F.struct(
        (F.length("domain") + F.length("start")).alias("size"),
        F.length("domain").alias("domain_size"),
        (F.col("action") == ALLOW).alias("allows"),
        F.concat("domain", "start").alias("rule"),
        "action",
    )
    return (
        places.withColumn("domain", F.explode(parents))
        .join(theirs, "domain")
        .where(F.expr("startswith(path, start)"))
        .groupBy("host", "path")
        .agg(F.max(best).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )


def _address(url: Column) -> Column:
    return F.regexp_replace(url, r"(?s)#.*$", "")


def _links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` between page addresses, without fragments; relative targets are
    completed from the page's own URL."""
    found = pages.where("url is not null").select(
        "url",
        F.explode(
            F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
        ).alias("target"),
    ).where("target <> ''")
    scheme = F.regexp_extract("url", r"(?s)^(.*?)://", 1)
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    whole = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, F.lit(":"), "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .otherwise(F.concat(F.regexp_replace(folder, r"(?<![/])$", "/"), "target"))
    )
    return found.select(_address(F.col("url")).alias("a"), _address(F.regexp_replace(whole, "&amp;", "&")).alias("b")).distinct()
