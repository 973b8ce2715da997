"""Allow and block decisions for web pages, carried over redirects and canonical links.

A rule names a host and the beginning of a path, and fits the host's subdomains
too. Addresses that redirect to each other, or name each other as canonical,
are aliases of one page. If a rule blocks any of them, those that no rule fits
are blocked as well; an address that a rule allows stays allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import saved
from strata.llm.text import lower_ascii

#: Host and path of an address, and its beginning up to the host.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SITE = r"(?s)^.*?://[^/?#]*"
#: A tag that names the page's canonical address, and one that sends readers elsewhere.
CANONICAL = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*>"
REFRESH = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*>"
#: The address in such a tag.
TARGET = r"(?i)\b(?:href\s*=\s*[\"']?|url\s*=\s*[\"']?)([^\"'\s>]+)"


def host(url: Column) -> Column:
    """Host of an address with A-Z in lower case, empty where there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path(url: Column) -> Column:
    """Path of an address, empty where there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address(url: Column) -> Column:
    """The address that is fetched: no fragment, scheme and host in lower case, a path from ``/`` on; null without a host."""
    site, rest = F.regexp_extract(url, SITE, 0), F.regexp_extract(url, SITE + "/?([^#]*)", 1)
    return F.concat(F.nullif(lower_ascii(site), F.lit("")), F.lit("/"), rest)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(``source``, ``target``) of every canonical link and redirect that the pages' markup holds.

    Relative targets are completed from the page's address; steps up with ``..`` are kept as they are.
    """
    url, html = pages[url_col], pages[html_col]
    tags = F.array(F.regexp_extract(html, CANONICAL, 0), F.regexp_extract(html, REFRESH, 0))
    found = pages.select(url.alias("source"), F.explode(tags).alias("tag")).where("tag <> ''")
    found = found.select(
        "source",
        F.replace(F.regexp_extract("tag", TARGET, 1), F.lit("&amp;"), F.lit("&")).alias("target"),
        F.regexp_extract("source", SITE, 0).alias("site"),
        F.regexp_extract("source", SITE + "(?:[^?#]*(?=/))?", 0).alias("folder"),
        F.regexp_extract("source", "(?s)^[^?#]*", 0).alias("page"),
    ).where("target <> ''")
    target = (
        F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.regexp_extract("site", "^[^:]*:", 0), "target"))
        .when(F.col("target").startswith("/"), F.concat("site", "target"))
        .when(F.col("target").startswith("?"), F.concat("page", "target"))
        .otherwise(F.concat("folder", F.lit("/"), "target"))
    )
    return found.select("source", target.alias("target"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``host`` and ``path``, with whether it allows; none for others.

    Hosts are looked up by their endings and paths by their beginnings, in the
    lengths that occur in the rules, so a host with many rules costs a page no
    more than its number of different lengths. Of rules of one length that both
    fit, one that allows wins.
    """
    rules = rules.groupBy(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")).agg(F.max("allow").alias("allow"))
    labels = F.size(F.split("rule_host", "[.]"))
    deepest = rules.agg(F.max(labels)).first()[0] or 1
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))

    places = places.select("host", "path").distinct()
    endings = F.sequence(F.lit(1), F.least(F.size(F.split("host", "[.]")), F.lit(deepest)))
    endings = F.transform(endings, lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    tried = places.withColumn("rule_host", F.explode(endings)).join(lengths, "rule_host")
    tried = tried.withColumn("length", F.explode("lengths")).where(F.col("length") <= F.length("path"))
    tried = tried.withColumn("rule_path", F.substring("path", F.lit(1), F.col("length")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), "allow", F.length("rule_host"), rule.alias("rule"))).alias("best")
    return tried.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.allow")


def judge_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Every page with its ``host``, ``path``, the ``rule`` that fits it and the ``verdict``, allow or block.

    ``rules`` has ``host``, ``path`` and ``allow``; ``redirects`` has addresses
    ``source`` and ``target`` that a crawler saw, beside those in the pages' own
    markup. Pages that no rule fits are allowed unless an alias is blocked. A null
    or malformed address has an empty host and path, fits no rule and has no
    aliases. Repeated pages each get a row; columns of ``pages`` that have the
    names of the results are replaced.
    """
    url = pages[url_col]
    links = page_links(pages, url_col, html_col)
    links = links if redirects is None else links.union(redirects.select("source", "target"))
    links = links.select(address(F.col("source")).alias("source"), address(F.col("target")).alias("target"))
    aliases = saved(connected_components(links.dropna()), "aliases")

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.withColumns({"host": host(url), "path": path(url), "address_": address(url)}).select(
        *kept, "host", "path", "address_"
    )
    linked = aliases.select("node", "component", host(F.col("node")).alias("host"), path(F.col("node")).alias("path"))
    found = saved(fitting_rules(judged.select("host", "path").union(linked.select("host", "path")), rules), "rules")

    blocked = linked.join(found.where("not allow"), ["host", "path"]).select("component").distinct()
    blocked = aliases.join(blocked, "component").select(F.col("node").alias("address_"), F.lit(True).alias("alias_blocked_"))
    judged = judged.join(found, ["host", "path"], "left").join(blocked, "address_", "left")
    allowed = F.coalesce("allow", ~F.coalesce("alias_blocked_", F.lit(False)))
    return judged.select(*kept, "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))
