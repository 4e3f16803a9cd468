"""Allow or block page addresses by rules, also when a page has other addresses.

A rule names a host and a path start.  It fits that host and its subdomains, and
the longest fitting rule decides.  An address that no rule fits takes the
verdict of its aliases: addresses tied to it by a redirect or a canonical link,
over any number of steps.  One allowed alias outweighs all blocked ones.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..runtime import ensure_checkpoint_dir
from ..sources.tables import read_table

# Rule text (host, then path start) and its verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at = rule.index("/")
        own = (host == rule[:at]) | F.endswith(host, F.lit("." + rule[:at]))
        fits = F.when(own & F.startswith(path, F.lit(rule[at:])), F.lit(rule)).otherwise(fits)
    return fits


def _attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1)
    return F.replace(F.btrim(value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&"))


def _without_dots(path: Column) -> Column:
    """A path without its ``.`` steps and without each ``..`` and the step before it."""

    def step(taken: Column, name: Column) -> Column:
        back = F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(name == "..", back).when(name == ".", taken).otherwise(F.array_append(taken, name))

    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def resolve(url: Column, target: Column) -> Column:
    """The full address that ``target`` names on the page at ``url``; null if it names none.

    A target may be a full address, or one that starts at the scheme, the host,
    the page's folder or its query.  An empty target or a mere fragment is the
    page itself.
    """
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    site = F.concat(scheme, F.lit("//"), url_host(url))
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), r"(?s)^/(.*/)", 1))
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.regexp_extract(target, r"(?s)[?#].*", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, _without_dots(path), rest))
        .when(F.startswith(target, F.lit("?")), F.concat(site, url_path(url), target))
        .when(path == "", url)
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for the canonical link and the redirect that a page's html declares."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\s[^>]*(?:canonical|refresh)[^>]*>"), F.lit(0))
    tag = F.col("tag")
    redirect = F.regexp_extract(_attribute(tag, "content"), r"(?is)url\s*=\s*['\"]?([^'\"]+)", 1)
    target = F.when(F.lower(_attribute(tag, "rel")) == "canonical", _attribute(tag, "href")).when(
        F.lower(_attribute(tag, "http-equiv")) == "refresh", redirect
    )
    found = pages.select("url", F.explode(tags).alias("tag")).select("url", F.btrim(target).alias("target"))
    return found.select("url", resolve(F.col("url"), F.col("target")).alias("target")).where(
        "url is not null and target is not null"
    )


def address(url: Column) -> Column:
    """An address without scheme, fragment and closing slash, which name the same page."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), query)


def judge_urls(pages: DataFrame, links: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``links`` holds ``url, target`` pairs that name one page.  Without a
    fitting rule or a judged alias, a page is allowed.  A null url, or one
    without ``://``, has an empty host and path, no rule and no alias.  Only
    ``page_id`` and ``url`` are read.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)

    def ruled(rows: DataFrame) -> DataFrame:
        split = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        with_rule = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        return with_rule.withColumn("ruled", verdict)

    judged = ruled(pages.select("page_id", "url")).withColumn(
        "address", F.when(F.col("host") != "", address(F.col("url")))
    )
    both = links.where(F.col("url").contains("://") & F.col("target").contains("://"))
    edges = both.select(
        address(F.col("url")).alias("src"), address(F.col("target")).alias("dst"), "url", "target"
    ).checkpoint()
    tied = edges.where("src != dst")
    if tied.isEmpty():
        return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("allow")).alias("verdict"))

    # The rules of all addresses on a link decide for their group, pages or not.
    groups = connected_components(tied, "src", "dst")
    ends = edges.select("url").union(edges.select("target")).distinct()
    known = ruled(ends).where("ruled is not null").select(address(F.col("url")).alias("node"), "ruled").distinct()
    decided = known.join(groups, "node").groupBy("component").agg(F.min("ruled").alias("by_alias"))
    aliases = groups.join(decided, "component").select(F.col("node").alias("address"), "by_alias")
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "by_alias", F.lit("allow")).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the addresses of the stored ``pages`` by the rules and the links in their html."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, page_links(pages))
