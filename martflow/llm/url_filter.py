"""Blocking and allowing web pages by address rules that also hold for a page's other addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.session import materialize
from martflow.sources.tables import read_table

# Host, path prefix and verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)",
             r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(host: Column, path: Column) -> Column:
    """The page an address names: scheme, query, fragment and closing slashes do not count."""
    return F.when(host != "", F.concat(host, F.regexp_replace(path, r"/+$", "")))


def _without_dots(path: Column) -> Column:
    """``path`` (from a slash on) with its ``.`` and ``..`` segments carried out; ``..`` does not lead above the host."""
    closed = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    kept = F.aggregate(F.split(closed, "/"), F.array().cast("array<string>"),
                       lambda done, part: F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
                       .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.array_join(kept, "/")


def resolve(target: Column, page: Column) -> Column:
    """The full address of a link's ``target`` on the page with the address ``page``.

    Targets that name a scheme (``https:``, ``mailto:``) stay as they are.
    """
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    origin = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(page), r"(?s)^/(.*/)?", 1))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(path == "", F.concat(origin, path_of(page), rest))
            .otherwise(F.concat(origin, _without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """The canonical-link and refresh targets that pages (url, html) state: from_url, to_url."""
    targets = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in CANONICAL])
    found = (pages.where("html is not null and url is not null")
             .select(F.col("url").alias("from_url"), F.explode(F.filter(targets, lambda t: t != "")).alias("to_url")))
    return found.withColumn("to_url", resolve(F.col("to_url"), F.col("from_url")))


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct ``host`` and ``path``, looked up under the host and each parent domain."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (urls.where("host <> ''").select("host", "path").distinct().withColumn("domain", F.explode(domains))
            .join(rules, (F.col("domain") == F.col("rule_host")) & F.expr("startswith(path, rule_path)")))
    order = F.struct(F.length("domain") + F.length("rule_path"), F.length("domain"), "verdict")
    return fits.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"),
                                                              "verdict"), order).alias("own"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule, verdict.

    ``rules`` has rule_host, rule_path and verdict.  A rule fits its host and all
    subdomains where the path begins with the rule's; the longest wins.  ``links``
    (from_url, to_url) holds redirects and canonical links.  Addresses that are
    linked directly or through others name one page, so a page without a rule of
    its own is blocked if a rule blocks any of its other addresses, unless another
    rule allows one of them.  All other pages are allowed.

    A null url, or one without ``://``, has an empty host and path, no rule and no
    aliases.  Repeated pages are judged alike.  Other columns are ignored.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ends = [[f(F.col(c)).alias(n) for f, n in ((host_of, "host"), (path_of, "path"))] for c in ("from_url", "to_url")]
    links = materialize(links.select(*[F.struct(*end).alias(n) for end, n in zip(ends, ("a", "b"))]))
    urls = pages.select("host", "path").unionByName(links.select("a.*")).unionByName(links.select("b.*"))
    own = materialize(_ruled(urls, rules))
    node = address(F.col("host"), F.col("path"))
    groups = connected_components(links.select(address(F.col("a.host"), F.col("a.path")),
                                               address(F.col("b.host"), F.col("b.path"))))
    # A page's addresses in other spellings are one node, so nodes without links have decisions to share too.
    decided = own.select(node.alias("node"), F.col("own.verdict").alias("verdict")).join(groups, "node", "left")
    group = F.coalesce("component", "node")
    blocked = (decided.groupBy(group.alias("component")).agg(F.min("verdict").alias("least"))
               .where("least = 'block'").select("component", F.lit(True).alias("blocked")))
    judged = (pages.join(own, ["host", "path"], "left").withColumn("node", node).join(groups, "node", "left")
              .withColumn("component", group).join(blocked, "component", "left"))
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                         F.coalesce("own.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every crawled page by the address rules, with the links that the pages state."""
    pages = read_table(spark, base_dir, "pages")
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    return judge_pages(pages, rules, page_links(pages))
