"""URL filtering that follows redirects and canonical links.

Allow and block rules name a host and a path.  A page that no rule names may
still be an alias of one that a rule does name: redirects, canonical links and
addresses that differ only in scheme, fragment or tracking parameters tie URLs
together.  Decisions spread over the connected components of these ties, and
an explicit allow wins over any block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.llm.components import connected_components
from loadsmith.llm.storage import written
from loadsmith.session import read_table

#: (verdict, host, path).  A rule covers its host and all subdomains, below its path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _lower(text) -> F.Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Split each distinct ``url`` and find its longest rule: (url, host, path, rule, verdict).

    ``rules`` has (verdict, host, path).  The host is joined by each of its
    suffixes, so the cost doesn't grow with the number of rules.  A null url,
    or one without ``://``, has an empty host and path and no rule.
    """
    rest = F.coalesce(F.get(F.split("url", "://", 2), F.lit(1)), F.lit(""))
    parts = urls.select("url").distinct().select(
        "url", _lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)).alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path")
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    tried = parts.where("host <> ''").select("url", F.col("path").alias("at"), F.explode(suffixes).alias("host"))
    rule = F.concat("host", "path")
    fits = tried.join(rules.select("host", "path", "verdict"), "host").where(F.col("at").startswith(F.col("path")))
    best = fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))
    return parts.join(best, "url", "left").select("url", "host", "path", "best.rule", "best.verdict")


def _without_dots(path: F.Column) -> F.Column:
    """Apply the ``.`` and ``..`` segments of an absolute path."""
    kept = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.concat(done, F.array(part))),
    )
    end = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.when(path.contains("/."), F.concat(F.array_join(kept, "/"), end)).otherwise(path)


def resolve(target: F.Column, url: F.Column) -> F.Column:
    """The full address that ``target`` means on the page ``url``; null if it has none."""
    site = F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*)", 1)
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*$", ""))
    own, rest = F.regexp_extract(target, r"^([^?#]*)", 1), F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    full = F.when(own == "", path).when(own.startswith("/"), _without_dots(own)).otherwise(_without_dots(F.concat(folder, own)))
    return (
        F.when(target == "", None)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(site == "", None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, r"^([^/]+)", 1), target))
        .when(target.startswith("#"), F.concat(F.regexp_replace(url, r"#.*$", ""), target))
        .otherwise(F.concat(site, full, rest))
    )


def declared_aliases(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Ties that pages declare or their addresses imply: (a, b), both URLs.

    These are canonical links, redirects by a refresh tag, and the address
    without fragment and tracking parameters under https.  Relative targets
    are resolved against the page's own address.
    """
    html, url = F.col(html_column), F.col(url_column)
    link = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["']?\d*\s*;\s*url=([^"'\s>]+)""", 1)
    plain = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"(?<=[?&])utm_[a-z]+=[^&]*&?", "")
    plain = F.regexp_replace(F.regexp_replace(plain, r"[?&]$", ""), r"^http://", "https://")
    ties = pages.select(url.alias("a"), F.explode(F.array(resolve(link, url), resolve(refresh, url), plain)).alias("b"))
    return ties.where(F.col("b").contains("://") & (F.col("a") != F.col("b")))


def judge_urls(pages: DataFrame, aliases: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every page: (page_id, host, path, rule, verdict, by_alias).

    A page's own rule decides; else an allow anywhere among its aliases, else a
    block among them; else it is allowed.  ``by_alias`` tells whether an alias
    decided.  ``aliases`` has (a, b), in either direction.  One row per input
    row; repeated and null URLs are fine, and extra columns are ignored.
    """
    own = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
    aliases = written(aliases.select("a", "b").distinct(), "url-aliases")
    urls = own.select("url").union(aliases.select("a")).union(aliases.select("b"))
    judged = written(apply_rules(urls, rules), "judged-urls")
    groups = written(connected_components(aliases).withColumnRenamed("node", "url"), "alias-groups")
    ruled = groups.join(judged.where(F.col("verdict").isNotNull()), "url")
    spread = ruled.groupBy("component").agg(F.min("verdict").alias("spread"))  # "allow" sorts before "block"
    inherited = groups.join(spread, "component").select("url", "spread")
    verdicts = judged.join(inherited, "url", "left").withColumnRenamed("url", "judged")
    return own.join(verdicts, F.col("url").eqNullSafe(F.col("judged"))).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict"),
        (F.col("verdict").isNull() & F.col("spread").isNotNull()).alias("by_alias"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page: the rule that its URL falls under, and whether to allow it."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    return judge_urls(pages, declared_aliases(pages), rules)
