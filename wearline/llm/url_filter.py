"""Allow and block decisions on web addresses, shared with the aliases of each address."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.components import connected_components

#: Query parameters that only track a visit.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)"
#: Begins a clean address, which may hold a url in its path or query, but is none itself.
ADDRESS = "\0"
#: Tags that name another address of the same page.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?\s*[\d.]*\s*;\s*url\s*=\s*["']?\s*([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL.

    A rule such as ``("example.com/en/", "block")`` fits its host and all subdomains if the
    path starts with the rule's. The list becomes one expression, so it is for up to some
    hundreds of rules.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def clean_address(url: Column) -> Column:
    """The address that variants of a url lead to: no scheme, fragment, tracking or closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, rf"(?i)(^|&){TRACKING}=[^&]*", ""), "^&", "")
    return F.concat(F.lit(ADDRESS), url_host(url), F.regexp_replace(url_path(url), "/$", ""),
                    F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` parts followed."""
    closed = F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/")
    step = lambda kept, part: (F.when(part == ".", kept).when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
                               .otherwise(F.concat(kept, F.array(part))))
    return F.array_join(F.aggregate(F.split(closed, "/"), F.array().cast("array<string>"), step), "/")


def link_target(target: Column, url: Column) -> Column:
    """The whole address that ``target`` names on the page at ``url``; NULL for an empty target."""
    def resolved(t: Column) -> Column:
        site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
        path, rest = F.regexp_extract(t, r"^[^?#]*", 0), F.regexp_extract(t, r"(?s)^[^?#]*(.*)", 1)
        folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), r"(?s)^/(.*/)", 1))
        whole = F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(folder, path))
        return (F.when(t == "", F.lit(None)).when(F.rlike(t, F.lit(r"^[A-Za-z][A-Za-z0-9+.\-]*:")), t)
                .when(F.startswith(t, F.lit("//")), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), t))
                .when(F.startswith(t, F.lit("#")), url)
                .when(F.startswith(t, F.lit("?")), F.concat(site, url_path(url), t))
                .otherwise(F.concat(site, _without_dots(whole), rest)))

    return F.transform(F.array(target), resolved)[0]


def alias_links(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Links between urls and clean addresses that make urls of one page meet.

    A url leads to its clean address, as servers redirect its variants, and to that of the
    target in its page's canonical link or refresh tag (a relative one is resolved against the
    page's url) or in ``redirects``.
    """
    url = F.col("url")
    pairs = []
    for pattern in (CANONICAL, REFRESH):
        pairs.append(pages.select("url", link_target(F.regexp_extract("html", pattern, 1), url).alias("target")))
    if redirects is not None:
        pairs.append(redirects.toDF("url", "target"))
    real = [F.contains(c, F.lit("://")) for c in ("url", "target")]
    known = reduce(DataFrame.union, pairs).where(real[0] & real[1])
    seen = pages.select("url").where(real[0]).union(known.select("target")).union(known.select("url"))
    return (seen.select("url", clean_address(url).alias("address"))
            .union(known.select("url", clean_address(F.col("target")))))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url, html).

    A url that a rule fits gets that rule's verdict. Any other gets what its aliases give it:
    urls joined by redirects or canonical links, over any number of steps, form a class, and
    a blocked member blocks the members without a rule, unless a member is explicitly allowed
    by a rule. Classes without a rule are allowed. ``redirects`` (two url columns) adds
    known redirects, such as those of a crawl log, to the links found in the pages.

    Returns page_id, host, path, rule (NULL if none fits), verdict and inherited (whether the
    verdict came from an alias). A NULL url or one without ``://`` has empty host and path,
    no alias and is allowed. Repeated rows each get a row, an empty table gives none, and
    other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    classes = connected_components(alias_links(pages, redirects))

    urls = classes.where(~F.startswith("node", F.lit(ADDRESS))).withColumnRenamed("node", "url")
    ruled = urls.withColumn("found", matching_rule(host, path, rules))
    blocked = (ruled.groupBy("component")
               .agg(F.bool_or(F.col("found.verdict") == "block").alias("blocked"),
                    F.bool_or(F.col("found.verdict") == "allow").alias("allowed"))
               .where("blocked and not coalesce(allowed, false)").select("component"))
    tainted = urls.join(blocked, "component").select("url", F.lit(True).alias("tainted"))

    inherited = F.col("found").isNull() & F.coalesce("tainted", F.lit(False))
    return (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .join(tainted, "url", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(inherited, "block").otherwise("allow")).alias("verdict"),
                    inherited.alias("inherited")))
