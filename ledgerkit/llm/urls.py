"""URL rules that also hold for other addresses of the same page.

A page is often reached under several addresses: through redirects, a named
canonical address, or variants of one address. These form links; whatever is
linked is the same page, so a rule for one address decides for the others that
no rule fits. Among several, allowing takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import stored, texts
from ledgerkit.llm.components import connected_components

#: (verdict, host, start of the path)
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = (r'(?is)<link\b(?=[^>]*\brel\s*=\s*["\']?canonical\b)[^>]*?\bhref\s*=\s*["\']?([^"\'\s>]+)')
REFRESH = (r'(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["\']?refresh\b)[^>]*?\burl\s*=\s*["\']?([^"\'\s>]+)')


def host(url: Column) -> Column:
    """Lower-case host of a URL, with its port; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """Path of a URL, up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. A rule also fits all subdomains of its host."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def plain_address(url: Column) -> Column:
    """The address without what rarely changes the page: scheme, www, fragment, tracking parameters, ending."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    useful = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_|fbclid=|gclid=|ref=)")))
    name = F.regexp_replace(host(url), r"^www\.|:(80|443)$", "")
    where = F.regexp_replace(path(url), r"(/index)?(\.html?|/)$", "")
    return F.concat(name, where, F.when(F.size(useful) > 0, F.concat(F.lit("?"), F.array_join(useful, "&"))).otherwise(""))


def address_links(pages: DataFrame) -> DataFrame:
    """(a, b): plain addresses of one page, from redirects and canonical links in its html."""
    target = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    found = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", target.alias("target"))
    whole = F.when(F.col("target").startswith("/"), F.concat(F.lit("http://"), host(F.col("url")), F.col("target"))).otherwise(F.col("target"))
    return found.where(whole.contains("://")).select(plain_address(F.col("url")).alias("a"), plain_address(whole).alias("b"))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, the rule that fits its url, and the verdict.

    Reads page_id, url and html. ``redirects`` may add (source, target) urls
    from elsewhere. Urls that no rule fits follow their other addresses:
    allowed if one of these is, else blocked if one is, else allowed. Null urls
    and those without ``://`` have no other address and are allowed.
    """
    links = address_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(plain_address(F.col("source")), plain_address(F.col("target"))))
    same = connected_components(links)
    url = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                       F.when(F.col("url").contains("://"), plain_address(F.col("url"))).alias("address"))
    judged = url.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    named = stored(judged.join(same, F.col("address") == F.col("node"), "left").select(
        "page_id", "host", "path", "found", F.coalesce("component", "address").alias("page")))
    ruled = named.where("found is not null and page is not null").groupBy("page").agg(F.min("found.verdict").alias("others"))
    verdict = F.coalesce("found.verdict", "others", F.lit("allow"))  # of allow and block, allow comes first
    return named.join(ruled, "page", "left").select("page_id", "host", "path", "found.rule", verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page's url."""
    return judged_urls(texts(spark, folder, "pages"), RULES)
