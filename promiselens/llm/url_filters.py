"""URL verdicts by rules, shared between URLs that lead to the same page.

Redirects, canonical links and spelling variants join URLs into groups of aliases. A URL without a rule of its own
takes the decision made for its group; an explicit permission there outweighs a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.components import connected_components
from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = (
    r"(?is)<link\b[^>]*\brel=[\"']?canonical\b[^>]*\bhref=[\"']?([^\"'\s>]+)",
    r"(?is)<link\b[^>]*\bhref=[\"']?([^\"'\s>]+)[^>]*\brel=[\"']?canonical\b",
)
REDIRECT = r"(?is)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*\burl=[\"']?([^\"'\s>]+)"
RULES = [  # (verdict, host, path); a rule covers the host's subdomains and all that begins with the path
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def host(url: Column) -> Column:
    """What stands between ``://`` and the next slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def plain_form(url: Column) -> Column:
    """One spelling for variants of a URL: https, no www. or m., no tracking parameters, fragment or final slash."""
    query = F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&")
    real = F.array_join(F.filter(query, lambda q: (q != "") & ~q.rlike("^(utm_[a-z]+|ref)=")), "&")
    site = F.regexp_replace(host(url), r"^(www|m)\.", "")
    return F.concat(F.lit("https://"), site, F.regexp_replace(path(url), "/$", ""), F.when(real != "", F.concat(F.lit("?"), real)).otherwise(""))


def without_dots(full_path: Column) -> Column:
    """A path that begins with a slash, with its ``.`` and ``..`` parts carried out."""

    def step(kept: Column, part: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(part == "..", parent).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    parts = F.split(F.substring(full_path, 2, 1 << 30), "/")
    ends_in_dots = F.when(full_path.rlike(r"/\.\.?$"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.lit("/"), F.array_join(F.concat(F.aggregate(parts, F.array().cast("array<string>"), step), ends_in_dots), "/"))


def resolved(link: Column, url: Column) -> Column:
    """The whole URL that a link on the page ``url`` leads to; null for links without a host, such as mail addresses."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    own, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(url), r"(?s)^/(.*/)", 1))
    return (
        F.when((link == "") | link.startswith("#"), None)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("?"), F.concat(site, path(url), link))
        .when(link.startswith("/"), F.concat(site, without_dots(own), rest))
        .otherwise(F.concat(site, without_dots(F.concat(folder, own)), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (url, alias) from redirects, canonical links and spellings; relative links are resolved."""
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    full = [resolved(F.regexp_extract(html, p, 1), url) for p in (*CANONICAL, REDIRECT)]
    real = pages.where(url.contains("://")).select("url", F.explode(F.array_compact(F.array(*full))).alias("alias")).distinct()
    ends = real.select("url").union(real.select("alias")).union(pages.select("url")).where(url.contains("://")).distinct()
    return real.union(ends.select("url", plain_form(url).alias("alias")))


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``ruling`` of the distinct URLs that a rule fits; of several the longest counts.

    Rules join on the host and each of its parent domains, so long lists work too. Of equally long rules an
    allowing one comes first, then the first by name.
    """
    labels = F.split(host(F.col("url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    own = urls.select("url", path(F.col("url")).alias("own_path"), F.explode(domains).alias("rule_host"))
    name = F.concat("rule_host", "rule_path")
    order = F.struct((-F.length(name)).alias("n"), F.col("ruling").alias("v"), name.alias("rule"))
    fits = own.join(rules, "rule_host").where(F.col("own_path").startswith(F.col("rule_path")))
    return fits.groupBy("url").agg(F.min(order).alias("best")).select("url", "best.rule", F.col("best.v").alias("ruling"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    ``rules`` has ruling, rule_host and rule_path. Without a rule, a page takes the decision of its aliases: allow
    if any of them is allowed, block if any is blocked, else allow. Null URLs and such without ``://`` have an empty
    host, no rule and no aliases, and are allowed.
    """
    spark = pages.sparkSession
    links = write_table(alias_links(pages), run_dir(spark, "aliases"))
    groups = connected_components(links)
    urls = links.select("url").union(links.select("alias")).distinct()
    rulings = write_table(ruled(urls, rules), run_dir(spark, "rulings"))
    shared = groups.join(rulings, F.col("node") == F.col("url")).groupBy("component").agg(F.min("ruling").alias("shared"))
    by_alias = groups.join(shared, "component").select(F.col("node").alias("url"), "shared")
    decided = rulings.join(by_alias, "url", "full_outer")
    return pages.select("page_id", "url").join(decided, "url", "left").select(
        "page_id",
        host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("ruling", "shared", F.lit("allow")).alias("verdict"),
        "url",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of all pages by the standing rules and their aliases."""
    rules = spark.createDataFrame(RULES, "ruling string, rule_host string, rule_path string")
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
