"""Filter pages by the reputation of their host.

Labelled pages tell how often a host's pages are bad. Most hosts have few
labels, so rates are shrunk: a host's towards that of its registered domain,
the domain's towards its suffix, the suffix's towards all pages. How strongly
is estimated from the labels themselves, by the spread of the rates of one
level around those above (beta-binomial, method of moments). A host is blocked
only if even the lower bound of its bad share is too high. Listed rules for
hosts and paths go first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contribgraph.llm.working_tables import saved
from contribgraph.session import table_path

#: Share of bad pages from which a host is blocked, and standard deviations below the mean where the bound lies.
MAX_BAD = 0.5
DEVIATIONS = 1.645
#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn",
                      "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")
#: Rules as verdict and host with path; the longest that fits a page holds.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_part(url: Column, part: int) -> Column:
    """Host (1, small letters) or path (2) of a URL; empty for null and without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, _CAPITALS, _CAPITALS.lower()) if part == 1 else found


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null if none does.

    A rule holds for its host and all subdomains, where the path starts with the rule's.
    """
    name = verdict = F.lit(None).cast("string")
    for kind, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def prior_strength(groups: DataFrame) -> float:
    """Labels that a group's prior is worth, from groups with ``n`` labels, ``bad`` of them, and prior mean ``mean``.

    Rates that spread no more than chance explains give a very strong prior.
    """
    chance = F.col("mean") * (1 - F.col("mean"))
    total = groups.where("n > 0").agg(F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("mean")) ** 2).alias("spread"),
                                      F.sum(chance).alias("expected"), F.sum(chance * (F.col("n") - 1)).alias("more")).first()
    if not total["more"]:
        return 1.0
    alike = min(max((total["spread"] - total["expected"]) / total["more"], 1e-4), 0.99)
    return 1 / alike - 1


def host_reputation(pages: DataFrame) -> DataFrame:
    """``host, n, bad_share, bad_share_bound`` for each host of ``host, bad``.

    ``bad`` is true, false, or null for pages without a label. A host without
    labels has the share of its domain. Without any label every share is 0.
    """
    last_two = F.substring_index("host", ".", -2)
    domain = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), F.substring_index("host", ".", -3)).otherwise(last_two)
    suffix = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1))
    hosts = saved(pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
                  .withColumn("domain", domain).withColumn("suffix", suffix), "host-outcomes")
    counts = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = counts[1] / counts[0] if counts[0] else 0.0
    above = None
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(level) + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("mean", F.lit(overall)) if above is None else groups.join(above, keys[:-1])
        strength = prior_strength(groups)
        share = (F.col("bad") + strength * F.col("mean")) / (F.col("n") + strength)
        above = groups.select(*keys, share.alias("mean"))
    bound = share - DEVIATIONS * F.sqrt(share * (1 - share) / (F.col("n") + strength + 1))
    return groups.select("host", "n", share.alias("bad_share"), F.greatest(bound, F.lit(0.0)).alias("bad_share_bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every page.

    ``outcomes`` (``page_id, bad``) labels some pages; repeated labels count as
    bad if one is. A null URL, or one without ``://``, has an empty host and
    path; such pages share one reputation. ``page_id`` may repeat; other columns
    are ignored.
    """
    split = pages.select("page_id", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
    labels = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = host_reputation(split.join(labels, "page_id", "left").select("host", "bad"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("bad_share_bound") > MAX_BAD, "block").otherwise("allow")
    return (split.join(reputation, "host")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "bad_share"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page. Pages labelled toxic or of low quality count as bad."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    bad = (F.coalesce(F.col("toxic"), F.lit(0)) == 1) | (F.coalesce(F.col("quality"), F.lit(1)) == 0)
    return judge_pages(pages, labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
