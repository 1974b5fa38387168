"""Judges URLs by the template of their path, learnt from labelled pages.

Paths of a host form a tree of segments.  Segments that vary (numbers, long or
encoded names) become wildcards; branches whose share of good pages doesn't
differ from that of their middle sibling beyond chance are merged into one, at
every depth and whatever their number.  A
template's purity is the share of good pages among its labelled ones, smoothed
towards its host's and that towards all hosts'.  Impure templates are blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from orderloom.llm.license_scan import CAPITALS, SMALL
from orderloom.session import cut_lineage

#: Chance that any branch of a node stays apart although all have the same share of good pages.
CHANCE = 0.003
#: Labelled pages that the host's purity counts for in a template's, and all hosts' in a host's.
PRIOR_PAGES = 10.0
MIN_PURITY = 0.5
_VARIABLE = r"[0-9%=;,]|^.{25,}$"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` beginnings) that fits the host or a parent domain, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        of_domain = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(of_domain & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _merge_level(paths: DataFrame) -> DataFrame:
    """Move the next segment of each path to its template, as ``*`` where its branch needn't stay apart.

    By Chernoff's bound, ``l`` labelled pages differ from a rate as much as
    they do with a probability of at most ``exp(-l * divergence)``; each branch
    of a node is one more try.
    """
    node = ["host", "template"]
    branches = paths.groupBy(*node, F.col("rest")[0].alias("branch")).agg(F.sum("labelled").alias("l"), F.sum("good").alias("g"))
    own = F.col("g") / F.nullif(F.col("l"), F.lit(0))
    nodes = branches.groupBy(*node).agg(F.percentile_approx(own, 0.5).alias("middle"), F.count_if(F.col("l") > 0).alias("tries"))
    rate = F.least(F.greatest("middle", F.lit(0.01)), F.lit(0.99))
    divergence = (F.when(own > 0, own * F.ln(own / rate)).otherwise(0.0) + F.when(own < 1, (1 - own) * F.ln((1 - own) / (1 - rate))).otherwise(0.0))
    apart = (F.col("l") > 0) & (own != F.col("middle")) & (F.col("l") * divergence > F.ln(F.col("tries") / CHANCE))
    named = branches.join(nodes, node).where(apart).select(*node, "branch", F.col("branch").alias("name"))
    return (paths.withColumn("branch", F.col("rest")[0]).join(named, [*node, "branch"], "left")
            .withColumn("template", F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))
            .withColumn("rest", F.slice("rest", 2, F.size("rest"))).select(paths.columns))


def _with_templates(shapes: DataFrame) -> DataFrame:
    """``shapes`` with ``template``, found from the root down.

    Where no node has both good and bad pages left, all further segments are
    wildcards, so that very deep paths without labels take no more steps.
    """
    rest = F.split(F.substring("_shape", 2, 1 << 30), "/")
    paths, done = cut_lineage(shapes.select("*", F.lit("").alias("template"), rest.alias("rest"))), []
    while not (paths.groupBy("host", "template").agg(F.sum("labelled").alias("l"), F.sum("good").alias("g"))
               .where("g > 0 and g < l").isEmpty()):
        merged = cut_lineage(_merge_level(paths))
        done.append(merged.where(F.size("rest") == 0))
        paths = merged.where(F.size("rest") > 0)
    done.append(paths.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("rest")))))
    return reduce(DataFrame.union, done).drop("rest")


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", good: str = "good") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (allow or block).

    ``good`` is a boolean column, null for pages without a label.  ``rules``
    maps ``host/path`` beginnings to verdicts and comes before any template.
    Templates without labelled pages take their host's purity.  All rows stay;
    a null url, or one without ``://``, has an empty host and path.
    """
    new = ["host", "path", "rule", "template", "purity", "verdict"]
    kept = [c for c in pages.columns if c not in new]
    split = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike(_VARIABLE), "*").otherwise(s))
    split = split.withColumn("_shape", F.concat(F.lit("/"), F.array_join(parts, "/")))

    counts = split.groupBy("host", "_shape").agg(F.count(good).alias("labelled"), F.count_if(F.col(good)).alias("good"))
    shapes = cut_lineage(_with_templates(counts))

    hosts = cut_lineage(shapes.groupBy("host").agg(F.sum("labelled").alias("host_l"), F.sum("good").alias("host_g")))
    total = hosts.agg(F.sum("host_l").alias("l"), F.sum("host_g").alias("g")).first()
    overall = (total["g"] or 0) / total["l"] if total["l"] else 1.0
    templates = (shapes.groupBy("host", "template").agg(F.sum("labelled").alias("l"), F.sum("good").alias("g")).join(hosts, "host")
                 .select("host", "template", ((F.col("g") + PRIOR_PAGES * (F.col("host_g") + PRIOR_PAGES * overall)
                                               / (F.col("host_l") + PRIOR_PAGES)) / (F.col("l") + PRIOR_PAGES)).alias("purity")))
    by_shape = shapes.select("host", "_shape", "template").join(templates, ["host", "template"])
    judged = split.join(by_shape, ["host", "_shape"], "left").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    verdict = F.coalesce(by_rule, F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).select(*kept, *new)
