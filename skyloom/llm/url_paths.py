"""URL verdicts from rules and, where no rule fits, from a tree of path templates per host.

Numbers become ``*``. Sibling branches without labelled URLs, and those whose
labelled URLs do not differ significantly from the others', are merged to ``?``,
which no path holds, so the URLs of a host fall into few templates however many
branches it has. A branch that differs is judged by itself. A template is rejected
when the smoothed share of good URLs among its labelled ones is too low; without
labelled URLs the prior decides and it is allowed. URLs that a rule decides
serve as the labelled ones, beside any that the caller knows.

Only counts per host and template are shuffled, summed before they move.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, materialise

#: Host, path and verdict of each rule.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Columns that a judged URL gets.
JUDGED = ["host", "path", "rule", "verdict", "template", "purity"]


@dataclass(frozen=True)
class PathTree:
    """How the tree of a host is built and judged."""

    #: Levels that always have a segment of their own. Deeper ones do only where labelled URLs below them disagree.
    depth: int = 5
    #: Branches merge when the difference of their shares of good URLs is within so many standard errors.
    merge_errors: float = 1.96
    #: Labelled URLs that the other branches need before a labelled one can merge with them.
    least_labelled: int = 5
    prior_good: float = 1.8
    prior_bad: float = 0.2
    least_purity: float = 0.5


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and all ``rules`` (``length``, ``path``, ``rule``, ``verdict``) that fit it or a domain above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    own = rules.select(F.col("host").alias("domain"), F.struct(F.length(F.concat("host", "path")).alias("length"), "path", F.concat("host", "path").alias("rule"), "verdict").alias("one"))
    return hosts.select("host", F.explode(above).alias("domain")).join(own, "domain").groupBy("host").agg(F.collect_set("one").alias("rules"))


def _templates(counts: DataFrame, tree: PathTree) -> DataFrame:
    """``host``, ``shape`` and the ``purity`` of the template that the shape ends in.

    ``counts`` has ``host``, ``shape`` (an array of segments) and the ``good`` and ``bad`` labelled URLs.
    """
    nodes, done = counts.select("*", F.col("shape").alias("template")), []
    for level in count():
        if level >= tree.depth:
            above = F.slice("template", 1, level)
            mixed = nodes.groupBy("host", above.alias("above")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")).where("all_good > 0 and all_bad > 0")
            nodes = materialise(nodes.withColumn("above", above).join(mixed.select("host", "above", F.lit(True).alias("mixed")), ["host", "above"], "left"), "path-tree")
            rest = F.when(F.size("template") > level, F.concat("above", F.array(F.lit("**")))).otherwise(F.col("template"))
            done.append(nodes.where("mixed is null").select("host", "shape", "good", "bad", rest.alias("template")))
            nodes = nodes.where("mixed").select("host", "shape", "good", "bad", "template")
            if nodes.where(F.size("template") > level).isEmpty():
                done.append(nodes)
                break
        parent, segment = F.slice("template", 1, level), F.get("template", F.lit(level))
        with_branch = nodes.select("*", parent.alias("parent"), segment.alias("segment"))
        branches = materialise(with_branch.where("segment is not null").groupBy("host", "parent", "segment").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "branches")
        n = F.col("good") + F.col("bad")
        whole = branches.groupBy("host", "parent").agg(F.sum("good").alias("all_good"), F.sum(n).alias("all_n"))
        share, rest_n = F.try_divide("all_good", "all_n"), F.col("all_n") - n
        rest_share = F.try_divide(F.col("all_good") - F.col("good"), rest_n)
        error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), rest_n)))
        alike = (n > 0) & (rest_n >= tree.least_labelled) & (F.abs(F.try_divide("good", n) - rest_share) <= tree.merge_errors * error)
        merged = F.when((n == 0) | F.coalesce(alike, F.lit(False)), F.lit("?")).otherwise(F.col("segment"))
        renamed = branches.join(whole, ["host", "parent"]).select("host", "parent", "segment", merged.alias("merged")).where("merged <> segment")
        changed = F.concat("parent", F.array("merged"), F.slice("template", F.lit(level + 2), F.greatest(F.size("template") - level - 1, F.lit(0))))
        nodes = materialise(with_branch.join(renamed, ["host", "parent", "segment"], "left").select("host", "shape", "good", "bad", F.when(F.col("merged").isNull(), F.col("template")).otherwise(changed).alias("template")), "path-tree")
    nodes = materialise(reduce(DataFrame.unionByName, done), "path-tree")
    good, bad = F.sum("good"), F.sum("bad")
    judged = nodes.groupBy("host", "template").agg(((good + tree.prior_good) / (good + bad + tree.prior_good + tree.prior_bad)).alias("purity"))
    return nodes.join(judged, ["host", "template"]).select("host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")


def judge_urls(urls: DataFrame, rules: DataFrame, tree: PathTree = PathTree()) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict``, and the ``template`` and ``purity`` behind a verdict without rule.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all hosts below it when the path starts with the
    rule's; of several the longest decides. ``urls`` may hold a boolean column
    ``good`` that labels a URL; columns named like those of the result are replaced.
    A null URL has an empty host and path.
    """
    given = F.col("good") if "good" in urls.columns else F.lit(None).cast("boolean")
    kept = [c for c in urls.columns if c not in ("good", *JUDGED)]
    parsed = urls.select(*kept, host_of("url").alias("host"), path_of("url").alias("path"), given.alias("good"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shapes = F.transform(segments, lambda s: F.regexp_replace(s, "[0-9]+", "*"))
    hosts = materialise(_rules_of_hosts(parsed.select("host").distinct(), rules), "host-rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r.getField("path")))
    ruled = materialise(
        parsed.withColumn("shape", shapes).join(broadcast_if_small(hosts), "host", "left")
        .withColumn("best", F.array_max(fitting)).select("*", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruling")).drop("rules", "best"), "ruled-urls")
    label = F.coalesce(F.col("good"), F.col("ruling") == "allow")
    counts = ruled.groupBy("host", "shape").agg(F.count_if(label).alias("good"), F.count_if(~label).alias("bad"))
    templates = materialise(_templates(counts, tree), "path-templates")
    verdict = F.coalesce("ruling", F.when(F.col("purity") < tree.least_purity, "block").otherwise("allow"))
    return (ruled.join(broadcast_if_small(templates), ["host", "shape"], "left").withColumn("verdict", verdict)
            .select(*kept, *JUDGED))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules).drop("url")
