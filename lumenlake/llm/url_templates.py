"""Allow or block URLs by rules, and by what rules say about similar paths.

Rules name a host and the start of a path.  URLs that no rule fits are judged by
the template of their path: numbers and segments that vary freely become
wildcards, which gives each host a tree of templates.  The URLs that rules do
judge label this tree.  Going down from the host, a branch whose share of
blocked URLs is statistically like that of its parent is merged with it, and one
that differs gets its own share, smoothed towards the parent's.  Templates with
a high smoothed share are blocked.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.llm.common import stored
from lumenlake.session import read_table

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
DEEPEST = 8
MANY_CHILDREN = 10
RARE_CHILD = 0.02
SMOOTHING = 5.0
BLOCKED_SHARE = 0.7


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query or fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.regexp_replace(rest, r"^[^/?#]*", ""), r"^[^?#]*", 0)
    return F.translate(F.coalesce(host, F.lit("")), ascii_uppercase, ascii_lowercase), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule (rule, verdict) that fits host and path, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(shapes: DataFrame) -> DataFrame:
    """Add ``template`` (array) to rows (host, shape, n, ...) of distinct path shapes.

    A segment becomes ``*`` where its parent has many children and it is a rare
    one.  Segments below the eighth count as one.
    """
    parts = F.split("shape", "/")
    cut = F.when(F.size(parts) > DEEPEST, F.concat(F.slice(parts, 1, DEEPEST), F.array(F.lit("**")))).otherwise(parts)
    steps = shapes.select("host", "shape", "n", cut.alias("parts")).select("host", "shape", "n", "parts", F.posexplode("parts").alias("at", "part"))
    steps = steps.select("host", "shape", "n", "at", "part", F.array_join(F.slice("parts", 1, F.col("at")), "/").alias("parent"))
    children = steps.groupBy("host", "at", "parent", "part").agg(F.sum("n").alias("own"))
    parents = children.groupBy("host", "at", "parent").agg(F.sum("own").alias("all"), F.count("*").alias("kinds")).where(F.col("kinds") > MANY_CHILDREN)
    varying = children.join(parents, ["host", "at", "parent"]).where(F.col("own") < RARE_CHILD * F.col("all")).select("host", "at", "parent", "part", F.lit("*").alias("wild"))
    named = steps.join(varying, ["host", "at", "parent", "part"], "left").select("host", "shape", F.struct("at", F.coalesce("wild", "part").alias("part")).alias("step"))
    templates = named.groupBy("host", "shape").agg(F.array_sort(F.collect_list("step"))["part"].alias("template"))
    return shapes.join(templates, ["host", "shape"])


def blocked_shares(labelled: DataFrame, prior: float) -> DataFrame:
    """(host, template, share): smoothed share of blocked URLs under each template.

    ``labelled`` has host, template, blocked and allowed (counts by rules).
    """
    leaves = labelled.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    steps = leaves.select("*", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth"))
    steps = steps.withColumn("above", F.expr("slice(template, 1, depth)"))
    nodes = steps.groupBy("host", "above").agg(F.sum("blocked").alias("b"), F.sum("allowed").alias("a"))
    lines = steps.select("host", "template", "depth", "above").join(nodes, ["host", "above"]).groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("depth", "b", "a"))).alias("line"))

    def descend(share: Column, node: Column) -> Column:
        n = node["a"] + node["b"]
        like_parent = F.pow(node["b"] - n * share, 2) <= 4 * n * share * (1 - share)
        return F.when(like_parent, share).otherwise((node["b"] + SMOOTHING * share) / (n + SMOOTHING))

    return lines.select("host", "template", F.aggregate("line", F.lit(prior), descend).alias("share"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, blocked_share: float = BLOCKED_SHARE) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null if none fits), verdict (``allow`` or
    ``block``), template and share, the smoothed share of blocked URLs under the
    template.  The longest rule decides; without one, ``share`` does.  A null url
    has an empty host and path.  Repeated rows are judged each; other columns
    are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", F.regexp_replace("path", r"\d+", "{n}"))
    counts = [F.count_if(F.col("found.verdict") == v).alias(name) for v, name in (("block", "blocked"), ("allow", "allowed"))]
    shapes = stored(path_templates(parsed.groupBy("host", "shape").agg(F.count("*").alias("n"), *counts)), "path_templates")
    blocked, allowed = shapes.agg(F.sum("blocked"), F.sum("allowed")).first()
    prior = ((blocked or 0) + 1) / ((blocked or 0) + (allowed or 0) + 2)
    shares = shapes.join(blocked_shares(shapes, prior), ["host", "template"]).select("host", "shape", "template", "share")
    verdict = F.coalesce("found.verdict", F.when(F.col("share") > blocked_share, "block").otherwise("allow"))
    return parsed.join(shares, ["host", "shape"]).select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), F.array_join("template", "/").alias("template"), "share")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all stored pages."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
