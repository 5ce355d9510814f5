"""Judging web addresses by rules and, where none fits, by the template of their path.

The paths of a host form a tree. Segments that vary without end (numbers, names with
numbers, or one of very many siblings) become wildcards, so that few templates are left.
Sibling templates whose share of bad addresses does not differ clearly are judged as one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.config import materialize
from demandcast.llm import corpus

# Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# With more siblings than this, only those with at least such a share of their parent's addresses keep their name.
MAX_SIBLINGS, MIN_SHARE = 20, 0.05
# Templates are rejected from this share of bad addresses on, and only with so many labelled ones.
MIN_PURITY, MIN_LABELLED = 0.9, 10
# The share of the host, and of all hosts for it, counts like so many labelled addresses.
PRIOR = 2.0


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case and the path, both empty where there is none."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def first_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` or a domain above it and the start of ``path``, and its verdict."""
    name = verdict = F.lit(None).cast("string")
    for judged, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, judged).otherwise(verdict)
    return name, verdict


def _with_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to the paths (``host``, ``shape``, ``n``), level by level from the host down.

    A branch with few paths keeps all their names, however deep they are, so
    that only large branches need another level.
    """
    segments = F.filter(F.split("shape", "/"), lambda x: x != "")
    tree, done, level = paths.withColumn("left", segments).withColumn("template", F.lit("")), [], 0
    while True:
        paths_below = tree.groupBy("host", "template").agg(F.count("*").alias("below"))
        tree = materialize(tree.join(paths_below, ["host", "template"]), "url-tree")
        small = (F.col("below") <= MAX_SIBLINGS) | (F.size("left") <= level)
        rest = F.slice("left", level + 1, F.greatest(F.size("left") - level, F.lit(0)))
        done.append(tree.where(small).withColumn("template", F.concat("template", F.array_join(F.transform(rest, lambda x: F.concat(F.lit("/"), x)), "")))
                    .drop("left", "below"))
        tree = tree.where(~small).drop("below").withColumn("segment", F.get("left", F.lit(level)))
        if tree.isEmpty():
            return reduce(DataFrame.unionByName, done)
        children = tree.groupBy("host", "template", "segment").agg(F.sum("n").alias("members"))
        parents = children.groupBy("host", "template").agg(F.count("*").alias("siblings"), F.sum("members").alias("all"))
        named = (children.join(parents, ["host", "template"])
                 .where((F.col("siblings") <= MAX_SIBLINGS) | (F.col("members") >= MIN_SHARE * F.col("all")))
                 .select("host", "template", "segment", F.col("segment").alias("name")))
        tree = tree.join(named, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))).drop("name", "segment")
        level += 1


def rejected_templates(templates: DataFrame) -> DataFrame:
    """Those of the templates (``host``, ``template``, ``labelled``, ``bad``) that nearly always lead to bad addresses.

    Below the first level, a template without labels shares the fate of its
    siblings if these do not differ among themselves.
    """
    parent = F.regexp_replace("template", "/[^/]*$", "")
    rated = (templates.where("labelled > 0").withColumn("parent", parent).withColumn("share", F.col("bad") / F.col("labelled")))
    order = Window.partitionBy("host", "parent").orderBy("share", "template")
    # Twice the standard error of the difference, from both siblings taken together.
    n, before, bad = F.col("labelled"), F.lag("labelled").over(order), F.col("bad") + F.lag("bad").over(order)
    pooled = bad / (n + before)
    apart = F.col("share") - F.lag("share").over(order) > 2 * F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / before))
    branches = (rated.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
                .withColumn("branch", F.sum("apart").over(order)))
    together = Window.partitionBy("host", "parent", "branch")
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad"))
    total = templates.agg(F.coalesce(F.sum("bad") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0)).alias("overall"))
    host_share = (F.col("host_bad") + PRIOR * F.col("overall")) / (F.col("host_labelled") + PRIOR)
    purity = (F.col("branch_bad") + PRIOR * host_share) / (F.col("branch_labelled") + PRIOR)
    rejected = (branches.withColumn("branch_bad", F.sum("bad").over(together)).withColumn("branch_labelled", F.sum("labelled").over(together))
                .withColumn("branches", F.max("branch").over(Window.partitionBy("host", "parent")) + 1)
                .join(hosts, "host").crossJoin(F.broadcast(total))  # one row
                .where((purity >= MIN_PURITY) & (F.col("branch_labelled") >= MIN_LABELLED)))
    agreed = rejected.where("branches = 1 and parent <> ''").select("host", "parent").distinct()
    heirs = templates.where("labelled = 0").withColumn("parent", parent).join(agreed, ["host", "parent"])
    return rejected.select("host", "template").unionByName(heirs.select("host", "template"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each page's ``url``.

    The longest rule that fits decides. The addresses that rules judge are also
    the labels from which templates are rated; an address without a rule is
    blocked if its template is rejected. ``labelled`` may add addresses (``url``)
    that are known to be ``bad`` or not. A null or malformed address has an
    empty host and path. Other columns are ignored; every row is judged.
    """
    host, path = host_and_path("url")
    rule, verdict = first_rule(rules)
    # Segments with a digit are variable in any tree.
    shape = F.regexp_replace("path", "[^/]*[0-9][^/]*", "*")
    judged = materialize(pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("judged"), shape.alias("shape")), "urls")
    counted = judged.select("host", "shape", F.lit(1).alias("n"), (F.col("judged") == "block").alias("bad"))
    if labelled is not None:
        known = labelled.select(host.alias("host"), path.alias("path"), "bad")
        counted = counted.unionByName(known.select("host", shape.alias("shape"), F.lit(1).alias("n"), "bad"))
    paths = counted.groupBy("host", "shape").agg(F.sum("n").alias("n"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    paths = _with_templates(paths)
    rejected = rejected_templates(paths.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")))
    bad = paths.join(rejected, ["host", "template"]).select("host", "shape", F.lit("block").alias("by_template"))
    return judged.join(bad, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("judged", "by_template", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    return judge_urls(corpus.read_corpus(spark, data_dir, "pages"))
