"""Allows or blocks pages by their URL: listed rules first, then learnt path templates.

The paths of each host form a tree, which grows from the root one segment at a
time.  Below a branch, a segment that many pages have there stays as it is;
all others (ids, dates, titles) share the wildcard ``*``.  A branch that too
few pages reach to hold such a segment ends in ``**``.  So the tree goes as
deep as pages support it, whatever the length of their paths.

A branch is merged into the one above it unless its share of bad labelled
pages differs significantly.  Each template so belongs to the nearest branch
that stands apart, and shares the evidence of all templates there.  It is
rejected when the smoothed share of good labelled pages, pulled towards that
of all labelled pages, falls below a threshold.

A missing URL, or one without ``://``, has an empty host and path and is
judged like any other template; repeated URLs count as often as they occur.
Only the URL is read, never the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.joins import own_shuffle
from amity.sinks.tables import RoundState, materialize

_BROADCAST_ROWS = 100_000


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.locate("://", F.coalesce(url, F.lit("")))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matched_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.

    A rule is a host and the start of a path, such as ``example.com/en/``; it
    fits the host and all its subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, _, path = rule.partition("/")
        same = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        found = F.when(same & F.startswith("path", F.lit(f"/{path}")), F.lit(rule)).otherwise(found)
    return found


def _join_small(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Left join to a table of one row per key, sent to the tasks only if it is small."""
    table = materialize(table)
    return rows.join(F.broadcast(table) if table.count() <= _BROADCAST_ROWS else own_shuffle(table), on, "left")


def path_templates(pages: DataFrame, support: int = 20) -> DataFrame:
    """``pages`` (``host``, ``path``, other columns) with ``template``, the branch of the host's tree that holds the path.

    A segment stays if at least ``support`` pages of its branch have it there.
    """
    rounds = RoundState()
    pages = pages.withColumn("template", F.lit("")).withColumn("_rest", F.filter(F.split("path", "/"), lambda s: s != ""))
    going = F.size("_rest") > 0
    while True:
        pages = rounds.keep(pages.withColumn("_segment", F.get("_rest", F.lit(0))))
        # Counts per branch, where the segment is null, and per segment below it.
        key = [F.col("host"), F.col("template"), F.col("_segment")]
        common = materialize(pages.where(going).groupingSets([key, key[:2]], *key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= support))
        rounds.computed()
        if common.isEmpty():
            return rounds.finish(pages.withColumn("template", F.when(going, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
                                 .drop("_rest", "_segment"))
        branches = common.where("_segment IS NULL").select("host", "template", F.lit(True).alias("_open"))
        named = common.where("_segment IS NOT NULL").select("host", "template", "_segment", F.col("_segment").alias("_name"))
        pages = _join_small(_join_small(pages, branches, ["host", "template"]), named, ["host", "template", "_segment"])
        step = F.when(F.col("_open"), F.coalesce("_name", F.lit("*"))).otherwise("**")
        pages = pages.withColumn("template", F.when(going, F.concat("template", F.lit("/"), step)).otherwise(F.col("template"))).withColumn(
            "_rest", F.when(F.col("_open"), F.slice("_rest", 2, F.greatest(F.size("_rest"), F.lit(1)))).otherwise(F.array().cast("array<string>")))
        pages = pages.drop("_open", "_name", "_segment")


def judged_templates(pages: DataFrame, least_good: float = 0.5, prior_weight: float = 20.0) -> DataFrame:
    """``(host, template, branch, good_share, rejected)`` from rows with ``bad`` (1, 0, or null if unlabelled)."""
    leaves = materialize(pages.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    labelled, bad = leaves.agg(F.sum("n"), F.sum("bad")).first()
    good = 1 - bad / labelled if labelled else 1.0
    steps = F.split("template", "/")
    chains = leaves.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(steps)))).withColumns({
        "branch": F.array_join(F.slice(steps, 1, F.col("depth")), "/"),
        "above": F.when(F.col("depth") > 1, F.array_join(F.slice(steps, 1, F.col("depth") - 1), "/"))})
    nodes = materialize(chains.groupBy("host", "branch", "above").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    parents = nodes.select("host", F.col("branch").alias("above"), ((F.col("bad") + 1) / (F.col("n") + 2)).alias("share"))
    expected, spread = F.col("n") * F.col("share"), F.sqrt(F.col("n") * F.col("share") * (1 - F.col("share")))
    apart = nodes.join(parents, ["host", "above"], "left").where(
        F.col("above").isNull() | (F.abs(F.col("bad") - expected) > 2.5 * spread + 0.5)).select("host", "branch")
    placed = materialize(chains.join(apart, ["host", "branch"]).groupBy("host", "template").agg(
        F.max_by("branch", "depth").alias("branch"), F.first("n").alias("n"), F.first("bad").alias("bad")))
    share = (F.sum("n") - F.sum("bad") + prior_weight * good) / (F.sum("n") + prior_weight)
    shares = placed.groupBy("host", "branch").agg(share.alias("good_share"))
    return placed.join(shares, ["host", "branch"]).select("host", "template", "branch", "good_share", (F.col("good_share") < least_good).alias("rejected"))


def judged(pages: DataFrame, labels: DataFrame, rules: dict[str, str], least_good: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, branch, good_share)`` for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``labels`` has ``page_id`` and
    ``bad`` (1 or 0) for some of them, each once.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    templates = path_templates(parts.join(labels.select("page_id", "bad"), "page_id", "left"))
    verdicts = _join_small(templates, judged_templates(templates, least_good), ["host", "template"])
    rule = matched_rule(rules)
    listed = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None)
    learnt = F.when(F.col("rejected"), "block").otherwise("allow")
    return verdicts.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(listed, learnt).alias("verdict"), "template", "branch", "good_share")
