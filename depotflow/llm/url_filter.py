"""Judge page addresses by rules, and by path templates learnt from what the rules decide.

Per host, paths form a tree of segments. Segments that vary (numbers, or values with
few pages) become one wildcard branch, and so do branches whose share of blocked
pages does not differ from their siblings' beyond chance. Branches without labelled
pages stay apart from labelled siblings: blocked ``/de/`` pages say nothing about
``/en/``. The tree is followed as deep as labelled and unlabelled pages share a template.
A page belongs to the deepest template that fits it; templates whose labelled
pages are mostly blocked are rejected, with the share smoothed towards the template above.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.columns import ascii_lower, stage

#: Pages that a segment value needs for a branch of its own.
BRANCH_PAGES = 20
#: Different labelled values with few pages from which on a segment counts as varying, so that new values are like them.
VARYING_VALUES = 20
#: Branch of what has no labelled pages beside siblings that have some; no path holds a question mark.
UNKNOWN = "?"
#: Labelled pages that the share of the template above counts for.
PRIOR_PAGES = 4
#: Share of blocked pages at which a template is rejected; unlabelled ones stand at a half.
REJECT_SHARE = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null address or one without ``://``."""
    rest = F.coalesce(F.when(F.locate("://", url) > 0, F.substring(
        url, F.locate("://", url) + 3, F.length(url))), F.lit(""))
    return (ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Struct ``rule``, ``verdict`` of the longest of ``rules`` that fits, else null.

    A rule is a host and the start of a path, such as ``example.net/en/``; it holds for
    the host's subdomains too.
    """
    fits = []
    for rule, verdict in sorted(rules.items(), key=lambda x: (-len(x[0]), x[0])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` and ``blocked_share`` to rows of ``host``, ``path`` and ``blocked``.

    ``blocked`` is null for pages without a label. Each level of the tree is one
    aggregate over (host, template, segment) and a join back. Templates whose pages all
    have a label, or none, are done: deeper levels would not change their share.
    """
    level = pages.withColumns({"parts": F.filter(F.split("path", "/"), lambda x: x != ""),
                               "template": F.lit(""), "blocked_share": F.lit(0.5)})
    level, done, depth = stage(level, "paths"), [], 0
    while True:
        part = F.get("parts", F.lit(depth))
        level = level.withColumn("segment", F.when(part.rlike(r"\d"), "*").otherwise(part))
        open_ = (level.where("segment is not null").groupBy("host", "template")
                 .agg(F.count("blocked").alias("labelled"), F.count(F.lit(1)).alias("n"))
                 .where("labelled between 1 and n - 1").select("host", "template", F.lit(True).alias("open")))
        level = stage(level.join(open_, ["host", "template"], "left").withColumn(
            "open", F.col("open").isNotNull() & F.col("segment").isNotNull()), "open")
        done.append(level.where("not open").drop("parts", "segment", "open"))
        level, depth = level.where("open").drop("open"), depth + 1
        branches = (level.groupBy("host", "template", "segment")
                    .agg(F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"),
                         F.sum(F.col("blocked").cast("long")).alias("bad")))
        branches = stage(branches.fillna(0, ["bad"]), "branches")
        if branches.isEmpty():
            break
        above = branches.groupBy("host", "template").agg(
            F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"),
            F.count_if((F.col("labelled") > 0) & (F.col("n") < BRANCH_PAGES)).alias("values"))
        share = F.coalesce(F.try_divide("all_bad", "all_labelled"), F.lit(0.5))
        apart = F.abs(F.coalesce(F.try_divide("bad", "labelled"), share) - share)
        chance = 2 * F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        own = (F.col("n") >= BRANCH_PAGES) & (apart > chance)
        new_value = (F.col("n") < BRANCH_PAGES) & (F.col("values") >= VARYING_VALUES)
        unknown = (F.col("labelled") == 0) & (F.col("all_labelled") > 0) & ~new_value
        named = branches.join(above, ["host", "template"]).withColumn(
            "branch", F.when(unknown, UNKNOWN).when(own, F.col("segment")).otherwise("*"))
        merged = named.groupBy("host", "template", "branch").agg(
            F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        branch = named.select("host", "template", "segment", "branch").join(merged, ["host", "template", "branch"])
        smoothed = (F.col("bad") + PRIOR_PAGES * F.col("blocked_share")) / (F.col("labelled") + PRIOR_PAGES)
        joined = level.join(branch, ["host", "template", "segment"], "left")
        level = stage(joined.withColumns({
            "blocked_share": F.when(F.col("branch").isNull(), F.col("blocked_share")).when(
                F.col("branch") == UNKNOWN, 0.5).otherwise(smoothed),
            "template": F.concat("template", F.coalesce(F.concat(F.lit("/"), "branch"), F.lit("")))
        }).drop("segment", "branch", "labelled", "bad"), "templates")
    return reduce(DataFrame.unionByName, done)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url: str = "url",
               reject_share: float = REJECT_SHARE) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every page address.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``template``,
    ``blocked_share`` and ``verdict``. Pages that a rule decides are the labels from
    which the others' templates are judged. Addresses without host have empty host
    and path and share one tree. Repeated rows each count as a page.
    """
    host, path = host_and_path(F.col(url))
    named = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = named.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("blocked", F.col("fit.verdict") == "block")
    learnt = F.when(F.col("blocked_share") >= reject_share, "block").otherwise("allow")
    return path_templates(ruled).select(
        "page_id", "host", "path", "fit.rule", "template", "blocked_share",
        F.coalesce("fit.verdict", learnt).alias("verdict"))
