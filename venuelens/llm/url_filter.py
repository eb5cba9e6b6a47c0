"""Allows or blocks URLs by rules, and elsewhere by what a host's labelled pages say of its path templates.

The paths of each host form a tree. Segments that few pages have, or whose labels
don't differ from those of their siblings, are variable and become ``*``. A second
tree also keeps every segment with many pages, for labels that differ only further
down. A template is blocked when the smoothed share of good pages among its
labelled ones is too low.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import stored

PURITY_COLUMNS = ["pages", "labelled", "good"]
#: Parts into which the paths of a template are dealt out.
COPIES = 32


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (like ``example.org/en/``) that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _totals(rows: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(prefix + c) for c in PURITY_COLUMNS])


def _similar(significance: float) -> Column:
    """Whether the share of good pages lies within ``significance`` standard errors of that of all siblings."""
    share = F.try_divide("all_good", "all_labelled")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("labelled")))
    distance = F.abs(F.try_divide("good", "labelled") - share)
    return (F.col("labelled") == 0) | (distance <= significance * error)


def path_templates(
    paths: DataFrame, name: str, keep_large: bool, least_pages: int = 3, large_pages: int = 100, significance: float = 1.96
) -> DataFrame:
    """``paths`` (host, path and ``PURITY_COLUMNS``) with the template of each in the column ``name``.

    A segment stays as it is where at least ``least_pages`` pages of its branch have
    it and their labels differ from the branch's. With ``keep_large``, so do segments
    with ``large_pages`` pages or, in small branches, a twentieth of them. The tree
    goes as deep as any branch has enough pages to be split, and levels at which none
    divides are passed in one step.
    """
    left = stored(paths.withColumn("segments", F.split("path", "/")).withColumn(name, F.lit("")))
    done, level = [], 1
    while True:
        division = _next_division(left, name, level, least_pages)
        left = _undivided(left, name, level, division, keep_large, least_pages)
        if division is None:
            done.append(left)
            return reduce(DataFrame.unionByName, done).drop("segments")
        left, level = stored(left), division
        segment = F.get("segments", F.lit(level))
        done.append(left.where(segment.isNull()))
        left = left.where(segment.isNotNull()).withColumn("segment", segment)
        children = stored(_totals(left, "host", name, "segment"))
        branches = _totals(children, "host", name, prefix="all_")
        fixed = ~_similar(significance)
        if keep_large:
            fixed = fixed | (F.col("pages") >= F.least(F.lit(large_pages), F.col("all_pages") / 20))
        fixed = children.join(branches, ["host", name]).where((F.col("pages") >= least_pages) & fixed)
        fixed = fixed.select("host", name, "segment", F.lit(True).alias("fixed"))
        longer = F.concat(name, F.lit("/"), F.when(F.col("fixed"), F.col("segment")).otherwise("*"))
        left = left.join(fixed, ["host", name, "segment"], "left").withColumn(name, longer)
        left = stored(left.drop("segment", "fixed"))
        level += 1


def _branches(left: DataFrame, name: str, level: int, least_pages: int) -> DataFrame:
    """Branches with enough pages that go on at ``level``, and the last of their remaining paths in order."""
    longer = left.where(F.size("segments") > level)
    rest = F.slice("segments", level + 1, F.size("segments"))
    branches = longer.groupBy("host", name).agg(F.sum("pages").alias("all_pages"), F.max(rest).alias("rest"))
    return branches.where(F.col("all_pages") >= least_pages).drop("all_pages")


def _next_division(left: DataFrame, name: str, level: int, least_pages: int) -> int | None:
    """The first level from ``level`` on at which two pages of a large enough branch differ."""
    own = F.slice("segments", level + 1, F.size("segments"))
    differs = F.array_position(F.zip_with(own, "rest", lambda a, b: F.coalesce(a != b, F.lit(False))), True)
    joined = left.join(_branches(left, name, level, least_pages), ["host", name])
    first = joined.agg(F.min(F.when(differs > 0, differs))).first()[0]
    return None if first is None else level + first - 1


def _undivided(
    left: DataFrame, name: str, level: int, division: int | None, keep_large: bool, least_pages: int
) -> DataFrame:
    """``left`` with the segments from ``level`` up to ``division`` added to its templates.

    All pages of a branch have the same segments there, so their labels can't differ
    from the branch's.
    """
    more = F.slice("segments", level + 1, F.size("segments") if division is None else F.lit(division - level))
    variable = F.transform(more, lambda _: F.lit("*"))
    if keep_large:
        large = _branches(left, name, level, least_pages).select("host", name, F.lit(True).alias("large_branch"))
        left = left.join(large, ["host", name], "left")
        variable = F.when(F.col("large_branch"), more).otherwise(variable)
    added = F.concat_ws("", F.transform(variable, lambda segment: F.concat(F.lit("/"), segment)))
    return left.withColumn(name, F.concat(name, added)).drop("large_branch")


def path_purity(pages: DataFrame, significance: float = 1.96, prior_pages: float = 10.0) -> DataFrame:
    """The template branch of each (host, path) in ``pages`` and its smoothed share of good pages.

    ``pages`` has good: 1, 0 or null. Templates of a host that differ only in their
    fixed segments are siblings. One whose labels don't differ from its siblings'
    takes the figures of all of them. ``prior_pages`` pages with the overall share
    are added to each, so that a few labels decide nothing. A template with its
    large segments kept counts by itself where its labels differ from those of the
    template without, whose purity is then its prior.
    """
    counts = [F.count("*").alias("pages"), F.count("good").alias("labelled"), F.sum("good").cast("double").alias("good")]
    paths = stored(pages.groupBy("host", "path").agg(*counts).fillna(0.0, ["good"]))
    paths = path_templates(paths, "template", False, significance=significance)
    large = path_templates(paths.select("host", "path", *PURITY_COLUMNS), "large", True, significance=significance)
    paths = stored(paths.join(large.select("host", "path", "large"), ["host", "path"]))

    own = _totals(paths, "host", "template").withColumn("shape", F.regexp_replace("template", "/[^/]+", "/*"))
    own = stored(own)
    siblings = _totals(own, "host", "shape", prefix="all_")
    overall = own.agg(F.try_divide(F.sum("good"), F.sum("labelled"))).first()[0]
    prior = 1.0 if overall is None else overall
    joined = own.join(siblings, ["host", "shape"]).withColumn("merged", _similar(significance))
    good, labelled = (F.when(F.col("merged"), F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("good", "labelled"))
    purity = (good + prior * prior_pages) / (labelled + prior_pages)
    branch = F.when(F.col("merged"), F.col("shape")).otherwise(F.col("template"))
    totals = [F.col(c).alias(f"all_{c}") for c in PURITY_COLUMNS]
    joined = joined.select("host", "template", branch.alias("branch"), purity.alias("purity"), *totals)

    found = _totals(paths, "host", "template", "large").join(joined, ["host", "template"])
    found = found.withColumn("similar", _similar(significance))
    alone = (F.col("good") + F.col("purity") * prior_pages) / (F.col("labelled") + prior_pages)
    branch = F.when(F.col("similar"), F.col("branch")).otherwise(F.col("large"))
    purity = F.when(F.col("similar"), F.col("purity")).otherwise(alone)
    found = found.select("host", "template", "large", branch.alias("branch"), purity.alias("purity"))
    # One template may have most of a host's paths, so these are dealt out over several copies of its row.
    found = found.withColumn("copy", F.explode(F.array(*map(F.lit, range(COPIES)))))
    paths = paths.withColumn("copy", F.pmod(F.hash("path"), F.lit(COPIES)))
    return paths.join(found, ["host", "template", "large", "copy"]).select("host", "path", "branch", "purity")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], least_purity: float = 0.5) -> DataFrame:
    """Each page's host, path, rule, verdict (allow or block), template branch and its purity.

    ``pages`` has page_id, url and good (1 or 0 for labelled pages, else null).
    Every row gives a row. A null URL, or one without ``://``, has an empty host
    and path; such URLs form a host of their own. The longest rule that fits
    decides, and without one the purity of the URL's template.
    """
    rows = pages.select("page_id", "good", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = stored(rows.fillna("", ["host", "path"]))
    purity = stored(path_purity(rows))
    rule = longest_rule(F.col("host"), F.col("path"), [*allow, *block])
    by_method = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isin(block), "block").otherwise(by_method)
    judged = rows.withColumn("rule", rule).join(purity, ["host", "path"], "left")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "branch", "purity")
