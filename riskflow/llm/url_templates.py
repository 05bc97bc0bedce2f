"""Allow or block URLs by rules, and elsewhere by what labelled pages of the same path template are like.

The paths of a host form a tree of segments.  A segment stays fixed if enough
different paths go through it, however many segments there are beside it, or if
a fair share of the pages in its branch have it.  Any other is variable and
becomes a wildcard; what is left is the path's template.  Branches are first told
apart by the segments as they are, then once more with wildcards for the variable
ones, so that what lies below many variable segments counts together.  Templates that differ in their last fixed segment only are merged
into one where their share of good labelled pages does not differ from that of
the others beyond chance.  A template is rejected if its share of good pages,
smoothed towards the share of all pages, is too low.

Defined results for odd rows: a missing URL or one without ``://`` has an empty
host and path, and is judged like any other host; a missing ``page_id`` comes
back missing; repeated rows each get their verdict; templates without labelled
pages are as good as all pages together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment stays fixed if so many different paths have it, or so many pages that are this share of those in its branch.
SECTION_PATHS, FIXED_PAGES, FIXED_SHARE = 10, 3, 0.05
#: Standard errors by which a template's share must differ to stay apart.
APART = 2.0
#: Labelled pages that the smoothing counts for, and the least share of good pages.
PRIOR_PAGES, MIN_PURITY = 10.0, 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, like ``example.org/en/``: for the host and its subdomains, and paths that start like the rule's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _with_wildcards(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, n, pieces) with wildcards in ``pieces`` for variable segments; the pieces before a segment are its branch."""
    segments = paths.select("host", "path", "n", "pieces", F.posexplode(F.split("path", "/")).alias("at", "segment")).select(
        "host", "path", "n", "at", "segment", F.xxhash64(F.array_join(F.slice("pieces", 1, F.col("at")), "/")).alias("branch"))
    by_segment = segments.groupBy("host", "at", "branch", "segment").agg(F.sum("n").alias("here"), F.count("*").alias("paths"))
    by_branch = by_segment.groupBy("host", "at", "branch").agg(F.sum("here").alias("beside"))
    fair_share = (F.col("here") >= FIXED_PAGES) & (F.col("here") >= FIXED_SHARE * F.col("beside"))
    fixed = by_segment.join(by_branch, ["host", "at", "branch"]).where((F.col("paths") >= SECTION_PATHS) | fair_share)
    told = segments.join(fixed.select("host", "at", "branch", "segment", F.lit(True).alias("fixed")), ["host", "at", "branch", "segment"], "left")
    wild = F.concat(F.lit("*"), F.regexp_extract("segment", r"(\.[A-Za-z]{1,5})$", 1))
    piece = F.struct("at", F.when(F.col("fixed") | (F.col("segment") == ""), F.col("segment")).otherwise(wild).alias("piece"))
    return told.groupBy("host", "path").agg(F.first("n").alias("n"), F.transform(F.array_sort(F.collect_list(piece)), lambda x: x["piece"]).alias("pieces"))


def path_templates(paths: DataFrame) -> DataFrame:
    """(host, path, template, parent) for distinct (host, path, n): ``parent`` has a wildcard for the last fixed segment, too."""
    whole = _with_wildcards(_with_wildcards(paths.withColumn("pieces", F.split("path", "/"))))
    last = F.array_max(F.transform("pieces", lambda x, i: F.when(~x.startswith("*") & (x != ""), i)))
    return whole.withColumn("last", last).select(
        "host", "path", F.array_join("pieces", "/").alias("template"), F.array_join(F.transform("pieces", lambda x, i: F.when(i == F.col("last"), F.lit("*")).otherwise(x)), "/").alias("parent"))


def template_purity(labelled: DataFrame) -> DataFrame:
    """(host, template, merged, purity) from (host, template, parent, good): good is 1, 0 or missing."""
    each = labelled.groupBy("host", "template", "parent").agg(F.count("good").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"))
    total = each.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("n")), F.lit(1.0)).alias("rate")).scalar()
    beside = each.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    rate = F.coalesce(F.try_divide("all_good", "all_n"), F.lit(0.0))
    apart = F.abs(F.col("good") - F.col("n") * rate) > APART * F.sqrt(F.col("n") * rate * (1 - rate) + 0.25)
    merged = each.join(beside, ["host", "parent"]).withColumn("merged", F.when(apart, F.col("template")).otherwise(F.col("parent")))
    sums = merged.groupBy("host", "merged").agg(F.sum("n").alias("sum_n"), F.sum("good").alias("sum_good"))
    return merged.select("host", "template", "merged").join(sums, ["host", "merged"]).select(
        "host", "template", "merged", ((F.col("sum_good") + PRIOR_PAGES * total) / (F.col("sum_n") + PRIOR_PAGES)).alias("purity"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every page.

    ``rules`` maps rules to "allow" or "block".  ``labels`` (doc_id, quality,
    toxic) tell a page's worth by the document that the last number of its path
    names: good means of high quality and not toxic.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    templates = path_templates(paths)
    number = F.expr(r"try_cast(regexp_extract(path, '([0-9]+)[^0-9/]*/?$', 1) as bigint)")
    worth = labels.groupBy("doc_id").agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")).alias("good"))
    labelled = templates.withColumn("doc_id", number).join(worth, "doc_id", "left")
    judged = templates.join(template_purity(labelled), ["host", "template"]).select("host", "path", F.col("merged").alias("template"), "purity")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    stated = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    verdict = F.coalesce(F.element_at(stated, F.col("rule")), F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow"))
    return urls.join(judged, ["host", "path"], "left").withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
