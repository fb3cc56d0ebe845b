"""URL filter: given rules first, then what is known of similar addresses.

The paths of each host form a tree. Segments that vary (numbers, long or rare
names) become wildcards, and branches whose labelled pages are about as good as
their siblings' are merged. A template is blocked if too few of its labelled
pages are good, where few labels count for little beside those of its parent.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.tables import saved
from pedalflow.session import read_table

#: Branches with fewer pages are rare names and merge.
RARE = 5
#: Deviations from its siblings at which a branch stays on its own.
DEVIATIONS = 2.0
#: Labels of its parent that a branch's own ones are weighed against.
PRIOR = 10.0
#: Least share of good pages.
PURITY = 0.5

#: Rules for stored pages: host with path, and verdict.
PAGE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of an address; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    path_on = F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(path_on, r"^[^?#]*", 0), F.lit(""))


def first_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule for an address, and its verdict; null without one.

    A rule holds for its host and all subdomains, and for paths that start with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda x: len(x[0])):
        at, slash, below = name.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + below)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _segments(path: Column) -> Column:
    """The segments of a path, with wildcards for those that vary by their looks."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(parts, lambda x: F.when(x.rlike(r"\d") | (F.length(x) > 24), "*").otherwise(x))


def template_purity(addresses: DataFrame) -> DataFrame:
    """Smoothed share of good pages for each ``host`` and ``segments``.

    Takes these two columns with the numbers ``n`` of pages and ``good`` and
    ``bad`` of labelled ones. Adds ``template``, the merged branch, and ``purity``.
    The tree is followed to the end of every path, but a branch without labels
    isn't divided: all below it would have its purity.
    """
    total = addresses.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    start = ((total.good or 0) + 1) / ((total.good or 0) + (total.bad or 0) + 1)
    smooth = lambda good, bad, before: (F.col(good) + PRIOR * before) / (F.col(good) + F.col(bad) + PRIOR)
    hosts = addresses.groupBy("host").agg(F.sum("good").alias("g"), F.sum("bad").alias("b")).select("host", smooth("g", "b", F.lit(start)).alias("purity"))
    now = addresses.join(hosts, "host").withColumn("template", F.col("host"))
    done: list[DataFrame] = []
    for level in itertools.count():
        now = now.withColumn("step", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        steps = now.groupBy("template", "step").agg(F.sum("n").alias("n"), F.sum("good").alias("g"), F.sum("bad").alias("b"), F.first("purity").alias("above"))
        pool = steps.groupBy("template").agg(F.sum("g").alias("all_g"), F.sum("b").alias("all_b"))
        rest_g, rest_b = F.col("all_g") - F.col("g"), F.col("all_b") - F.col("b")
        own, rest = F.col("g") + F.col("b"), rest_g + rest_b
        mean = (F.col("all_g") + 1) / (F.col("all_g") + F.col("all_b") + 2)
        apart = F.abs(F.try_divide("g", own) - F.try_divide(rest_g, rest)) > DEVIATIONS * F.sqrt(mean * (1 - mean) * (F.try_divide(F.lit(1), own) + F.try_divide(F.lit(1), rest)))
        steps = steps.join(pool, "template").withColumn("branch", F.when((F.col("step") == "") | ((F.col("n") >= RARE) & apart), F.col("step")).otherwise("*"))
        branches = steps.groupBy("template", "branch").agg(F.sum("g").alias("g"), F.sum("b").alias("b"), F.first("above").alias("above"))
        branches = branches.select("template", "branch", smooth("g", "b", F.col("above")).alias("purity"), (F.col("g") + F.col("b") > 0).alias("labelled"))
        found = steps.select("template", "step", "branch").join(branches, ["template", "branch"])
        now = now.drop("purity").join(found, ["template", "step"])
        now = now.withColumn("template", F.when(F.col("branch") == "", F.col("template")).otherwise(F.concat_ws("/", "template", "branch"))).drop("step", "branch")
        now = saved(now, "url-templates")  # each level reads the one before several times
        deeper = F.col("labelled") & (F.size("segments") > level)
        done.append(now.where(~deeper).drop("labelled"))
        now = now.where(deeper).drop("labelled")
        if now.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, done)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = PAGE_RULES, url_column: str = "url") -> DataFrame:
    """Allow or block every address.

    ``labelled`` has addresses (``url``) and whether their page is ``good``;
    rows without either are left out. ``rules`` is a short list, as of a
    configuration file. Returns ``page`` (a struct of all input columns,
    whatever their names), ``host``, ``path``, ``rule``, ``template``,
    ``purity`` and ``verdict``, for every row. A null address has an empty
    host and path. Without labels everything is allowed that no rule blocks.
    """
    split = lambda rows, url: rows.withColumns(dict(zip(("host", "path"), host_and_path(url), strict=True))).withColumn("segments", _segments(F.col("path")))
    marks = split(labelled.where("url IS NOT NULL AND good IS NOT NULL").select("url", F.col("good").cast("boolean").alias("is_good")), F.col("url"))
    marks = marks.groupBy("host", "segments").agg(F.lit(0).cast("long").alias("n"), F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad"))
    rows = split(pages.select(F.struct("*").alias("page"), F.col(url_column).cast("string").alias("url")), F.col("url"))
    seen = rows.groupBy("host", "segments").agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("bad"))
    counts = seen.unionByName(marks).groupBy("host", "segments").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    known = template_purity(saved(counts, "url-counts")).select("host", "segments", "template", "purity")
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    judged = rows.join(known, ["host", "segments"])
    own = F.when(F.col("purity") < PURITY, "block").otherwise("allow")
    return judged.select("page", "host", "path", rule.alias("rule"), "template", "purity", F.coalesce(verdict, own).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every stored page.

    The last number in a page's path is the id of its document, whose labels
    say whether the page is good: of good quality and not toxic.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").dropna().groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"(\d+)(?:\.\w+)?/?$", 1)
    labelled = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id").select("url", "good")
    return judge_urls(pages, labelled).select("page.page_id", "host", "path", "rule", "verdict")
