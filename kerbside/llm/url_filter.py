"""URL filter: written rules first, then the labelled purity of path templates.

A path template is a path whose variable segments are wildcards.  Templates
form a tree per host.  Branches whose labels don't differ by more than chance
are pooled, and a template is rejected when the smoothed share of bad labels
under it reaches one half.  Labels come from the pages' own texts: one full of
stray symbols is a bad example.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import WorkTables
from .tables import read

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rules as host and path with their verdicts; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: A page with so many words is an example, and a bad one with more than this many symbols a word.
LABEL_WORDS, LABEL_SYMBOLS = 20, 0.5

#: Distinct values from which on a segment that hardly repeats is a wildcard.
VALUES = 8

#: Bad share that is assumed without labels, and the number of labels it weighs.
PRIOR, PRIOR_WEIGHT = 0.1, 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both are empty for null and for urls without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that holds for the host or a parent domain and starts the path, else null."""
    choices = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        choices.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to distinct rows of (host, path, n).

    A segment with digits is variable, and so is one at a place of the tree
    where at least VALUES different segments are seen less than twice on average.
    """
    segments = F.split("path", "/")
    shapes = F.transform(segments, lambda segment: F.regexp_replace(segment, r"[0-9]+", "0"))
    placed = (paths.select("host", "path", "n", shapes.alias("shapes"), F.posexplode(segments).alias("at", "segment"))
              .withColumn("under", F.xxhash64(F.slice("shapes", F.lit(1), F.col("at")))).drop("shapes"))
    place = ["host", "at", "under"]
    variable = (placed.groupBy(*place, "segment").agg(F.sum("n").alias("n"))
                .groupBy(*place).agg(F.count("*").alias("values"), F.sum("n").alias("seen"))
                .where((F.col("values") >= VALUES) & (F.col("seen") < 2 * F.col("values")))
                .select(*place, F.lit(True).alias("variable")))
    wild = F.coalesce("variable", F.lit(False)) | F.col("segment").rlike("[0-9]")
    return (placed.join(variable, place, "left")
            .withColumn("segment", F.when(wild, "*").otherwise(F.col("segment")))
            .groupBy("host", "path").agg(F.sort_array(F.collect_list(F.struct("at", "segment"))).alias("parts"))
            .select("host", "path", F.array_join("parts.segment", "/").alias("template")))


def junk_label(html: Column) -> Column:
    """Whether a page's text is full of symbols; null for pages with few words."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words, symbols = F.regexp_count(text, F.lit(r"\S+")), F.regexp_count(text, F.lit(r"[#*$%|<>]"))
    return F.when(words >= LABEL_WORDS, symbols > LABEL_SYMBOLS * words)


def template_purity(labelled: DataFrame) -> DataFrame:
    """Smoothed share of bad labels by template, from rows of (host, template, labels, bad) counts.

    Branches that differ in their first fixed segment only are pooled if the
    branch's bad share lies within two standard errors of the pooled share.
    Templates without labels have no row: their neighbours say nothing about
    them.
    """
    per = (labelled.groupBy("host", "template").agg(F.sum("labels").alias("labels"), F.sum("bad").alias("bad"))
           .where("labels > 0"))
    per = per.withColumn("family", F.regexp_replace("template", r"^/[^/*]+/", "/*/"))
    families = per.groupBy("host", "family").agg(F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"))
    hosts = families.groupBy("host").agg(F.sum("all_labels").alias("host_labels"), F.sum("all_bad").alias("host_bad"))
    share = F.col("all_bad") / F.col("all_labels")
    error = F.sqrt((share * (1 - share) + 0.25 / F.col("all_labels")) / F.col("labels"))
    alike = F.abs(F.col("bad") / F.col("labels") - share) <= 2 * error
    prior = (F.col("host_bad") + PRIOR * PRIOR_WEIGHT) / (F.col("host_labels") + PRIOR_WEIGHT)
    bad, labels = (F.when(alike, F.col(f"all_{name}")).otherwise(F.col(name)) for name in ("bad", "labels"))
    return (per.join(families, ["host", "family"]).join(hosts, "host")
            .select("host", "template", ((bad + prior * PRIOR_WEIGHT) / (labels + PRIOR_WEIGHT)).alias("purity")))


def filter_urls(pages: DataFrame, bad: Column, rules: dict[str, str]) -> DataFrame:
    """Judge every url: page_id, host, path, rule, verdict, template and purity, one row per input row.

    ``bad`` labels a page by its columns and its ``host``, ``path`` and
    ``rule``: true, false or null for unlabelled.  A url that a rule fits gets
    the rule's verdict, the others that of their template.  ``purity`` is the
    template's share of bad labels, null without any.  Null and malformed urls
    have an empty host and path, and a template of their own.
    """
    host, path = url_parts(F.col("url"))
    judged = (pages.withColumns({"host": host, "path": path})
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .select("page_id", "host", "path", "rule", bad.alias("label")))
    work = WorkTables(pages.sparkSession)
    paths = work.save(judged.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("label").alias("labels"), F.count_if("label").alias("bad")), "url-paths")
    templates = work.save(path_templates(paths), "url-templates")
    purity = template_purity(paths.join(templates, ["host", "path"]))
    by_template = templates.join(purity, ["host", "template"], "left")
    verdict = F.when(F.col("purity") >= 0.5, "block").otherwise("allow")
    by_rule = F.create_map(*[F.lit(text) for rule in rules.items() for text in rule])
    return (judged.join(by_template, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(F.when(F.col("rule").isNotNull(), by_rule[F.col("rule")]), verdict).alias("verdict"),
                    "template", "purity"))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page of the folder, with its pages' texts as examples."""
    return filter_urls(read(spark, folder, "pages"), junk_label(F.col("html")), RULES)
