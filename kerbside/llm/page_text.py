"""Main text of web pages: what the templates of their site repeat is taken out.

Every element's content is hashed, the hashes are counted over the pages of a
host, and elements that recur on many of its pages are deleted.  Menus, adverts
and the like that don't recur, as on hosts with few pages, go by their tags and
class names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import WorkTables
from .page_outline import Outline
from .tables import BROADCAST_ROWS, join_groups, read
from .url_filter import url_parts

#: A template is on so many pages of its host, and on this share of them.
PAGES, SHARE = 3, 0.02

#: The same for frames within an article.
INNER_PAGES, INNER_SHARE = 10, 0.5


def page_subtrees(pages: DataFrame) -> DataFrame:
    """host, a digest of the page and the hashes of its elements' contents."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [list(Outline(html.as_py() or "").subtrees()) if host.as_py() else []
                   for host, html in zip(batch.column(0), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own, pa.list_(pa.int64()))],
                                             names=["host", "page", "subtrees"])

    return (pages.select("host", F.xxhash64("html").alias("page"), "html")
            .mapInArrow(hashes, "host string, page long, subtrees array<long>"))


def site_templates(pages: DataFrame, work: WorkTables) -> DataFrame:
    """host, templates (hashes of recurring elements, maybe none) and size, its number of rows.

    Equal pages count once.  The shares bound a host's templates: there are at
    most 1/SHARE times as many as elements on its average page.
    """
    found = work.save(page_subtrees(pages), "page-subtrees")
    sizes = (found.groupBy("host", "page").agg(F.count("*").alias("rows"))
             .groupBy("host").agg(F.count("*").alias("pages"), F.sum("rows").alias("size")))
    seen = (found.dropDuplicates(["host", "page"]).select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= PAGES))
    inner = F.col("subtree") % 2 == 0
    often = F.when(inner, (F.col("n") >= INNER_PAGES) & (F.col("n") > INNER_SHARE * F.col("pages"))).otherwise(
        F.col("n") >= SHARE * F.col("pages"))
    templates = seen.join(sizes, "host").where(often).groupBy("host").agg(F.collect_list("subtree").alias("templates"))
    return work.save(sizes.join(templates, "host", "left").select("host", "templates", "size"), "site-templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of (page_id, url, html).

    Returns page_id, url, text and n_chars (its code points), one row per input
    row.  Blocks are joined by an empty line; white space within a block becomes
    one space.  Null and empty pages have an empty text.  Pages without a host
    belong to no site, so that only tags and class names count there.
    """
    work = WorkTables(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    pages = pages.withColumn("host", F.coalesce("host", F.lit("")))
    sites = site_templates(pages, work)
    work.drop("page-subtrees")
    few = (sites.agg(F.sum(F.greatest(F.size("templates"), F.lit(1)))).first()[0] or 0) <= BROADCAST_ROWS
    placed = pages.join(F.broadcast(sites.drop("size")), "host", "left") if few else join_groups(pages, sites, "host")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [Outline(html.as_py() or "").main_text(frozenset(templates.as_py() or ()))
                   for html, templates in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own, pa.string()), pa.array([len(text) for text in own], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return (placed.select("page_id", "url", "html", "templates")
            .mapInArrow(texts, "page_id long, url string, text string, n_chars long"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_text(read(spark, folder, "pages"))
