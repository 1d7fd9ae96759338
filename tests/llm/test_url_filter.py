"""Path templates learned from the texts of made-up pages, against a plain computation."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from kerbside.llm.url_filter import RULES, filter_page_urls, filter_urls, junk_label

JUNK, PLAIN = "<p>" + "buy*** " * 30 + "</p>", "<script>'###" + "#" * 99 + "'</script><p class='**'>" + "plain words " * 15 + "</p>"


def made_up_pages(seed):
    """Two hosts with the same overall share of junk, which depends on the section of the site."""
    rng, rows = random.Random(seed), []
    for host in ("a.example", "b.example"):
        for section, share in (("offers", 0.9), ("news", 0.05), ("help", 0.0)):
            rows += [(len(rows) + i, f"http://{host}/{section}/{section[0]}-{i}", JUNK if rng.random() < share else PLAIN)
                     for i in range(60)]
    return rows


def plain_purity(rows):
    """Smoothed bad share by host and section; sections of a host are pooled where they hardly differ."""
    labels = defaultdict(list)
    for _, url, html in rows:
        labels[tuple(url.split("/")[2:4])].append(html == JUNK)
    out = {}
    for (host, section), own in labels.items():
        pool = [label for (other, _), more in labels.items() if other == host for label in more]
        share = sum(pool) / len(pool)
        error = math.sqrt((share * (1 - share) + 0.25 / len(pool)) / len(own))
        used = pool if abs(sum(own) / len(own) - share) <= 2 * error else own
        out[host, section] = (sum(used) + 2 * (sum(pool) + 0.2) / (len(pool) + 2)) / (len(used) + 2)
    return out


def test_purity_matches_a_plain_computation(spark, tmp_path):
    rows = made_up_pages(1)
    pages = spark.createDataFrame([(*row, "x", "y") for row in rows], "page_id long, url string, html string, host string, label string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found, expected = filter_page_urls(spark, str(tmp_path)).collect(), plain_purity(rows)
    assert len(found) == len(rows)
    for r in found:
        section = r.path.split("/")[1]
        assert r.template == f"/{section}/*" and abs(r.purity - expected[r.host, section]) < 1e-9
        assert r.verdict == ("block" if section == "offers" else "allow")


def test_purity_predicts_hidden_labels_better_than_the_host_does(spark):
    rows = made_up_pages(2)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    hidden = F.col("page_id") % 3 == 0
    found = filter_urls(pages, F.when(~hidden, junk_label(F.col("html"))), RULES).where(hidden).collect()
    truth = {page_id: html == JUNK for page_id, _, html in rows}
    share = sum(truth.values()) / len(truth)
    by_template = sum((truth[r.page_id] - r.purity) ** 2 for r in found)
    assert len(found) == len(rows) // 3 and by_template < 0.5 * sum((truth[r.page_id] - share) ** 2 for r in found)


def test_empty_and_odd_pages(spark):
    schema = "page_id long, url string, html string"
    assert filter_urls(spark.createDataFrame([], schema), junk_label(F.col("html")), RULES).collect() == []
    odd = spark.createDataFrame([(None, None, None), (1, "", ""), (1, "http://a.example", JUNK), (1, "http://a.example", JUNK)], schema)
    rows = filter_urls(odd, junk_label(F.col("html")), RULES).collect()
    assert sorted((r.host, r.verdict) for r in rows) == [("", "allow"), ("", "allow"), ("a.example", "block"), ("a.example", "block")]
