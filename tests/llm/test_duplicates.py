"""Exact copies and near duplicates against direct comparisons of all texts."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.exact_copies import find_copies
from kerbside.llm.ngram_join import SHORT, clusters_on_paths, join_similar, likely_clusters, runs_for, text_paths
from kerbside.llm.shingles import roots, similar_sets
from kerbside.llm.tables import without_rows
from kerbside.session import WorkTables

from .rows import ODD, SCHEMA, documents, prose


def lower(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def expected_copies(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text)].append(i)
    return {i: (max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for i in own}


def test_exact_copies_in_chunks(spark):
    texts = [*ODD, "Same TEXT here", "same text here", "SAME text hère", "same text HÈRE", prose(1, 60), prose(1, 60).upper()]
    for size in (7, 1 << 20):
        found = {r.doc_id: tuple(r)[1:] for r in find_copies(documents(spark, texts), size=size).collect()}
        assert found == expected_copies(texts)


def test_equal_fingerprints_of_different_texts_are_told_apart(spark):
    texts = ["abcd", "abce", "abcf", "abcd", "wxyz", "WXYZ"]
    found = {r.doc_id: tuple(r)[1:] for r in find_copies(documents(spark, texts), primes=(2, 3)).collect()}
    assert found == expected_copies(texts)


def shingle_set(text):
    words = (text or "").lower().translate({ord(c): None for c in string.punctuation}).encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_classes(texts):
    sets, links = [shingle_set(text) for text in texts], defaultdict(set)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
    out = {}
    for start in range(len(texts)):
        reached, edge = {start}, {start}
        while edge:
            edge = set().union(*(links[i] for i in edge)) - reached
            reached |= edge
        out[start] = (min(reached), len(links[start]))
    return out


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(3), list(ODD)
    for family in range(12):
        words = prose(family, rng.choice([8, 40, 300])).split()
        for _ in range(rng.randint(1, 9)):
            own = list(words)
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own).capitalize() + rng.choice(["", ".", "!"]))
    found = {r.doc_id: (r.class_id, r.links) for r in join_similar(documents(spark, texts)).collect()}
    assert found == expected_classes(texts)


def test_pairs_on_longer_paths_are_found(spark, monkeypatch):
    """Pairs of just the wanted similarity that share a passage with all other texts; every cluster is split again."""
    monkeypatch.setattr("kerbside.llm.ngram_join.BLOCK", 1)
    monkeypatch.setattr("kerbside.llm.ngram_join.ALIKE", 9)
    passage, texts = prose(0, 30), []
    for pair in range(600):
        own = prose(pair + 1, 160).split()
        texts += [" ".join([passage, *own[:end]]) for end in (123, 160)]
    sets = [shingle_set(text) for text in texts[:2]]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.81
    docs, work = documents(spark, texts), WorkTables(spark)
    paths = work.save(text_paths(docs, runs_for(0.9999, 0.8, SHORT), SHORT, 5, 5), "paths").select("doc_id", "paths")
    clusters = {r.doc_id: r.cluster for r in likely_clusters(docs, paths, 5, 0.8, 0.9999, 6, work).collect()}
    assert "longer-paths" in work.paths
    assert [i for i in range(0, len(texts), 2) if clusters.get(i, -1) != clusters.get(i + 1)] == []


def test_texts_that_share_a_template_stay_apart(spark, monkeypatch):
    """Pages of one site share half of their words; clusters stay small, and near copies among them are found."""
    monkeypatch.setattr("kerbside.llm.ngram_join.BLOCK", 300)
    template = prose(0, 100)
    texts = [f"{template} {prose(page + 1, 100)}" for page in range(1500)]
    texts += [text + " end" for text in texts[:40]]
    docs, work = documents(spark, texts), WorkTables(spark)
    paths = work.save(text_paths(docs, runs_for(0.9999, 0.8, SHORT), SHORT, 5, 5), "paths").select("doc_id", "paths")
    at_first = clusters_on_paths(paths, work, "first").groupBy("cluster").count().agg(F.max("count")).first()[0]
    clusters = {r.doc_id: r.cluster for r in likely_clusters(docs, paths, 5, 0.8, 0.9999, 6, work).collect()}
    assert at_first > 500 and max(Counter(clusters.values()).values()) < 30
    assert all(clusters[page] == clusters[1500 + page] for page in range(40))


def test_repeated_rows_link_once(spark):
    words = prose(3, 80)
    docs = documents(spark, [words, words + " more", words + " other"])
    found = join_similar(docs.unionByName(docs)).collect()
    assert sorted(tuple(r) for r in found) == [(0, 0, 2, 0), (1, 0, 2, 0), (2, 0, 2, 0)]


def test_clusters_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("kerbside.llm.ngram_join.BLOCK", 7)
    words = prose(5, 200).split()
    texts = [" ".join([*words[:i * 4], f"new{i}", *words[i * 4 + 1:]]) for i in range(30)]
    found = {r.doc_id: (r.class_id, r.links) for r in join_similar(documents(spark, texts)).collect()}
    assert found == expected_classes(texts)


def test_similar_sets_with_frequent_and_rare_members(monkeypatch):
    monkeypatch.setattr("kerbside.llm.shingles.FREQUENT", 3)
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 12, 10)).astype(np.int32) for _ in range(40)]
    direct = [[i != j and len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for j, b in enumerate(sets)]
              for i, a in enumerate(sets)]
    assert similar_sets(sets, 0.8).tolist() == direct
    chain = np.zeros((5, 5), bool)
    for a, b in ((1, 3), (3, 4)):
        chain[a, b] = chain[b, a] = True
    assert roots(chain).tolist() == [0, 1, 2, 1, 1]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges, WorkTables(spark)).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_copies(empty).collect() == [] and join_similar(empty).collect() == []
    docs = documents(spark, ["one two", "one two", "three"])
    twice = docs.unionByName(docs)
    kept = without_rows(twice, find_copies(twice), ~F.col("kept"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_only_rows_repeated_in_full_are_dropped(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    decided = spark.createDataFrame([(1, False), (2, True), (2, False), (3, True)], "doc_id long, gone boolean")
    kept = without_rows(docs, decided, F.col("gone")).collect()
    assert sorted(r.text for r in kept) == ["a", "b", "c", "d", "e"]
