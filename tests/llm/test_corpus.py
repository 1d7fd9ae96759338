"""Mixing, quality ranking, pieces, url filter and chat turns on small tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import chat_turns, pieces, url_filter
from kerbside.llm.pairwise_quality import FEATURES, fit_pairs, rank_quality
from kerbside.llm.source_mix import mix_sources, source_targets, take_mix, weigh_in_turn

from .rows import ODD, SCHEMA, documents, prose


def shared_out(sizes, weights, share, most):
    """Share by weight again and again until no target is above its cap."""
    targets, left, full = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set()
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(weights[s] for s in sizes if s not in full)
        for s in sizes:
            targets[s] += left * weights[s] / total if s not in full else 0
        left = sum(max(0, targets[s] - most * sizes[s]) for s in sizes)
        full |= {s for s in sizes if targets[s] >= most * sizes[s]}
        targets = {s: min(t, most * sizes[s]) for s, t in targets.items()}
    return targets


def test_targets_match_repeated_sharing(spark):
    for seed in range(4):
        rng = random.Random(seed)
        sizes = {f"s{i}": rng.choice([0, 3, 50, 400, 9000]) + 1 for i in range(7)}
        rows = weigh_in_turn(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2))
        weights = {r.source: r.weight for r in rows.collect()}
        found = {r.source: r.target for r in source_targets(rows, 1.5, 2.0).collect()}
        assert found == pytest.approx(shared_out(sizes, weights, 1.5, 2.0))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(0)
    docs = documents(spark, [*ODD, *(prose(i, rng.randint(1, 60)) for i in range(900))],
                     lambda i: [None, "a", "b", "c"][i % 4])
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    copies = {r.doc_id: r.copies for r in rows if r.copies}
    taken = take_mix(docs)
    assert taken.columns == docs.columns and {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()} == copies
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_quality_is_learned_from_pairs(spark):
    texts = [prose(i, 60) if i % 2 else "### ".join(prose(i, 60).split()) for i in range(80)] + ODD
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 50").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    rows = rank_quality(docs, labels).orderBy("doc_id").collect()
    assert [r.predicted for r in rows[50:80]] == [0, 1] * 15 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in rank_quality(docs, labels.limit(0)).collect()} == {0.3}


def test_quality_weights_count_every_pair(spark):
    rng = np.random.default_rng(1)
    good = np.arange(300) % 3 > 0
    x = rng.normal(size=(300, len(FEATURES))) + good[:, None] * np.linspace(0, 0.6, len(FEATURES))
    w = fit_pairs(spark.createDataFrame([(*map(float, row), bool(g)) for row, g in zip(x, good)], [*FEATURES, "good"]))
    apart = (x[good][:, None] - x[~good][None]).reshape(-1, len(FEATURES))
    gradient = 1e-3 * w - apart.T @ (1 / (1 + np.exp(apart @ w))) / len(apart)
    assert np.abs(gradient).max() < 1e-3 < np.abs(w).max()


@pytest.fixture(scope="module")
def codec():
    words = [" a", "a", "b", "ab", " ab", "abc", "c", "é", "bc", "  "]
    return pieces.PieceCodec([*map(str.encode, words), *[None] * 256], list(range(len(words), len(words) + 256)))


def best_score(codec, text):
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            ids = [i for i, piece in enumerate(codec.pieces) if piece == text[start:end]]
            ids += [codec.byte_ids[text[start]]] if end == start + 1 else []
            best[end] = max([best[end], *(best[start] + codec.score[i] for i in ids)])
    return best[-1]


def test_pieces_have_the_best_score_and_decode_to_the_text(codec):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "b", "c", "é", " ", "\n", "z", "▁"], k=rng.randint(0, 12))).encode() for _ in range(300)]
    ids, sizes = codec.encode(texts)
    assert codec.decode(ids, sizes) == texts
    for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert codec.score[own].sum() == pytest.approx(best_score(codec, b" " + text))


def test_encoded_documents_decode_to_their_texts(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, [*ODD, "Hello  world,\nthis is text."])
    encoded = pieces.encode_texts(docs, pieces.default_model())
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in encoded.collect())
    texts = {r.doc_id: r.text for r in pieces.decode_ids(encoded, pieces.default_model()).collect()}
    assert texts == {r.doc_id: r.text or "" for r in docs.collect()}


def test_url_parts_rules_and_templates(spark):
    urls = [None, "no scheme", "HTTP://Sub.Example.NET/en/1?q#f", "http://example.net/de", "http://x.example.com/de/1",
            "http://a.org/fr/x", "http://borg/fr/x", "http://anet/", "http://example.com?x=/de/"]
    urls += [f"http://s.example.com/{lang}/page-{i}" for i in range(9) for lang in ("en", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.filter_urls(pages, F.when(F.col("path").rlike("en/page-[0-4]"), True), url_filter.RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:9]] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de", "net/", "block"), ("x.example.com", "/de/1", "example.com/de/", "block"),
        ("a.org", "/fr/x", "org/fr/", "allow"), ("borg", "/fr/x", None, "allow"), ("anet", "/", None, "allow"),
        ("example.com", "", None, "allow")]
    assert {(r.template, r.verdict) for r in rows[9:] if r.path.startswith("/en")} == {("/en/*", "block")}


def test_templates_are_judged_by_their_own_labels(spark):
    urls = [f"http://spam.example.org/{part}/{i}" for part in ("fr", "en") for i in range(9)]
    urls += [f"http://shop.example.com/{part}/{i}" for part in ("ads", "help", "news") for i in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    label = F.when(F.col("path").startswith("/ads"), True).when(F.col("path").startswith("/help"), False)
    rows = url_filter.filter_urls(pages.where("page_id >= 18"), label, {"none.example/": "block"}).collect()
    assert {(r.template, r.verdict) for r in rows} == {("/ads/*", "block"), ("/help/*", "allow"), ("/news/*", "allow")}
    only_bad = url_filter.filter_urls(pages.where("page_id >= 18"), F.when(label, True), {"none.example/": "block"}).collect()
    assert {(r.template, r.verdict) for r in only_bad} == {("/ads/*", "block"), ("/help/*", "allow"), ("/news/*", "allow")}


def test_roles_are_recovered_without_markers(spark):
    turns = [(c, t, ["user", "assistant"][t % 2], ("What is it?" if t % 2 == 0 else prose(t, 30))) for c in range(40) for t in range(6)]
    turns += [(99, t, ["user", "assistant"][t % 2], ("Why?" if t % 2 == 0 else prose(t, 30))) for t in range(1200)]
    full = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    bare = full.withColumn("role", F.when(F.xxhash64("conv_id", "turn") % 3 == 0, F.col("role")))
    rows = chat_turns.format_turns(bare).collect()
    assert len(rows) == len(turns)
    assert np.mean([r.role == ["user", "assistant"][r.turn % 2] for r in rows]) > 0.98
    odd = spark.createDataFrame([(1, None, None, None), (1, 0, "Human", "Hi"), (1, 1, None, "Bot: yes"), (1, 1, None, "Bot: yes")], full.schema)
    rendered = {r.rendered for r in chat_turns.format_turns(odd).collect()}
    assert {"<|im_start|>user\nHi<|im_end|>", "<|im_start|>assistant\nyes<|im_end|>"} <= rendered
    assert chat_turns.format_turns(full.limit(0)).collect() == []


def test_roles_follow_from_the_whole_conversation(spark, monkeypatch):
    """Made-up turns that look alike; only the first one of the long conversations has a marker."""
    monkeypatch.setattr("kerbside.llm.chat_turns.BLOCK", 300)
    speakers = ["user", "assistant"]
    turns = [(c, t, speakers[t % 2], f"line {t:04}") for c in range(200) for t in range(6)]
    turns += [(500, t, None if t else "user", f"line {t:04}") for t in range(1501)]
    turns += [((1 << 60) + 1, None, None if t else "user", f"line {t:04}") for t in range(40)]
    turns += [((1 << 60) + 2, t - 3, None if t else "user", f"line {t:04}") for t in range(6)]
    turns += [(None, 4, "assistant", "alone"), (None, None, "user", "alone too")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    rows = chat_turns.format_turns(table).collect()
    assert len(rows) == len(turns)
    for r in rows:
        if r.conv_id is None:
            assert r.role == r.marker_role
        else:
            assert r.role == speakers[int(r.rendered.split("line ")[1][:4]) % 2], r
