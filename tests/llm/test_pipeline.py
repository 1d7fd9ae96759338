"""The corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

from .rows import ODD, prose


def save_tables(spark, folder, texts):
    """Documents with a row repeated in full and columns whose names the stages might use; good texts are long."""
    rows = [(i, text, f"s{i % 2}", "x", "y", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[-1:]], "doc_id long, text string, source string, text_digest string, "
                                                      "dropped string, copies int")
    labels = [(i, int(len(text or "") > 100 and "###" not in text), 0) for i, text in enumerate(texts)]
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_every_stage_takes_effect(spark, tmp_path):
    good = [prose(i, 80) for i in range(40)]
    near = " ".join([*good[0].split()[:-1], "changed"])
    bad = ["### ".join(prose(i, 80).split()) for i in range(100, 140)]
    texts = [*ODD, *good, *(text.upper() for text in good[:5]), near, *bad]
    docs = save_tables(spark, str(tmp_path), texts)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "source", "text_digest", "dropped", "copies"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    scored, once, classes, mixed = kept
    first = len(ODD)
    assert set(range(first, first + 46)) <= set(scored) and not [i for i in scored if i >= first + 46]
    assert [i for i in range(first, first + 46) if i not in once] == list(range(first, first + 5))
    assert len([i for i in (first + 40, first + 45) if i in classes]) == 1 and len(classes) == len(once) - 1
    assert set(mixed) <= set(classes)


def test_runs_twice_on_a_table_with_odd_rows_and_on_an_empty_one(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    save_tables(spark, f"{tmp_path}/odd", ODD + [prose(i, 80) for i in range(9)])
    runs = [sorted(map(tuple, corpus_pipeline.run(spark, f"{tmp_path}/odd").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]
    save_tables(spark, f"{tmp_path}/one", ["x"])
    for table in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/one/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
