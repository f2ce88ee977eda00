"""Stages of the corpus pipeline on small texts made up for these tests."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def test_one_row_of_each_similar_group_stays(spark):
    text = lambda name, changed=0: " ".join([f"{name}{i}" for i in range(60 - changed)] + ["new"] * changed)
    rows = [
        (1, text("a")), (1, text("a")), (2, text("a", 1)),
        (3, text("b")), (3, text("a", 2)),
        (None, text("c")), (None, text("c")), (None, text("c", 1)), (None, text("d")),
        (4, text("d")), (5, text("e")), (5, text("f")), (6, text("f")),
        (7, None), (7, None), (8, None), (9, ""),
    ]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string")
    kept = corpus_pipeline.similar_documents(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    of_c = [row for row in found if row[0] is None and row[1].startswith("c")]
    assert len(of_c) == 1
    assert found == Counter([(1, text("a")), (3, text("b")), of_c[0], (None, text("d")), (5, text("e")), (5, text("f")),
                             (7, None), (8, None), (9, "")])


CLASHING = ("kept", "n_lines", "n_words", "n_removed_lines", "n_removed_words", "row", "document", "n_chars")


def _documents(spark, texts: list) -> DataFrame:
    """Documents with further columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, *range(len(CLASHING))) for i, t in enumerate(texts)],
                                 ", ".join(["doc_id long, text string", *(f"{c} long" for c in CLASHING)]))


def _words(name: str, n: int, first: int = 0) -> str:
    return " ".join(f"{name}{i}" for i in range(first, first + n))


@pytest.mark.parametrize("stage, texts, want", [
    (corpus_pipeline.quality_rules, [_words("a", 60), "too short", None, "again and again " * 40], {0: _words("a", 60)}),
    (corpus_pipeline.line_runs, [_words("a", 12), "Title\n" + _words("a", 12), _words("a", 12), None],
     {0: _words("a", 12), 1: "Title", 3: None}),
    (corpus_pipeline.shared_passages, [_words("a", 60), _words("b", 5) + " " + _words("a", 60), _words("a", 55), ""],
     {0: _words("a", 60), 1: _words("b", 5) + " ", 3: ""})])
def test_a_stage_takes_effect_and_keeps_every_column(spark, stage, texts, want):
    docs = _documents(spark, texts)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert {i: r["text"] for i, r in rows.items()} == want
    for i, row in rows.items():
        assert [row[c] for c in CLASHING[:-1]] == list(range(len(CLASHING) - 1))
        assert row["n_chars"] in (len(CLASHING) - 1, None if want[i] is None else len(want[i]))
    assert stage(spark, docs.limit(0), "").collect() == []


def test_the_whole_pipeline_packs_each_passage_once(spark, scratch):
    texts = [_words("a", 80), _words("a", 80), _words("a", 79) + " new", _words("c", 70) + " " + _words("a", 60), "short",
             _words("d", 90, 5)]
    _documents(spark, texts).select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "line dedup", "similar documents", "substring dedup", "packing"]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == {0, 3, 5}
    _documents(spark, texts).select("doc_id", "text").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
