"""Scores the quality of a text by the labels of the documents most like it.

Half of a document's terms tell how it is written: triples of neighbouring characters in
which letters stand only for their case and digits for a digit, and a word triple that the
text repeats. The other half are its words. The term counts of labelled documents, weighted
by rarity, are reduced to their main directions (latent semantic analysis). Every document is
then compared with all labelled ones by blocked cosine products, and the nearest vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import stored
from meteoframe.llm.text_arrays import Texts, mix, text_chunks, window_hashes
from meteoframe.operators.rank import top_ranked
from meteoframe.sources.tables import read_table

#: Labelled documents per label value that the model learns from.
SAMPLE_PER_LABEL = 2000
DIRECTIONS, NEIGHBOURS = 64, 15
#: Columns that the terms of each half are hashed to.
SHAPE_TERMS, WORD_TERMS = 1024, 1024
TERMS = SHAPE_TERMS + WORD_TERMS
#: Documents whose terms are counted, and compared with the labelled ones, at once.
BLOCK_ROWS = 512

SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[48:58], SHAPES[65:91], SHAPES[97:123], SHAPES[128:] = 48, 65, 97, 97


def term_counts(texts: Texts) -> Iterator[np.ndarray]:
    """Damped counts of the terms, a row per text, in blocks of ``BLOCK_ROWS`` texts."""
    n = len(texts)
    shape = SHAPES[texts.data].astype(np.uint64)
    triples = shape[:-2] << np.uint64(16) | shape[1:-1] << np.uint64(8) | shape[2:]
    row = np.repeat(np.arange(n), np.diff(texts.offsets))
    inside = row[:-2] == row[2:]
    words = texts.word_hashes()
    starts = texts.window_starts(3)
    windows = mix(window_hashes(words, starts, 3) + texts.word_rows()[starts].astype(np.uint64))
    again = np.ones(len(starts), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    column = lambda hashes, columns: (mix(hashes) % np.uint64(columns)).astype(np.int64)
    # Terms as (row, column), in the order of rows.
    kinds = [(row[:-2][inside], column(triples[inside], SHAPE_TERMS - 1)),
             (texts.word_rows()[starts[again]], np.full(int(again.sum()), SHAPE_TERMS - 1)),
             (texts.word_rows(), SHAPE_TERMS + column(words, WORD_TERMS))]
    for first in range(0, n, BLOCK_ROWS):
        size = min(BLOCK_ROWS, n - first)
        counts = np.zeros(size * TERMS, np.int64)
        for rows, columns in kinds:
            a, b = np.searchsorted(rows, [first, first + size])
            counts += np.bincount((rows[a:b] - first) * TERMS + columns[a:b], minlength=size * TERMS)
        yield np.log1p(counts.reshape(size, TERMS)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class NeighbourModel:
    """Weights and directions of terms, and the vectors and labels of known documents."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = _unit(counts * self.weights)
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        self.directions = directions[:, ::-1][:, :DIRECTIONS].astype(np.float32)
        self.vectors = _unit(weighted @ self.directions)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest; without terms, the share in the sample."""
        out = np.full(len(counts), self.prior)
        k = min(NEIGHBOURS, len(self.labels))
        if k:
            similar = _unit(_unit(counts * self.weights) @ self.directions) @ self.vectors.T
            nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(similar, nearest, 1), 0).astype(np.float64)
            total = weight.sum(1)
            voted = total > 0
            out[voted] = (weight * self.labels[nearest]).sum(1)[voted] / total[voted]
        return np.clip(out, 0, 1)


def fit_neighbour_model(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id",
                        text: str = "text", per_label: int = SAMPLE_PER_LABEL) -> NeighbourModel:
    """A model of up to ``per_label`` documents of each value (0 or 1), chosen by a hash of their id.

    A document with several labels counts for the more frequent one, 1 if tied.
    """
    known = labels.filter(F.col(label).isNotNull()).groupBy(doc_id).agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    chosen = top_ranked(known, ["label"], [F.xxhash64(doc_id), F.col(doc_id)], per_label).select(doc_id, "label")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, len(texts)),
                     pa.array([c.tobytes() for block in term_counts(texts) for c in block], pa.binary())],
                    names=["label", "counts"])

    # At most two times ``per_label`` rows are sent to every task.
    sample = docs.join(F.broadcast(stored(chosen, "labelled")), doc_id).select("label", F.col(text).alias("text"))
    rows = sample.mapInArrow(counts, "label int, counts binary").collect()
    # In a fixed order, so equally near documents are chosen alike however the rows were dealt.
    rows.sort(key=lambda r: (r["label"], r["counts"]))
    matrix = np.frombuffer(b"".join(r["counts"] for r in rows), np.float32).reshape(-1, TERMS)
    return NeighbourModel(matrix, np.array([r["label"] for r in rows], np.int64))


def with_quality(docs: DataFrame, model: NeighbourModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, which is 1 from 0.5 on.

    Columns of these names are replaced. Null and empty texts get the share of label 1
    in the sample. Each row is judged by itself, so repeated rows get the same score.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch, text):
                score = np.concatenate([shared.value.scores(block) for block in term_counts(texts)])
                rows = batch.select([f.name for f in kept]).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    names=[*rows.schema.names, "score", "predicted"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double, predicted int"])
    return docs.mapInArrow(predict, schema)


def run_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document; labels of a third of them are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = read_table(spark, tables, "labels").filter(~held_out)
    return with_quality(docs, fit_neighbour_model(docs, labels, "quality"))
