"""Packs tokenized documents into sequences of a fixed length with little padding.

A document longer than a sequence is first cut into full ones; the rest of it and
all shorter documents are placed by best-fit decreasing: longest first, each into
the open sequence with the least room that still takes it. A segment tree over the
amounts of room finds that sequence in a few steps.

Rests are dealt at random into groups of bounded size that are packed on their own.
A group leaves at most a few sequences with room at its end, so the padding stays
as low as if all were packed together, while no task sees more than one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import stored
from meteoframe.llm.text_arrays import text_chunks
from meteoframe.llm.token_ids import read_tokenizer, unit_encoder
from meteoframe.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Pieces that one task packs together, on average.
GROUP_PIECES = 50_000


class RoomTree:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes and returns a sequence with the least room of at least ``least``, and that room."""
        node = least + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece of ``1 .. capacity`` tokens."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        tree.put(found[0], found[1] - length)
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str,
                     text: str) -> DataFrame:
    """Each document's ids, an end id after them, cut into pieces of at most ``capacity`` ids."""
    kind = docs.schema[doc_id].dataType.simpleString()
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = unit_encoder(definition.value)
        for batch in batches:
            for first, texts in text_chunks(batch, "text"):
                ids, before = encode(texts)
                ids = np.insert(ids, before[1:], end_id).astype("<u4")
                before = before + np.arange(len(before))
                tokens = np.diff(before)
                pieces = -(-tokens // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, tokens[row] - start)
                raw, at = ids.tobytes(), 4 * (before[row] + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + row)), pa.array(start), pa.array(length),
                     pa.array(tokens[row]),
                     pa.array([raw[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document stands in the packed sequences.

    ``tokenizer`` is the content of a tokenizer file. The result has ``doc_id,
    start`` (ids of the document before the piece), ``length, doc_tokens`` (with the
    end id), ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    A sequence is its pieces in order of ``offset``, without gaps, and padding after
    them. A null or empty text is one piece that holds the end id alone; repeated
    rows are packed each for itself. Other columns of ``docs`` are not looked at.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, end_id, capacity, doc_id, text)
                    .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    rests = pieces.filter(F.col("length") < capacity)
    groups = max(1, -(-rests.count() // GROUP_PIECES))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(table["length"].to_numpy(), capacity)
        group = table["group"].to_numpy()
        return pa.table({"piece": table["piece"], "sequence_id": sequence * groups + group,
                         "offset": offset})

    placed = (rests.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInArrow(place, "piece long, sequence_id long, offset long"))
    # Sequences of rests are numbered from 0 up, full ones from -1 down.
    full = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("piece"), "offset": F.lit(0).cast("long")})
    return rests.join(placed, "piece").unionByName(full).drop("piece")


def run_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every piece of every document."""
    return pack_documents(read_table(spark, tables, "documents"), read_tokenizer("word_bpe_49k.json"), 1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
