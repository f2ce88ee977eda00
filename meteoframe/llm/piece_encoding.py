"""Splits text into the pieces of a SentencePiece model with the best total score, and back.

An Aho-Corasick automaton over all pieces reads the text once. At each byte, its output
links lead through all pieces that end there, longest first, and each may improve the
best score up to this place (Viterbi). Bytes that no piece covers become byte pieces.

Pieces have white space at their front only, so each word with the space before it is
split on its own. The distinct words of a chunk advance through the automaton side by
side in numpy.

The best total of the scores that the model file holds is what a unigram model asks for.
For a file made by pair merges, whose scores are the ranks of merges, it is a valid
split into the same pieces, which decodes to the same text, but not always the split
that replaying the merges gives.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.text_arrays import BYTE_BASE, BYTE_CODES, Texts, span_hashes, text_chunks
from meteoframe.sources.tables import read_table

SPACE = "▁"


#: Bytes of text whose distinct words are split at once, and of ids that are decoded at once.
#: A split takes some 50 times as much memory.
SPLIT_BYTES = 1 << 19


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def written_pieces(model: bytes) -> list[bytes]:
    """The bytes that each piece stands for; none for control pieces."""
    known = _processor(model)

    def written(i: int) -> bytes:
        if known.is_byte(i):
            return bytes([int(known.id_to_piece(i)[3:5], 16)])
        if known.is_control(i) or known.is_unknown(i) or known.is_unused(i):
            return b""
        return known.id_to_piece(i).replace(SPACE, " ").encode()

    return [written(i) for i in range(known.get_piece_size())]


class Pieces:
    """The pieces of a model and the automaton that finds them; node 0 is its start."""

    def __init__(self, model: bytes):
        known = _processor(model)
        self.byte_ids = np.full(256, known.unk_id(), np.int32)
        words: dict[bytes, tuple[int, float]] = {}
        for i, written in enumerate(written_pieces(model)):
            if known.is_byte(i):
                self.byte_ids[written[0]] = i
            elif written:
                words[written] = i, known.get_score(i)
        self.byte_score = min((s for _, s in words.values()), default=0.0) - 10
        #: Whether a word can be split without looking at the text around it.
        self.by_word = not any(b" " in w.lstrip(b" ") for w in words)
        self._link(words)

    def _link(self, words: dict[bytes, tuple[int, float]]) -> None:
        used = np.unique(np.frombuffer(b"".join(words) or b" ", np.uint8))
        self.codes = np.full(256, len(used), np.uint8)
        self.codes[used] = np.arange(len(used))
        children: list[dict[int, int]] = [{}]
        piece, score, length = [-1], [0.0], [0]
        for word, (i, value) in words.items():
            node = 0
            for code in self.codes[np.frombuffer(word, np.uint8)].tolist():
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                    piece.append(-1), score.append(0.0), length.append(0)
                node = children[node][code]
            piece[node], score[node], length[node] = i, value, len(word)
        n = len(children)
        self.goto = np.zeros((n, len(used) + 1), np.min_scalar_type(n))
        # ends: the longest piece that ends at a node, as a node; shorter: the next one after it.
        fail, ends, self.shorter = [0] * n, np.zeros(n, np.int32), np.zeros(n, np.int32)
        queue = [0]
        for node in queue:
            if node:
                self.goto[node] = self.goto[fail[node]]
                self.shorter[node] = ends[fail[node]]
                ends[node] = node if piece[node] >= 0 else ends[fail[node]]
            for code, child in children[node].items():
                fail[child] = int(self.goto[node, code]) if node else 0
                self.goto[node, code] = child
                queue.append(child)
        self.ends = ends
        self.piece, self.score, self.length = (np.array(x) for x in (piece, score, length))

    def split(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all spans, one after another, and the number of pieces of each."""
        lengths = ends - starts
        found = []
        scale = np.frexp(lengths)[1]
        for power in np.unique(scale).tolist():
            lane = np.flatnonzero(scale == power)
            lane = lane[np.argsort(-lengths[lane], kind="stable")]
            found.append(self._split_alike(data, starts[lane], lengths[lane], lane))
        lane, place, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return ids[np.lexsort((place, lane))], np.bincount(lane, minlength=len(starts))

    def _split_alike(self, data, starts, lengths, lane):
        steps, n = int(lengths[0]), len(starts)
        best = np.full((steps + 1, n), -np.inf)
        best[0] = 0
        last = np.zeros((steps + 1, n), np.int32)
        back = np.ones((steps + 1, n), np.uint16)
        state = np.zeros(n, np.int32)
        for step in range(steps):
            n = int(np.searchsorted(-lengths, -step, "left"))
            value = data[starts[:n] + step]
            state = self.goto[state[:n], self.codes[value]]
            best[step + 1, :n] = best[step, :n] + self.byte_score
            last[step + 1, :n] = self.byte_ids[value]
            node, at = self.ends[state], np.arange(n)
            while True:
                at, node = at[node > 0], node[node > 0]
                if not len(at):
                    break
                score = best[step + 1 - self.length[node], at] + self.score[node]
                better = score > best[step + 1, at]
                won, by = at[better], node[better]
                best[step + 1, won] = score[better]
                last[step + 1, won], back[step + 1, won] = self.piece[by], self.length[by]
                node = self.shorter[node]
        at, end, place, out = np.arange(len(starts)), lengths.copy(), 0, []
        while len(at):
            out.append((lane[at], np.full(len(at), -place), last[end, at]))
            end, place = end - back[end, at], place + 1
            at, end = at[end > 0], end[end > 0]
        return tuple(np.concatenate(x) for x in zip(*out))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, and the number of ids before each row."""
        data, cut = texts.data, np.zeros(len(texts.data), bool)
        if self.by_word:
            cut[1:] = (data[1:] == 32) & (data[:-1] != 32)
        cut[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        _, firsts, word = np.unique(span_hashes(BYTE_CODES[data], starts, ends, BYTE_BASE),
                                    return_index=True, return_inverse=True)
        ids, sizes = self.split(data, starts[firsts], ends[firsts])
        before, each = np.cumsum(sizes) - sizes, sizes[word]
        total = np.concatenate([[0], np.cumsum(each)])
        return (ids[np.arange(total[-1]) + np.repeat(before[word] - total[:-1], each)],
                total[np.searchsorted(starts, texts.offsets)])


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(name: str, folder: str | None = None) -> bytes:
    """A model file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the pieces of each text as little-endian unsigned 32-bit numbers, for its text.

    A space is put before each text, as the models expect, and the sign for a space that
    pieces use is read as one. An empty text has no pieces; null stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("ids")
    kept = [f for f in docs.schema.fields if f.name != text]
    spaced = F.when(F.col(text) == "", "").otherwise(F.concat(F.lit(" "), F.translate(text, SPACE, " ")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        for batch in batches:
            for first, texts in text_chunks(batch, text, max_bytes=SPLIT_BYTES):
                ids, before = pieces.encode(texts)
                raw, cuts = ids.astype("<u4").tobytes(), (4 * before).tolist()
                rows = batch.slice(first, len(texts))
                nulls = rows.column(text).is_null().to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [*rows.select([f.name for f in kept]).columns,
                     pa.array([None if n else raw[a:b] for n, a, b in zip(nulls, cuts, cuts[1:])], pa.binary())],
                    names=[*(f.name for f in kept), "ids"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "ids binary"])
    return docs.withColumn(text, spaced).mapInArrow(encode, schema)


def _parts(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``ids`` have about ``max_bytes``; a longer row is not cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for first, last in zip(edges, edges[1:]):
        yield batch.slice(first, last - first)


def decoded_batches(batches: Iterator[pa.RecordBatch], model: bytes, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with the text of their ``ids``, so that few texts are held at once."""
    written = written_pieces(model)
    for batch in batches:
        for part in _parts(batch, SPLIT_BYTES):
            texts = [None if ids is None else b"".join([written[i] for i in np.frombuffer(ids, "<u4").tolist()])[1:]
                     .decode("utf-8", "replace") for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[*part.schema.names, text])


def decode_pieces(encoded: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    encoded = encoded.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decoded_batches(batches, shared.value, text)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, `{text}` string")


def run_piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Number and checksum of every document's pieces, and whether they give its text back."""
    model = read_model("piece_bpe_32k.model")
    docs = read_table(spark, tables, "documents").select(
        "doc_id", F.xxhash64(F.translate("text", SPACE, " ")).alias("text_hash"), "text")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id", F.coalesce(F.length("ids") / 4, F.lit(0)).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"), (F.xxhash64("text") == F.col("text_hash")).alias("restored"))
