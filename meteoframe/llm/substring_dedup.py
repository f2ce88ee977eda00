"""Removes passages that a document shares with an earlier one, found through fixed blocks.

Every document is cut into non-overlapping blocks of ``window // 2`` words. Any
passage of ``window`` words contains a whole block of each document it is in, so
probing the blocks with every rolling window of that length finds all shared
passages. The hits are then extended: every ``window``-word passage around a hit
is compared by its exact words (a 96-bit hash of them), and what is left of
overlapping passages forms the maximal repeats.

The index of blocks reaches the tasks as two Bloom filters of bounded size, one of
all blocks and one of blocks that occur twice: a block always finds itself, so in
its own place only the second counts. The filters only decide what is compared. If
they fill up, more is compared, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import bit_filter
from meteoframe.llm.tables import shuffle_partitions, stored
from meteoframe.llm.text_arrays import Texts, text_chunks, window_hashes
from meteoframe.sources.tables import read_table

#: Words of a passage that counts as shared.
WINDOW_WORDS = 50
#: Largest filter, as a power of two of bits: 32 MB for each of the two.
MAX_FILTER_BITS = 28
#: Bits that a filter has for each block, while that is within the largest size.
BITS_PER_BLOCK = 24

#: Words of all documents for each group that found passages are compared in. A passage
#: starts at a word, so this bounds a group's size however much text there is.
GROUP_WORDS = 4_000_000

SECOND_BASE = 0xA24BAED4963EE407
FIRST_ID = -(1 << 63)


def _grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the positions where it stands."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cuts) if len(keys) else ():
        yield int(keys[part[0]]), part


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _block_filters(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray, int, int, int]:
    """Bits of the filters of all blocks and of repeated ones, the powers of two of their layout,
    and the number of blocks."""
    segment_bits = (4 * shuffle_partitions(docs) - 1).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, texts in text_chunks(batch, text):
                starts = texts.window_starts(width)
                starts = starts[(starts - texts.word_offsets[texts.word_rows()[starts]]) % width == 0]
                found, counts = np.unique(window_hashes(texts.word_hashes(), starts, width),
                                          return_counts=True)
                again = counts > 1
                rows += [(segment, len(part), found[part].tobytes(), found[part][again[part]].tobytes())
                         for segment, part in _grouped(bit_filter.segment_of(found, segment_bits))]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("segment", "n", "found", "again"), row)) for row in rows],
                schema=pa.schema([("segment", pa.int32()), ("n", pa.int64()), ("found", pa.binary()),
                                  ("again", pa.binary())]))

    index = stored(docs.select(text).mapInArrow(blocks, "segment int, n long, found binary, again binary"),
                   "blocks")
    n = index.agg(F.sum("n")).first()[0] or 0
    size_bits = max(10, min(MAX_FILTER_BITS, (BITS_PER_BLOCK * n).bit_length()) - segment_bits)

    def bits(table: pa.Table) -> pa.Table:
        found, counts = np.unique(_joined(table["found"], np.uint64), return_counts=True)
        again = np.concatenate([found[counts > 1], _joined(table["again"], np.uint64)])
        return pa.table({"segment": table["segment"][:1],
                         "found": [bit_filter.segment_bytes(found, size_bits)],
                         "again": [bit_filter.segment_bytes(again, size_bits)]})

    filters = np.zeros((2, 1 << (segment_bits + size_bits - 3)), np.uint8)
    size = 1 << (size_bits - 3)
    for row in index.groupBy("segment").applyInArrow(bits, "segment int, found binary, again binary").toLocalIterator():
        for bits_of, part in zip(filters, (row["found"], row["again"])):
            bits_of[row["segment"] * size:][:size] = np.frombuffer(part, np.uint8)
    return filters[0], filters[1], segment_bits, size_bits, n


def _suspects(texts: Texts, words: np.ndarray, window: int, filters: tuple) -> np.ndarray:
    """First words of the passages that contain a hit."""
    found, again, segment_bits, size_bits = filters
    width = window // 2
    starts = texts.window_starts(width)
    if not len(starts):
        return starts
    hashes = window_hashes(words, starts, width)
    own = (starts - texts.word_offsets[texts.word_rows()[starts]]) % width == 0
    hit = np.zeros(len(words) + 1, np.int64)
    for bits, asked in ((found, ~own), (again, own)):
        hit[1 + starts[asked]] = bit_filter.contains(bits, hashes[asked], segment_bits, size_bits)
    hits_before = np.cumsum(hit)
    passages = texts.window_starts(window)
    return passages[hits_before[passages + window - width + 1] > hits_before[passages]]


def _later_copies(doc_ids: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """Whether an equal hash stands beside a smaller document id."""
    order = np.lexsort((doc_ids, *hashes))
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for h in hashes:
        fresh[1:] |= h[order][1:] != h[order][:-1]
    smallest = doc_ids[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    later = np.empty(len(order), bool)
    later[order] = doc_ids[order] > smallest
    return later


PASSAGES = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()),
                      *((name, pa.binary()) for name in ("docs", "keys", "row", "start", "h1", "h2"))])


def later_passages(docs: DataFrame, window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Passages that also start in a document with a smaller id.

    ``docs`` has ``_doc`` (long) and ``_key`` (long) that name a row. The result has
    them and ``starts``, the 32-bit word numbers at which such passages start. Within a chunk of rows, a passage is sent on only for the
    smallest document that has it; the others are decided there, so a passage of
    very many documents does not meet in one task.
    """
    found, again, segment_bits, size_bits, blocks = _block_filters(docs, text, window // 2)
    filters = docs.sparkSession.sparkContext.broadcast((found, again))
    buckets = max(shuffle_partitions(docs), blocks * (window // 2) // GROUP_WORDS)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_doc", "_key"))
            for first, texts in text_chunks(batch, text):
                words = texts.word_hashes()
                starts = _suspects(texts, words, window, (*filters.value, segment_bits, size_bits))
                if not len(starts):
                    continue
                rows = texts.word_rows()[starts]
                h1 = window_hashes(words, starts, window)
                h2 = (window_hashes(words, starts, window, SECOND_BASE) >> np.uint64(32)).astype(np.uint32)
                at = (starts - texts.word_offsets[rows]).astype(np.uint32)
                known = _later_copies(ids[first + rows], h1, h2)
                bucket = np.where(known, rows, (h1 % np.uint64(buckets)).astype(np.int64)) % buckets
                out = []
                for key, part in _grouped(2 * bucket + known):
                    own, row = np.unique(rows[part], return_inverse=True)
                    hashes = [b"", b""] if key & 1 else [h1[part].tobytes(), h2[part].tobytes()]
                    out.append([key >> 1, bool(key & 1), ids[first + own].tobytes(), keys[first + own].tobytes(),
                                row.astype(np.uint32).tobytes(), at[part].tobytes(), *hashes])
                yield pa.RecordBatch.from_pylist([dict(zip(PASSAGES.names, x)) for x in out], schema=PASSAGES)

    def resolve(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        counts = np.cumsum([0, *(len(p["docs"]) // 8 for p in parts)])
        blob = lambda name, kind, of=parts: np.frombuffer(b"".join(p[name] for p in of), kind)
        ids, keys = blob("docs", np.int64), blob("keys", np.int64)
        rows = np.concatenate([np.frombuffer(p["row"], np.uint32) + n for p, n in zip(parts, counts)])
        at = blob("start", np.uint32)
        known = np.repeat([p["known"] for p in parts], [len(p["row"]) // 4 for p in parts])
        later = known.copy()
        later[~known] = _later_copies(ids[rows[~known]], blob("h1", np.uint64), blob("h2", np.uint32))
        rows, at = rows[later], at[later]
        target = keys[rows] % buckets
        parts = list(_grouped(target))
        return pa.table({"target": pa.array([t for t, _ in parts], pa.int64()),
                         **{name: pa.array([values[part].tobytes() for _, part in parts], pa.binary())
                            for name, values in (("docs", ids[rows]), ("keys", keys[rows]), ("at", at))}})

    def gather(table: pa.Table) -> pa.Table:
        ids, keys, at = (_joined(table[c], kind) for c, kind in
                         (("docs", np.int64), ("keys", np.int64), ("at", np.uint32)))
        order = np.lexsort((keys, ids))
        ids, keys, at = ids[order], keys[order], at[order]
        cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])) + 1
        first = np.concatenate([[0], cuts])
        return pa.table({"_doc": ids[first], "_key": keys[first],
                         "starts": pa.array([part.tobytes() for part in np.split(at, cuts)], pa.binary())})

    # Found passages travel packed, both to the tasks that compare them and back to
    # their documents, so the number of rows does not depend on their number.
    return (docs.select("_doc", "_key", text)
            .mapInArrow(passages, "bucket int, known boolean, docs binary, keys binary, row binary, "
                                  "start binary, h1 binary, h2 binary")
            .groupBy("bucket").applyInArrow(resolve, "target long, docs binary, keys binary, at binary")
            .groupBy("target").applyInArrow(gather, "_doc long, _key long, starts binary"))


def drop_shared_passages(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` without the words of passages that start in a document with a smaller id.

    A passage is ``window`` consecutive words of one document; all are judged on
    the text as given. Adds ``n_words`` (before) and ``n_removed_words``, replacing
    columns of these names. A removed word goes with the white space after it; texts
    without one stay as they are, and null stays null, with 0 words. ``doc_id`` is an
    integer; null counts as the smallest. Rows that share it are never earlier than
    one another.
    """
    docs = docs.drop("n_words", "n_removed_words")
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("rest"),
        F.col(text).alias("text"), F.xxhash64(text).alias("_key"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST_ID)).alias("_doc"))
    found = later_passages(keyed, window)
    joined = keyed.join(found, ["_doc", "_key"], "left").select("rest", "text", "starts")
    rest_type = joined.schema["rest"].dataType.simpleString()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("starts").to_pylist()
            for first, texts in text_chunks(batch, "text"):
                n = len(texts.word_starts)
                edges = np.zeros(n + 1, np.int64)
                for row in range(len(texts)):
                    if starts[first + row]:
                        at = np.frombuffer(starts[first + row], np.uint32) + texts.word_offsets[row]
                        edges[at] += 1
                        edges[at + window] -= 1
                gone = np.cumsum(edges)[:n] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[texts.word_offsets])
                ends = np.append(texts.word_starts[1:], len(texts.data))[:n]
                ends = np.minimum(ends, texts.offsets[1:][texts.word_rows()])
                cut = np.zeros(len(texts.data) + 1, np.int8)
                np.add.at(cut, texts.word_starts[gone], 1)
                np.add.at(cut, ends[gone], -1)
                stays = np.cumsum(cut, dtype=np.int8)[:-1] == 0
                offsets = np.concatenate([[0], np.cumsum(stays)])[texts.offsets]
                rows = batch.slice(first, len(texts))
                new = pa.LargeStringArray.from_buffers(
                    len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[stays]))
                nulls = pa.array(np.asarray(rows.column("text").is_null()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("rest"), pa.compute.if_else(nulls, None, new).cast(pa.string()),
                     pa.array(np.diff(texts.word_offsets), pa.int64()), pa.array(removed, pa.int64())],
                    names=["rest", "text", "n_words", "n_removed_words"])

    columns = [F.col("text").alias(text) if c == text else F.col(f"rest.`{c}`") for c in docs.columns]
    return (joined.mapInArrow(rewrite, f"rest {rest_type}, text string, n_words long, n_removed_words long")
            .select(*columns, "n_words", "n_removed_words"))


def run_substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many of them go, and the hash of those that stay."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return drop_shared_passages(docs).select(
        "doc_id", "n_words", F.col("n_removed_words").alias("n_removed"), F.sha2(words, 256).alias("kept_sha256"))
