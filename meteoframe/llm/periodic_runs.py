"""Finds stretches of a text that repeat one phrase over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
identical) that no neighbouring word extends and that holds the phrase four times or more.
Runs are found by internal pattern matching. Blocks of 4, 8, 16, ... words start at every
half block. A suffix array puts all copies of a block side by side, and a wavelet tree over
it answers where the next copy starts. Inside a run, copies of a block follow each other at
a steady distance, the period. A candidate is then extended as far as it goes both ways.

The steps run in numpy for all documents of a chunk together; only words whose next three
also occur elsewhere enter the wavelet tree, so ordinary prose costs little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.repetition_rules import suffix_order
from meteoframe.llm.text_arrays import Texts, mix, text_chunks

#: A run has at least this many words, and its phrase at least this many times.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Blocks of 2**2 words find all periods up to 4.
FIRST_LEVEL = 2

MEASURES = {"n_words": "bigint", "runs": "array<struct<start:bigint,length:bigint,period:bigint>>",
            "collapsed": "string"}


class WaveletTree:
    """Numbers below ``2**bits``, dealt level by level by one bit, from the highest on."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            low = (values >> bit) & 1 == 0
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(low, out=before[1:])
            self.zeros.append(before)
            values = np.concatenate([values[low], values[~low]])

    def successor(self, first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number from ``least`` on at places ``first`` to ``last - 1``, or -1."""
        smaller = self._count_below(first, last, least)
        found = np.full(len(first), -1, np.int64)
        some = smaller < last - first
        found[some] = self._smallest(first[some], last[some], smaller[some])
        return found

    def _count_below(self, first: np.ndarray, last: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.where(limit >> self.bits > 0, last - first, 0)
        for bit, before in zip(range(self.bits - 1, -1, -1), self.zeros):
            low_first, low_last = before[first], before[last]
            right = (limit >> bit) & 1 == 1
            count = count + np.where(right & (limit >> self.bits == 0), low_last - low_first, 0)
            first = np.where(right, before[-1] + first - low_first, low_first)
            last = np.where(right, before[-1] + last - low_last, low_last)
        return count

    def _smallest(self, first: np.ndarray, last: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number with ``k`` smaller or equal ones before it in order."""
        value = np.zeros(len(first), np.int64)
        for bit, before in zip(range(self.bits - 1, -1, -1), self.zeros):
            low_first, low_last = before[first], before[last]
            right = k >= low_last - low_first
            k = np.where(right, k - (low_last - low_first), k)
            value += right.astype(np.int64) << bit
            first = np.where(right, before[-1] + first - low_first, low_first)
            last = np.where(right, before[-1] + last - low_last, low_last)
        return value


def _common_prefix(levels: list[np.ndarray], room: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many keys from ``a`` and from ``b`` on are the same, within their documents."""
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.minimum(room[a], room[b]) > common)
        same = levels[k][a[inside] + common[inside]] == levels[k][b[inside] + common[inside]]
        common[inside[same]] += 1 << k
    return common


def _common_suffix(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """How many keys before ``a`` and before ``b > a`` are the same, below ``2**level``."""
    common = np.zeros(len(a), np.int64)
    for k in range(level - 1, -1, -1):
        back = common + (1 << k)
        inside = np.flatnonzero(a >= back)
        same = levels[k][a[inside] - back[inside]] == levels[k][b[inside] - back[inside]]
        common[inside[same]] += 1 << k
    return common


def periodic_runs(keys: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``keys``, by start, then period.

    ``room[i]`` is the number of keys from i to the end of its document; keys of different
    documents differ.
    """
    none = np.zeros(0, np.int64)
    if len(keys) < MIN_WORDS:
        return none, none, none
    order, levels = suffix_order(keys, room)
    if len(levels) <= FIRST_LEVEL:
        return none, none, none
    # Places of the suffix array that share their first block with a neighbour.
    group = levels[FIRST_LEVEL][order]
    shared = np.bincount(group, minlength=len(keys))[group] > 1
    before = np.concatenate([[0], np.cumsum(shared)])
    tree = WaveletTree(order[shared])
    found = []
    for level in range(FIRST_LEVEL, len(levels)):
        width, step = 1 << level, 1 << (level - 1)
        size = np.bincount(levels[level], minlength=len(keys))
        block = np.arange(0, len(keys), step)
        block = block[(size[levels[level][block]] > 1) & (room[block] > width)]
        first = levels[level][block]
        period = tree.successor(before[first], before[first + size[first]], block + 1) - block
        near = (period > (0 if level == FIRST_LEVEL else step)) & (period <= width)
        block, period = block[near], period[near]
        length = period + _common_prefix(levels, room, block, block + period)
        # Only the first block of a run has less than half a block of it before it.
        long = length + step > MIN_REPEATS * period
        block, period, length = block[long], period[long], length[long]
        ahead = _common_suffix(levels, block, block + period, level)
        whole = (ahead < step) & (length + ahead >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
        found.append(np.stack([block - ahead, length + ahead, period])[:, whole])
    start, length, period = np.concatenate(found, axis=1)
    by_start = np.lexsort((period, start))
    return start[by_start], length[by_start], period[by_start]


def _joined_words(texts: Texts, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of each row, joined by one space, and the row offsets."""
    starts = texts.word_starts[kept]
    sizes = texts.word_ends[kept] - starts + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
    data = np.append(texts.data, np.uint8(32))[source]
    data[ends - 1] = 32
    words = np.concatenate([[0], np.cumsum(kept)])[texts.word_offsets]
    offsets = np.concatenate([[0], ends])[words]
    # The space after a row's last word goes.
    last = offsets[1:][words[1:] > words[:-1]] - 1
    stays = np.ones(len(data), bool)
    stays[last] = False
    return data[stays], offsets - np.concatenate([[0], np.cumsum(words[1:] > words[:-1])])


def _collapsed(texts: Texts) -> list[pa.Array]:
    rows = texts.word_rows()
    n = len(rows)
    room = texts.word_offsets[1:][rows] - np.arange(n)
    keys = mix(texts.word_hashes() + mix(rows.astype(np.uint64)))
    start, length, period = periodic_runs(keys, room)
    edges = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    data, offsets = _joined_words(texts, np.cumsum(edges[:n]) == 0)
    run_offsets = np.searchsorted(start, texts.word_offsets)
    run_offsets[-1] = len(start)
    inside = start - texts.word_offsets[:-1][rows[start]]
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (inside, length, period)],
                                      names=["start", "length", "period"])
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return [pa.array(np.diff(texts.word_offsets), pa.int64()),
            pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs), text.cast(pa.string())]


def with_periodic_runs(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``; columns of these names are replaced.

    ``runs`` lists start (word number from 0), length and period of each run, by start, then
    period. ``collapsed`` is the text without the words that a run repeats after its first
    phrase, joined by single spaces. Null and empty texts have no words, no runs and an empty
    ``collapsed``. Each row is judged by itself, so repeated rows get the same values.
    """
    docs = docs.drop(*(m for m in MEASURES if m != text))
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        *(f"{name} {kind}" for name, kind in MEASURES.items())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch, text):
                rows = batch.select([f.name for f in kept]).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, *_collapsed(texts)],
                                                 names=[*rows.schema.names, *MEASURES])

    return docs.mapInArrow(find, schema)


def strongest_run(runs: str = "runs") -> F.Column:
    """The run with the greatest exact length / period; of equal ones the first. Null without runs."""
    best = lambda top, run: F.when(
        top.isNull() | (run["length"] * top["period"] > top["length"] * run["period"]), run).otherwise(top)
    kind = "struct<start:bigint,length:bigint,period:bigint>"
    return F.aggregate(runs, F.lit(None).cast(kind), best)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and hashes of all runs and of what is left."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (with_periodic_runs(docs.select("doc_id", "text"), keep_text=False)
            .withColumn("top", strongest_run())
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", F.transform(listed, lambda line: F.concat(line, F.lit("\n")))), 256)
                    .alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
