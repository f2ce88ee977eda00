"""Quality rules on repetition: a suffix array per document finds what it repeats.

All suffixes (by word) of a document are sorted by prefix doubling. Neighbours
in that order share a longest common prefix; the intervals of neighbours that
share at least ``min_repeat`` words are the document's maximal repeated
substrings. A document is rejected if the union of their spans covers too much
of it, or if a single repeat is too long, besides two base rules on its length
and on repeated three-word windows.

The sort runs for the documents of a chunk together: each word is keyed by its
document and its text, so suffixes of different documents never tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.text_arrays import BYTE_BASE, BYTE_CODES, Texts, mix, span_hashes, text_chunks
from meteoframe.sources.tables import read_table

#: Words that a repeated substring must have to count as one.
MIN_REPEAT_WORDS = 10
#: Largest share of a document's words that repeated substrings may cover.
MAX_COVERED = 0.3
#: Longest substring, in words, that a document may hold twice.
MAX_REPEAT_WORDS = 100
#: A document needs this many words, and at most this share of repeated three-word windows.
MIN_WORDS, MAX_WINDOW_SHARE = 50, 0.5

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_covered_words", "longest_repeat")


def suffix_order(keys: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``keys`` by prefix doubling, and the ranks after each doubling.

    ``room[i]`` is the number of keys from i to the end of its document.
    ``levels[k]`` gives equal numbers to suffixes that share 2**k keys. Only
    suffixes that still tie are sorted again, so text without repeats is done
    after a few words.
    """
    n = len(keys)
    order = np.argsort(keys)
    places = np.arange(n)
    in_order = keys[order]
    levels: list[np.ndarray] = []
    rank = np.empty(n, np.int64)
    width = 1
    while True:
        fresh = np.ones(len(in_order), bool)
        fresh[1:] = in_order[1:] != in_order[:-1]
        group = np.cumsum(fresh) - 1
        rank = rank.copy()
        rank[order[places]] = places[np.flatnonzero(fresh)][group]
        levels.append(rank)
        tied = np.bincount(group)[group] > 1 if len(group) else fresh
        places = places[tied]
        if not len(places):
            return order, levels
        suffixes = order[places]
        after = np.zeros(len(places), np.int64)
        longer = room[suffixes] > width
        after[longer] = rank[suffixes[longer] + width] + 1
        pairs = (rank[suffixes] << 32) | after
        by_pair = np.argsort(pairs)
        order[places] = suffixes[by_pair]
        in_order = pairs[by_pair]
        width *= 2


def longest_repeats(keys: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each position, the most keys from there on that also start at another position."""
    repeats = np.zeros(len(keys), np.int64)
    if len(keys) < 2:
        return repeats
    order, levels = suffix_order(keys, room)
    left, right = order[:-1], order[1:]
    alike = levels[0][left] == levels[0][right]
    left, right = left[alike], right[alike]
    common = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.minimum(room[left], room[right]) > common
        a, b = left[inside] + common[inside], right[inside] + common[inside]
        common[np.flatnonzero(inside)[levels[k][a] == levels[k][b]]] += 1 << k
    np.maximum.at(repeats, left, common)
    np.maximum.at(repeats, right, common)
    return repeats


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Running count of positions that some span covers; has ``n + 1`` entries."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.concatenate([[0], np.cumsum(np.cumsum(edges[:n]) > 0)])


def _repeated_lines(texts: Texts, words_before: np.ndarray) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the row."""
    cuts = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([texts.offsets[:-1], cuts + 1])
    ends = np.concatenate([cuts, texts.offsets[1:]])
    starts.sort()
    ends.sort()
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(cuts, texts.offsets)) + 1)
    full = words_before[ends] > words_before[starts]
    rows = rows[full]
    hashes = span_hashes(BYTE_CODES[texts.data], starts[full], ends[full], BYTE_BASE)
    _, firsts = np.unique(mix(hashes + rows.astype(np.uint64)), return_index=True)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[firsts], minlength=len(texts))


def measure_texts(texts: Texts, min_repeat: int = MIN_REPEAT_WORDS) -> dict[str, np.ndarray]:
    """The measures of each row, by name."""
    at_bytes = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.offsets])
    at_words = lambda counts: np.diff(counts[texts.word_offsets])
    rows = texts.word_rows()
    n = len(rows)
    room = texts.word_offsets[1:][rows] - np.arange(n)
    keys = mix(texts.word_hashes() + mix(rows.astype(np.uint64)))
    repeats = longest_repeats(keys, room)
    short, long = np.flatnonzero(repeats >= 3), np.flatnonzero(repeats >= min_repeat)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, rows[long], repeats[long])
    words_before = np.concatenate([[0], np.cumsum(texts.in_word)])
    return {
        "n_words": np.diff(texts.word_offsets),
        "word_chars": at_bytes(texts.in_word & (texts.data & 0xC0 != 0x80)),
        "n_symbols": at_bytes(IS_SYMBOL[texts.data]),
        "n_dup_lines": _repeated_lines(texts, words_before),
        "n_repeat_words": at_words(_covered(short, np.full(len(short), 3), n)),
        "n_covered_words": at_words(_covered(long, repeats[long], n)),
        "longest_repeat": longest,
    }


def with_repetition_measures(docs: DataFrame, text: str = "text",
                             min_repeat: int = MIN_REPEAT_WORDS, keep_text: bool = True) -> DataFrame:
    """``docs`` with the measures of each text; columns of the same names are replaced.

    A null text has no words and keeps being null. ``keep_text=False`` leaves the
    text column out of the result.
    """
    docs = docs.drop(*MEASURES)
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        *(f"{m} bigint" for m in MEASURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch, text):
                found = measure_texts(texts, min_repeat)
                rows = batch.select([f.name for f in kept]).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                    names=[*rows.schema.names, *MEASURES])

    return docs.mapInArrow(measure, schema)


def with_verdict(measured: DataFrame, max_covered: float = MAX_COVERED,
                 max_repeat: int = MAX_REPEAT_WORDS) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents.

    A document fails the base rules with fewer than 50 words or with more than
    half of its words in repeated three-word windows. The rest are kept if
    repeated substrings cover at most ``max_covered`` of their words and none is
    longer than ``max_repeat`` words.
    """
    return (measured
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (F.col("n_repeat_words") > MAX_WINDOW_SHARE * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("n_covered_words") <= max_covered * F.col("n_words"))
                        & (F.col("longest_repeat") <= max_repeat)))


def run_repetition_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_verdict(with_repetition_measures(docs, keep_text=False)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_covered_words", "longest_repeat")
