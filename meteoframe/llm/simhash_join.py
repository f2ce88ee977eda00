"""Groups documents whose SimHash fingerprints differ in few bits, by a generalised pigeonhole.

A fingerprint has a bit for each bit of a 64-bit hash, set if more than half of the
document's three-word shingles have it set. To find all pairs that differ in at most two
bits without comparing all, the bits are divided into partitions and each gets a threshold
of its own. If the thresholds add up to ``2 - partitions + 1``, a pair within the distance
is within the threshold of at least one partition. Bits that tend to agree share a
partition, and dynamic programming picks the thresholds with the fewest expected candidates.

A partition's threshold is probed through masks: two values differ in at most one bit just
when they agree outside some single bit. So every probe is an equality on ``fingerprint &
mask``, and each pair that agrees there is verified. Where many fingerprints agree, the bits
left are divided again in the same way, until few remain together; a large group of near
copies is thus spread over many small ones and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import stored
from meteoframe.llm.text_arrays import Texts, text_chunks
from meteoframe.operators.graph import connected_components
from meteoframe.sources.tables import read_table

BITS = 64
SHINGLE_WORDS, HASH_SEED = 3, 42
#: Bits in which linked fingerprints may differ.
MAX_DISTANCE = 2
#: Fingerprints from which bits are grouped and thresholds chosen. They set the cost, not the result.
FIT_FINGERPRINTS = 20_000
#: Fingerprints that are compared with each other after one probe; more are divided further.
GROUP_ROWS = 256
#: What a probe costs, in comparisons of a candidate.
PROBE_COST = 20.0


def _fingerprints(texts: Texts) -> np.ndarray:
    """One unsigned 64-bit fingerprint per row; 0 for a row without words."""
    # All words, each followed by one space: a shingle is then one slice.
    sizes = texts.word_ends - texts.word_starts + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(texts.word_starts - (ends - sizes), sizes)
    joined = np.append(texts.data, np.uint8(32))[source]
    joined[ends - 1] = 32
    data = joined.tobytes()

    words = np.diff(texts.word_offsets)
    shingles = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    rows = np.repeat(np.arange(len(words)), shingles)
    first = texts.word_offsets[:-1][rows] + np.arange(len(rows)) - offsets[:-1][rows]
    last = np.minimum(first + SHINGLE_WORDS, texts.word_offsets[1:][rows]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], HASH_SEED) for a, b in
                          zip((ends - sizes)[first].tolist(), (ends[last] - 1).tolist())), np.uint64, len(rows))
    out = np.zeros(len(words), np.uint64)
    some = shingles > 0
    if some.any():
        for bit in range(BITS):
            is_set = ((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)
            count = np.add.reduceat(is_set, offsets[:-1][some])
            out[some] |= (2 * count > shingles[some]).astype(np.uint64) << np.uint64(bit)
    return out


def with_fingerprint(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint``, a long that holds the 64 bits; a column of this name is replaced.

    Letters A-Z count as lower case. A text of one or two words is a single shingle; null
    texts and those without words get 0.
    """
    docs = docs.drop("fingerprint")
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch, text, lower=True):
                rows = batch.select([f.name for f in kept]).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(_fingerprints(texts).view(np.int64))],
                                                 names=[*rows.schema.names, "fingerprint"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "fingerprint bigint"])
    return docs.mapInArrow(compute, schema)


def mask_of(bits) -> int:
    return sum(1 << int(b) for b in bits)


def correlated_partitions(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of about equal size; bits that go together share a group."""
    values = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    centred = values - values.mean(0) if len(values) else np.zeros((1, BITS))
    spread = np.sqrt((centred ** 2).sum(0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    left, groups = list(range(BITS)), []
    for size in [len(x) for x in np.array_split(np.arange(BITS), parts)]:
        group = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def threshold_masks(bits: list[int], threshold: int) -> list[int]:
    """Masks of which one agrees for any two values that differ in at most ``threshold`` of ``bits``."""
    if threshold < 0:
        return []
    whole = mask_of(bits)
    return [whole & ~mask_of(free) for free in combinations(bits, threshold)]


def expected_cost(sample: np.ndarray, total: int, bits: list[int], threshold: int) -> float:
    """Probes and candidate pairs of a partition, scaled from the sample to ``total`` fingerprints."""
    masks = comb(len(bits), threshold) if threshold >= 0 else 0
    if not masks:
        return 0.0
    tried = threshold_masks(bits, threshold)[::max(1, masks // 16)]
    pairs = 0.0
    for mask in tried:
        _, counts = np.unique(sample & np.uint64(mask), return_counts=True)
        seen = (counts * (counts - 1.0)).sum() / 2 * (total / max(len(sample), 1)) ** 2
        pairs += max(seen, total * total / 2.0 ** (len(bits) - threshold + 1))
    return masks * (PROBE_COST * total + pairs / len(tried))


def allocated_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``total``; ``costs[i][t + 1]`` is that of ``t`` in partition i."""
    best = {0: (0.0, [])}
    for row in costs:
        longer: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in enumerate(row, -1):
                option = (cost + more, [*chosen, threshold])
                if spent + threshold not in longer or option < longer[spent + threshold]:
                    longer[spent + threshold] = option
        best = longer
    return best[total]


def pigeonhole_masks(sample: np.ndarray, total: int, distance: int = MAX_DISTANCE) -> list[int]:
    """Masks of which one agrees for every pair within ``distance``, at the lowest expected cost."""
    plans = []
    for parts in range(2, distance + 3):
        groups = correlated_partitions(sample, parts)
        costs = [[expected_cost(sample, total, bits, t) for t in range(-1, distance + 1)] for bits in groups]
        cost, thresholds = allocated_thresholds(costs, distance - parts + 1)
        plans.append((cost, [m for bits, t in zip(groups, thresholds) for m in threshold_masks(bits, t)]))
    return min(plans)[1]


def divided(mask: int, distance: int = MAX_DISTANCE) -> list[int]:
    """``mask`` with one more share of the other bits each: one of these agrees for every close pair."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | mask_of(free[i::distance + 1]) for i in range(distance + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(left, right)`` for all pairs of distinct values of ``fingerprint`` within ``distance`` bits.

    A pair may come more than once; ``left`` is the smaller number.
    """
    distinct = stored(fingerprints.select("fingerprint").filter("fingerprint IS NOT NULL").distinct(), "fingerprints")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(FIT_FINGERPRINTS).toArrow()
    masks = pigeonhole_masks(sample["fingerprint"].to_numpy().view(np.uint64), total, distance)
    probes = distinct.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    found = []
    while masks:
        probes = stored(probes.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))), "fingerprint-probes")
        large = stored(probes.groupBy("mask", "value").count().filter(F.col("count") > GROUP_ROWS), "large-groups")
        small = probes.join(large, ["mask", "value"], "left_anti")
        right = small.withColumnRenamed("fingerprint", "right")
        found.append(stored(
            small.withColumnRenamed("fingerprint", "left").join(right, ["mask", "value"])
            .filter((F.col("left") < F.col("right"))
                    & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= distance))
            .select("left", "right"), "close-fingerprints"))
        # Every mask comes from the list above, and each division leaves fewer bits free.
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]
        finer = {m: [_signed(x) for x in divided(m % (1 << BITS), distance)] for m in masks}
        if finer:
            table = F.create_map(*(x for m, parts in finer.items()
                                   for x in (F.lit(m), F.array(*(F.lit(p) for p in parts)))))
            probes = (probes.join(large, ["mask", "value"], "left_semi")
                      .select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")).distinct())
    return reduce(DataFrame.union, found)


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints that differ in
    at most ``distance`` bits, the row's own included. Rows with a null id are grouped as well
    but name no group; a group of such rows alone has a null ``component_id``.
    """
    marked = stored(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                     keep_text=False), "document-fingerprints")
    groups = connected_components(close_fingerprints(marked, distance)).withColumnRenamed("node", "fingerprint")
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    named = smallest.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return (marked.join(named.join(ids, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def run_fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return fingerprint_groups(read_table(spark, tables, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
