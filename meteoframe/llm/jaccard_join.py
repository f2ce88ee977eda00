"""Links documents whose sets of word shingles are alike, and names the groups they form.

Two sets with a Jaccard similarity of at least ``t`` share an element among the first
``n - ceil(t n) + 1`` of each, in whatever order all elements are put, as long as it is
one order for all sets. If both prefixes are k - 1 longer, they share k elements. The
join uses several orders. An inverted index over longer prefixes in the first order
proposes pairs, of sets that share enough of theirs with others; a pair is compared in
full only if its prefixes also meet in every other order.

Groups matter here, not all pairs. Documents with equal sets count as one set from the
start. In each list of the index, the set that shares most of its prefix with others
stands for the middle of a group: the other sets are compared with it alone, and sets
that are linked by then need no comparison with each other. Sets of lists that still hold
different groups afterwards are dealt to blocks of bounded size, and blocks that meet in
enough lists are compared by a matrix product. So no link between groups is missed, and
no pair that is not linked becomes a row.

Every order puts elements that very many sets hold last, so text that everyone
quotes proposes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import shuffle_partitions, stored
from meteoframe.llm.text_arrays import Texts, mix, text_chunks, window_hashes
from meteoframe.operators.graph import connected_components
from meteoframe.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least similarity of linked sets, in hundredths.
PERCENT = 80
#: Elements of all sets for each group that prefixes are compared in; about a fifth are in
#: prefixes. It bounds a group's size however many documents there are.
GROUP_ELEMENTS = 8_000_000
#: Seeds of the orders beside the first one.
OTHER_ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Most frequent elements that the orders know of; more only make the index shorter.
FREQUENT = 1 << 18
#: An element is frequent from this many sets on, counting batches in which it repeats.
FREQUENT_SETS = 16
#: Rounds in which sets are compared with the middle of their list only.
MIDDLE_ROUNDS = 1
#: Elements that the sets of one block hold together, on average; a longer set is a block of its own.
BLOCK_ELEMENTS = 1 << 16
#: Sets of one block, on average; short sets reach this bound first.
BLOCK_SETS = 1 << 10
#: Cells of the matrix of sets and elements that a task fills at once.
MATRIX_CELLS = 1 << 23


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a shorter text is one shingle."""
    hashes = texts.word_hashes()
    starts = texts.window_starts(words)
    shingles = window_hashes(hashes, starts, words)
    cuts = np.searchsorted(starts, texts.word_offsets)
    sets = [np.unique(shingles[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
    short = np.flatnonzero((np.diff(cuts) == 0) & (np.diff(texts.word_offsets) > 0))
    for row in short:
        a, b = texts.word_offsets[row:row + 2]
        sets[row] = window_hashes(hashes, np.array([a]), int(b - a))
    return sets


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set, equal for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def least_shared(n):
    """Elements that a set of ``n`` must share in its longer prefix with one of that size or more."""
    return n // 10 + 1


class Orders:
    """The orders of all elements: by frequency, then by a hash of each order's own.

    The first order, which has no seed, gives the longer prefixes.
    """

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        by_hash = np.argsort(frequent)
        self.frequent, self.counts = frequent[by_hash], counts[by_hash]

    def prefix(self, shingles: np.ndarray, percent: int, seed: int | None = None) -> np.ndarray:
        keys = shingles if seed is None else mix(shingles * np.uint64(seed))
        at = np.searchsorted(self.frequent, shingles)
        at[at == len(self.frequent)] = 0
        common = self.frequent[at] == shingles if len(self.frequent) else np.zeros(len(shingles), bool)
        order = np.lexsort((keys, np.where(common, self.counts[at], 0))) if common.any() else np.argsort(keys)
        more = least_shared(len(shingles)) - 1 if seed is None else 0
        return shingles[order[:prefix_length(len(shingles), percent) + more]]


def _document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``_doc, _key, n, set`` of every row; a batch's first row has the elements that repeat in it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, texts in text_chunks(batch, "text", lower=True) for s in shingle_sets(texts, words)]
            if not sets:
                continue
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            again = counts > 1
            blank = [None] * (len(sets) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc"), batch.column("_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([found[again].view(np.int64).tolist(), *blank], pa.list_(pa.int64())),
                 pa.array([counts[again].tolist(), *blank], pa.list_(pa.int64()))],
                names=["_doc", "_key", "n", "set", "again", "counts"])

    return docs.mapInArrow(describe, "_doc long, _key long, n long, set long, again array<long>, counts array<long>")


def _orders(described: DataFrame) -> Orders:
    """Orders from counts over all documents; at most ``FREQUENT`` elements reach the driver."""
    pairs = described.filter("again IS NOT NULL").select(F.explode(F.arrays_zip("again", "counts")).alias("e"))
    top = (pairs.groupBy("e.again").agg(F.sum("e.counts").alias("n")).filter(F.col("n") >= FREQUENT_SETS)
           .orderBy(F.desc("n"), "again").limit(FREQUENT).toPandas())
    return Orders(top["again"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64))


def _shared_elements(docs: DataFrame, orders, words: int, percent: int, elements: int) -> DataFrame:
    """``element, set, n`` for each prefix element that at least two sets have in their prefix.

    ``elements`` is the number of elements of all sets together.
    """
    buckets = max(4 * shuffle_partitions(docs), elements // GROUP_ELEMENTS)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_id(s): s for _, texts in text_chunks(batch, "text", lower=True)
                    for s in shingle_sets(texts, words) if len(s)}
            if not sets:
                continue
            parts = [orders.value.prefix(s, percent) for s in sets.values()]
            ids, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int32)
            element = np.concatenate(parts)
            owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts]).astype(np.uint32)
            bucket = (element % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                part = order[cuts[b]:cuts[b + 1]]
                own, at = np.unique(owner[part], return_inverse=True)
                rows.append((b, element[part].tobytes(), at.astype(np.uint32).tobytes(), ids[own].tobytes(),
                             sizes[own].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)],
                                             schema=pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in
                                                               ("elements", "owners", "sets", "sizes"))]))

    def shared(table: pa.Table) -> pa.Table:
        blob = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        ids, sizes, owners = blob("sets", np.int64), blob("sizes", np.int32), blob("owners", np.uint32)
        element = np.concatenate(blob("elements", np.uint64))
        sets = np.concatenate([s[o] for s, o in zip(ids, owners)])
        n = np.concatenate([s[o] for s, o in zip(sizes, owners)])
        order = np.lexsort((sets, element))
        element, sets, n = element[order], sets[order], n[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (element[1:] != element[:-1]) | (sets[1:] != sets[:-1])
        element, sets, n = element[fresh], sets[fresh], n[fresh]
        alike = np.zeros(len(element) + 1, bool)
        alike[1:-1] = element[1:] == element[:-1]
        kept = alike[1:] | alike[:-1]
        return pa.table({"element": element[kept].view(np.int64), "set": sets[kept], "n": n[kept].astype(np.int64)})

    return (docs.select("text").mapInArrow(prefixes, "bucket long, elements binary, owners binary, sets binary, sizes binary")
            .groupBy("bucket").applyInArrow(shared, "element long, set long, n long"))


def _set_contents(docs: DataFrame, orders, words: int, percent: int) -> DataFrame:
    """``set``, its ``shingles``, and 32-bit prefixes in the other orders."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch, "text", lower=True):
                sets = shingle_sets(texts, words)
                others = [[np.unique(orders.value.prefix(s, percent, seed).astype(np.uint32)).tobytes() for s in sets]
                          for seed in OTHER_ORDERS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
                     *(pa.array(o, pa.binary()) for o in others)], names=["set", "shingles", "second", "third"])

    return docs.select("text").mapInArrow(contents, "set long, shingles binary, second binary, third binary")


def _common(a: bytes, b: bytes, kind: type) -> int:
    both = np.concatenate([np.frombuffer(a, kind), np.frombuffer(b, kind)])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _linked(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs that meet in every order and are alike in full."""

    def beside(rows: DataFrame, *columns: str) -> DataFrame:
        for side in ("left", "right"):
            rows = rows.join(contents.select(F.col("set").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
        return rows

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            yield batch.select(["left", "right"]).filter(pa.array([
                _common(a, b, np.uint32) > 0 and _common(c, d, np.uint32) > 0
                for a, b, c, d in zip(*(rows[c] for c in ("left_second", "right_second", "left_third", "right_third")))], pa.bool_()))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("left_shingles").to_pylist(), batch.column("right_shingles").to_pylist()):
                common = _common(a, b, np.uint64)
                kept.append(100 * common >= percent * ((len(a) + len(b)) // 8 - common))
            yield batch.select(["left", "right"]).filter(pa.array(kept, pa.bool_()))

    met = beside(pairs, "second", "third").mapInArrow(meeting, "left long, right long")
    return beside(met, "shingles").mapInArrow(alike, "left long, right long")


def least_shared_column(n: Column) -> Column:
    """``least_shared`` for a column of sizes."""
    return F.floor(n / 10) + 1


def _middles(lists: DataFrame) -> DataFrame:
    """The set that stands for each list whose sets are in different groups."""
    return (lists.groupBy("element").agg(F.max(F.struct("share", "set", "n", "label")).alias("m"),
                                         F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
            .select("element", F.col("m.set").alias("other"), F.col("m.n").alias("other_n"), F.col("m.label").alias("other_label")))


def _with_enough_shared(index: DataFrame, percent: int) -> DataFrame:
    """Rows of sets that can have a partner, with the share of the set that others have too."""
    smallest_partner = F.ceil(F.col("n") * percent / 100)
    shared = (index.groupBy("set", "n").agg(F.count("*").alias("shared"))
              .filter(F.col("shared") >= least_shared_column(smallest_partner))
              .select("set", (F.col("shared") / F.col("n")).alias("share")))
    return index.join(shared, "set")


def _blocks(lists: DataFrame, middles: DataFrame) -> DataFrame:
    """``set, block``: sets that meet in many lists stand together, in blocks of bounded size."""
    home = (lists.join(middles, "element").groupBy("set", "n", "other").count()
            .groupBy("set", "n").agg(F.max(F.struct("count", "other")).alias("most")).select("set", "n", "most.other"))
    parts = home.groupBy("other").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_ELEMENTS, F.count("*") / BLOCK_SETS)).alias("parts"))
    return home.join(parts, "other").select("set", F.xxhash64("other", F.pmod(F.xxhash64("set"), "parts")).alias("block"))


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links from each set of two blocks to the first one of its group, by exact similarity."""
    sides = table["side"].to_numpy()
    sets = table["set"].to_numpy()
    contents = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in contents])
    element, owner = np.concatenate(contents), np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(element, return_inverse=True, return_counts=True)
    number = np.cumsum(held > 1) - 1
    owner, column = owner[held[column] > 1], number[column[held[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == 1) if sides.any() else left
    common = np.zeros((len(left), len(right)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, MATRIX_CELLS // len(sets)))
    for first in range(0, columns, width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds[left] @ holds[right].T
    linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
    group = np.arange(len(sets))
    while True:
        before = group.copy()
        group[right] = np.minimum(group[right], np.where(linked, group[left][:, None], len(sets)).min(0))
        group[left] = np.minimum(group[left], np.where(linked, group[right][None, :], len(sets)).min(1))
        if (before == group).all():
            break
    moved = group != np.arange(len(sets))
    return pa.table({"left": sets[moved], "right": sets[group[moved]]})


def _linked_in_blocks(lists: DataFrame, middles: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of ``lists``; only blocks that meet in enough lists are compared."""
    blocks = stored(_blocks(lists, middles), "similar-blocks")
    present = stored(lists.join(blocks, "set").groupBy("element", "block").agg(F.min("n").alias("n")), "blocks-of-lists")
    other = present.select("element", F.col("block").alias("other"), F.col("n").alias("other_n"))
    meeting = (present.join(other, "element").filter("block <= other").groupBy("block", "other")
               .agg(F.count("*").alias("met"), F.min(F.least("n", "other_n")).alias("n"))
               .filter(F.col("met") >= least_shared_column(F.col("n"))).select("block", "other"))
    meeting = stored(meeting, "meeting-blocks")
    members = (meeting.join(blocks, "block").select("block", "other", "set", F.lit(0).alias("side"))
               .union(meeting.filter("block != other").join(blocks.withColumnRenamed("block", "other"), "other")
                      .select("block", "other", "set", F.lit(1).alias("side"))))
    # Little data and much work a row: a given number of partitions is not merged by size.
    return (members.join(contents.select("set", "shingles"), "set")
            .repartition(4 * shuffle_partitions(lists), "block", "other").groupBy("block", "other")
            .applyInArrow(lambda table: _block_links(table, percent), "left long, right long"))


def linked_sets(index: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of all sets that have a link, from the lists of the index."""
    similar = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent
    lists = index.withColumn("label", F.col("set"))
    links = None
    for _ in range(MIDDLE_ROUNDS):
        lists = stored(lists, "similar-lists")
        middles = _middles(lists)
        pairs = (lists.join(middles, "element").filter((F.col("label") != F.col("other_label")) & similar)
                 .select(F.least("set", "other").alias("left"), F.greatest("set", "other").alias("right")).distinct())
        found = stored(_linked(pairs, contents, percent), "similar-links")
        links = found if links is None else links.union(found)
        labels = connected_components(links).withColumnRenamed("node", "set")
        lists = (lists.join(middles.select("element", "other"), "element").filter("set != other").drop("label", "other")
                 .join(labels, "set", "left").withColumn("label", F.coalesce("component", "set")).drop("component"))
    lists = stored(lists, "similar-lists")
    middles = stored(_middles(lists).select("element", "other"), "list-middles")
    rest = lists.join(middles, "element", "left_semi")
    return connected_components(links.union(stored(_linked_in_blocks(rest, middles, contents, percent), "similar-links")))


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, group_key`` of every document.

    Words are compared with A-Z in lower case. ``component_id`` is the smallest
    ``doc_id`` that links lead to. A text without words, or null, has no shingles
    and no links. ``text_key`` is Spark's ``xxhash64`` of the text and tells rows with
    one ``doc_id`` apart. ``doc_id`` is an integer; rows where it is null are compared
    too but name no group. ``group_key`` is equal for the rows of one group and no others,
    also where groups have no name or share it; it is null for a text without words.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("_doc"), F.xxhash64(text).alias("_key"), F.col(text).alias("text"))
    described = stored(_document_sets(rows, words), "document-sets")
    orders = docs.sparkSession.sparkContext.broadcast(_orders(described))
    elements = described.agg(F.sum("n")).first()[0] or 0
    index = stored(_shared_elements(rows, orders, words, percent, elements), "shared-elements")
    index = stored(_with_enough_shared(index, percent), "similar-index")
    firsts = described.filter("set IS NOT NULL").groupBy("set").agg(F.min(F.struct("_doc", "_key")).alias("first"))
    wanted = firsts.join(index.select("set").distinct(), "set", "left_semi").select("first._doc", "first._key")
    same_row = rows["_doc"].eqNullSafe(wanted["_doc"]) & (rows["_key"] == wanted["_key"])
    contents = stored(_set_contents(rows.join(wanted, same_row, "left_semi"), orders, words, percent), "similar-sets")
    labels = linked_sets(index, contents, percent)

    smallest = described.filter("set IS NOT NULL").groupBy("set").agg(F.min("_doc").alias("smallest"))
    named = smallest.join(labels.withColumnRenamed("node", "set"), "set", "left") \
        .withColumn("component", F.coalesce("component", "set"))
    groups = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_set = named.join(groups, "component").select("set", "component_id", F.col("component").alias("group_key"))
    return (described.select("_doc", "_key", "n", "set").join(of_set, "set", "left")
            .select(F.col("_doc").alias("doc_id"), F.col("_key").alias("text_key"), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "_doc").alias("component_id"), "group_key"))


def run_similar_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The number of shingles and the group of every document."""
    return similar_groups(read_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")
