"""Finds the vectors with the largest inner products by an adaptive scan over dimensions.

With one more component that brings all vectors to the same length, the largest inner
product is the smallest distance. Vectors are dealt to lists around centres, and a query
looks into the lists nearest to it. There, vectors lie in columns, rotated at random so
that every few dimensions hold a fair share of a distance. The scan adds up a block of
dimensions at a time and drops each vector whose partial distance makes it unlikely, by a
hypothesis test, to come under the best found so far. What is left is ranked by its exact
inner product.

Lists and the queries that look into them are cut into parts of bounded size, so a vector
that occurs very often makes more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import stored
from meteoframe.operators.rank import top_ranked
from meteoframe.sources.tables import read_table

NEAREST = 20
#: Vectors from which centres and the number of lists are fitted.
SAMPLE_VECTORS = 20_000
MAX_LISTS = 1024
#: Share of the true nearest whose lists a query must look into, and the queries on which the
#: number of lists for this is measured. Clustered vectors need few lists, others most of them.
LIST_RECALL, TRIED_QUERIES = 0.985, 512
#: Vectors of a list, and queries, that one task compares.
PART_ROWS = 16_384
#: Dimensions added between two tests, and how sure a test must be to drop a vector.
BLOCK_DIMENSIONS, CAUTION = 16, 2.1


class Index:
    """Rotation, centres and the length that all vectors are brought to."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 7):
        random = np.random.default_rng(seed)
        self.longest = longest
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(random.normal(size=(size, size)))[0].astype(np.float32)
        points = self.placed(sample)
        n = max(1, min(MAX_LISTS, int(np.sqrt(len(points)))))
        self.centres = points[random.choice(len(points), n, replace=False)]
        for _ in range(8):
            nearest = self.lists(points, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, points)
            counts = np.bincount(nearest, minlength=n)[:, None]
            self.centres = np.where(counts > 0, sums / np.maximum(counts, 1), self.centres).astype(np.float32)
        self.probed = self._lists_needed(sample, random)

    def _lists_needed(self, sample: np.ndarray, random: np.random.Generator) -> int:
        """The fewest lists that hold ``LIST_RECALL`` of the nearest of sampled queries.

        In the whole table the nearest are at least as near as in the sample.
        """
        tried = random.choice(len(sample), min(TRIED_QUERIES, len(sample)), replace=False)
        products = sample[tried] @ sample.T
        products[np.arange(len(tried)), tried] = -np.inf
        k = min(NEAREST, len(sample) - 1)
        if not k:
            return len(self.centres)
        nearest = np.argpartition(-products, k - 1, axis=1)[:, :k]
        home = self.lists(self.placed(sample), 1)[:, 0]
        far = (self.centres ** 2).sum(1) - 2 * self.placed(sample[tried], query=True) @ self.centres.T
        place = np.argsort(np.argsort(far, axis=1), axis=1)
        looked = np.sort(np.take_along_axis(place, home[nearest], 1).ravel())
        return int(looked[int(np.ceil(LIST_RECALL * len(looked))) - 1]) + 1

    def placed(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors of equal length; a query is scaled to it and has no added component."""
        squares = (vectors ** 2).sum(1)
        if query:
            vectors = vectors * (self.longest / np.sqrt(squares))[:, None]
            added = np.zeros(len(vectors))
        else:
            added = np.sqrt(np.maximum(self.longest ** 2 - squares, 0))
        return np.column_stack([vectors, added]).astype(np.float32) @ self.rotation

    def lists(self, points: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` nearest lists of each point."""
        far = (self.centres ** 2).sum(1) - 2 * points @ self.centres.T
        return np.argpartition(far, k - 1, axis=1)[:, :k] if k < far.shape[1] else np.tile(np.arange(k), (len(points), 1))


def scan(columns: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Positions that may be among the ``k`` nearest; ``columns`` has a row per dimension."""
    size, n = columns.shape
    if n <= k:
        return np.arange(n)
    bound = np.partition(((columns[:, :4 * k] - query[:, None]) ** 2).sum(0), k - 1)[k - 1]
    left, partial = np.arange(n), np.zeros(n, np.float32)
    for first in range(0, size, BLOCK_DIMENSIONS):
        done = min(size, first + BLOCK_DIMENSIONS)
        rows = columns[first:done] if len(left) == n else columns[first:done, left]
        partial = partial + ((rows - query[first:done, None]) ** 2).sum(0)
        slack = (1 + CAUTION / np.sqrt(done)) ** 2 if done < size else 1 + 1e-4
        stays = partial <= bound * done / size * slack + 1e-6
        left, partial = left[stays], partial[stays]
    if len(left) > k:
        left = left[partial <= np.partition(partial, k - 1)[k - 1] * (1 + 1e-4) + 1e-6]
    return left


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products found for each query.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers). A query does
    not find its own id; ties go to the smaller id. Vectors that are null, zero, or hold
    null or non-finite components, and those whose size is not the most frequent one,
    take no part. Centres are fitted on a sample of ``SAMPLE_VECTORS``; every vector is in
    the index.
    """
    spark = vectors.sparkSession

    def valid(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))

    vectors, queries = valid(vectors), valid(queries)
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    common = (vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("most"))
              .orderBy(F.desc("n"), "size").first())
    result = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (t.filter(F.size("embedding") == common["size"]) for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    index = Index(_matrix(sample["embedding"]), float(np.sqrt(common["most"])))
    shared = spark.sparkContext.broadcast(index)

    def listed(probes: int, query: bool):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    points = shared.value.placed(_matrix(batch.column("embedding")), query)
                    lists = shared.value.lists(points, probes).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists.tolist(), pa.list_(pa.int32()))],
                                                     names=["vec_id", "embedding", "lists"])
        return assign

    kind = "vec_id long, embedding array<double>, lists array<int>"
    spread = lambda rows, probes, query, name: stored(
        rows.mapInArrow(listed(probes, query), kind).select("vec_id", "embedding", F.explode("lists").alias("list")), name)
    members, asked = spread(vectors, 1, False, "vector-lists"), spread(queries, index.probed, True, "vector-queries")
    parts = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))
    # One row per list, at most MAX_LISTS.
    sizes = F.broadcast(parts(members, "parts").join(parts(asked, "query_parts"), "list"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return (rows.join(sizes, "list").withColumn(own, part)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def search(found: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asking.num_rows:
            index = shared.value
            ids, queries = found["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, exact = ids[order], _matrix(found["embedding"])[order]
            columns = np.ascontiguousarray(index.placed(exact).T)
            wanted = _matrix(asking["embedding"])
            for own, vector, point in zip(queries, wanted, index.placed(wanted, True)):
                near = scan(columns, point, k + 1)
                near = near[ids[near] != own]
                score = (exact[near] * vector).sum(1)
                best = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(best), own), ids[near][best], score[best]))
        query, vec, score = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    keys = ["list", "parts", "query_parts"]
    found = (dealt(members, "parts", "query_parts").groupBy(*keys)
             .cogroup(dealt(asked, "query_parts", "parts").groupBy(*keys)).applyInArrow(search, result))
    return top_ranked(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def run_vector_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
