"""Top-k per group without gathering a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sub-groups a group is split into before its top rows are chosen.
SALT_BUCKETS = 64


def top_ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
               ties: bool = False, salt: Column | None = None, name: str = "rank",
               buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within ``partition`` by ``order``, with their rank.

    ``ties=False`` numbers rows (``order`` must then be total); ``ties=True``
    gives equal rows equal rank and skips after them (1, 1, 3). Each group is
    first cut into ``buckets`` salted sub-groups and only their top ``k``
    rows go on, so the final ranking sees at most ``buckets * k`` rows per
    group however large the group is. A row's rank within its sub-group never
    exceeds its rank in the group, so no row of the true top ``k`` is lost.
    """
    partition = list(partition)
    rank_fn = F.rank if ties else F.row_number
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)) if salt is None else salt
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", rank_fn().over(Window.partitionBy(*partition, "_salt").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_salt", "_r"))
    return (first.withColumn(name, rank_fn().over(Window.partitionBy(*partition).orderBy(*order)))
            .filter(F.col(name) <= k))
