"""Token ids in compact files: frequent ids take one byte, and control bytes stand apart.

Ids are first replaced by their rank in order of frequency over the whole corpus,
so most fit into one byte. A block then stores, for every four ranks, one control
byte with their lengths (two bits each), and in a separate string the one to four
bytes of each rank, least significant first. A reader looks all lengths of a block
up in a table of the 256 control bytes and puts the bytes in place at once.

The blocks are rows of a Parquet table, which any storage that Spark writes to can
hold and which appears complete or not at all. Rows of ``ranks`` in a folder beside
it give the id of each rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.tables import shuffle_partitions, stored
from meteoframe.llm.text_arrays import text_chunks
from meteoframe.llm.token_ids import read_tokenizer, unit_encoder
from meteoframe.session import scratch_path
from meteoframe.sources.tables import read_table

#: Lengths, in bytes, of the four values of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: Ids of a block, unless one document has more.
BLOCK_IDS = 1 << 20


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]].tobytes()


def unpack_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack_values`` turned into these bytes."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def narrowest(tokenizer: str, end_id: int) -> str:
    """The smallest number type that holds every id of the tokenizer and the end id."""
    from tokenizers import Tokenizer

    return "<u2" if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, number: str, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and ``ids``, as values of type ``number``, with the end id, of every row."""
    kind = docs.schema[doc_id].dataType.simpleString()
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = unit_encoder(definition.value)
        for batch in batches:
            for first, texts in text_chunks(batch, "text"):
                ids, before = encode(texts)
                raw = np.insert(ids, before[1:], end_id).astype(number).tobytes()
                cuts = (np.dtype(number).itemsize * (before + np.arange(len(before)))).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["doc_id", "ids"])

    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(encode_rows, f"doc_id {kind}, ids binary"))


def _id_counts(rows: DataFrame, number: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), number)
            more = np.bincount(ids, minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    return rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Writes the ids of all documents, in ascending order of ``doc_id``, to a new folder.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` follows each
    document. A null text has no other id; null ``doc_id`` stands first; repeated
    rows are written each for itself. The table of ranks is as long as the
    tokenizer's vocabulary.
    """
    number = narrowest(tokenizer, end_id)
    width = np.dtype(number).itemsize
    rows = stored(tokenized(docs, tokenizer, end_id, number, doc_id, text), "token-ids")
    ranked = [r["id"] for r in _id_counts(rows, number).orderBy(F.desc("n"), "id").collect()]
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(ranked)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    ranks = spark.sparkContext.broadcast(rank_of)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, shard = 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = np.array([len(ids) // width for ids in batch.column("ids").to_pylist()])
            block = np.cumsum(sizes) // BLOCK_IDS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):
                ids = np.frombuffer(b"".join(batch.column("ids").slice(a, b - a).to_pylist()), number)
                control, data = pack_values(ranks.value[ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([start]),
                     pa.ListArray.from_arrays([0, b - a], batch.column("doc_id").slice(a, b - a)),
                     pa.array([sizes[a:b].tolist()], pa.list_(pa.int64())),
                     pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                    names=["shard", "start", "doc_ids", "sizes", "control", "data"])
                start += len(ids)

    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, f"shard long, start long, doc_ids array<{kind}>, sizes array<long>, "
                         "control binary, data binary").write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start`` (ids of all documents before it) and ``ids`` of every document in the files."""
    id_of = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    ids_of = spark.sparkContext.broadcast(id_of)
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per written partition.
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["start", "sizes", "control", "data"]).to_pylist()):
                sizes = np.array(row["sizes"])
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                raw = ids_of.value[unpack_values(row["control"], row["data"], cuts[-1])].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(row["start"] + cuts[:-1]),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before"))
            .select("doc_ids", "start", "sizes", "control", "data")
            .mapInArrow(unpack, f"doc_id {kind}, start long, ids binary"))


def run_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Start, length and checksum of every document's ids, as read back from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, read_tokenizer("byte_bpe_50k.json"), 2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
