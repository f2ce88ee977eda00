"""Prepares a document corpus for training: filters it, removes copies and packs it.

Each stage reads what the one before it kept. All but the last keep the columns of
``documents`` (``doc_id, text, lang, source, n_chars``), with ``n_chars`` following
the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm import jaccard_join, line_dedup, packing, repetition_rules, substring_dedup
from meteoframe.llm.tables import stored
from meteoframe.llm.token_ids import read_tokenizer
from meteoframe.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and all other columns as ``document``, so no name clashes with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"))


def _unpacked(kept: DataFrame, docs: DataFrame, changed: bool = True) -> DataFrame:
    """The columns of ``docs`` again. Where a stage changes texts, ``n_chars`` follows them."""
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast("long")} if changed else {})
    return kept.select(*((new[c] if c in new else F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    judged = repetition_rules.with_verdict(repetition_rules.with_repetition_measures(_packed(docs)))
    return _unpacked(judged.filter("kept"), docs, changed=False)


def line_runs(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without later copies of runs of lines; one that loses every word goes."""
    left = line_dedup.drop_repeated_lines(_packed(docs))
    return _unpacked(left.filter("n_lines > n_removed_lines OR n_removed_lines = 0"), docs)


def similar_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row, that with the smallest id, of each group of similar ones.

    A null id comes first, as in the other stages. Of rows that repeat both id and text
    one stays, also if the text has no words.
    """
    # Structs with a null id are equal, so they can be joined.
    row = F.struct("doc_id", "text_key")
    firsts = (jaccard_join.similar_groups(docs.select("doc_id", "text")).select("group_key", row.alias("row"))
              .groupBy("group_key", F.when(F.col("group_key").isNull(), F.col("row")).alias("wordless"))
              .agg(F.min("row").alias("row")).select("row"))
    rows = _packed(docs).withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text_key"))).dropDuplicates(["row"])
    return _unpacked(rows.join(firsts, "row", "left_semi"), docs, changed=False)


def shared_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of earlier ones; one that loses every word goes."""
    left = substring_dedup.drop_shared_passages(_packed(docs))
    return _unpacked(left.filter("n_words > n_removed_words OR n_removed_words = 0"), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of what is left, and their places in training sequences."""
    return packing.pack_documents(docs, read_tokenizer("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_runs),
    ("similar documents", similar_documents),
    ("substring dedup", shared_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
