"""Removes repeated runs of lines, found by a suffix array over line numbers.

Each distinct line that occurs more than once gets a number, so a document is a sequence
of numbers and its suffixes can be ranked by prefix doubling: the ranks of prefixes of ``h``
lines, taken at two places ``h`` lines apart, rank prefixes of ``2 h`` lines. Every round is
a join and an aggregation over the whole table, and suffixes whose prefix is unique leave it
at once, since nothing longer can repeat there either.

A run counts as a copy if it has ``min_words`` words, in one line or in many. Suffixes whose
longest common prefix has as many form an interval of the suffix array. Its first place, by
document and line, is the original, and the others are copies. So each place is looked up
with the fewest lines that have enough words from there on, and with the fewest that have
them up to there: together these stretches are just the lines of all maximal repeated runs.
Doubling goes on until no stretch is left that is longer than the prefixes ranked.

A document of fewer words is a copy if another one consists of the same lines.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import stored
from meteoframe.sources.tables import read_table

#: Words that a run of lines needs to count as a copy. A short line that comes back alone
#: (a heading, a table rule, a closing brace) has fewer.
MIN_WORDS = 10
#: Scripts written without spaces; each of their characters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"(?:[{UNSPACED}]|[^\s{UNSPACED}]++)"

WHITE_SPACE = " \t\r\f\v"


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for each array element."""
    return F.transform(F.array(value), use)[0]


def _stretches(words: Column, min_words: int) -> Column:
    """Per line the stretches ``(place, size, whole)`` of just enough words from it on and up to it."""
    def needed(following: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("size"))
        add = lambda s, n: F.when(s["words"] >= min_words, s).otherwise(
            F.struct((s["words"] + n).alias("words"), (s["size"] + 1).alias("size")))
        return F.aggregate(following, start, add, lambda s: F.when(s["words"] >= min_words, s["size"]))

    stretch = lambda place, size, whole=False: F.struct(
        place.cast("int").alias("place"), size.cast("int").alias("size"), F.lit(whole).alias("whole"))

    def around(n: Column, i: Column) -> Column:
        ahead = needed(F.slice(words, i + 1, min_words))
        first = F.greatest(i - (min_words - 1), F.lit(0))
        behind = needed(F.reverse(F.slice(words, first + 1, i - first + 1)))
        both = F.filter(F.array(stretch(i, ahead), stretch(i - behind + 1, behind)), lambda s: s["size"].isNotNull())
        return F.when(n >= min_words, F.array(stretch(i, F.lit(1)))).otherwise(both)

    short = F.aggregate(words, F.lit(0), lambda a, n: a + n) < min_words
    return F.when(short, F.array(stretch(F.lit(0), F.size(words), True))).otherwise(F.flatten(F.transform(words, around)))


def _ranked(places: DataFrame, *keys: str) -> DataFrame:
    """``doc, place, rank`` of the places whose ``keys`` also occur at another place.

    The rank is the first of these places: it names equal contents, always alike.
    """
    at = F.struct("doc", "place")
    repeated = places.groupBy(*keys).agg(F.min(at).alias("rank"), F.max(at).alias("last")).filter("rank != last")
    return stored(places.join(repeated, [*keys]).select("doc", "place", "rank"), "line-ranks")


def copied_stretches(lines: DataFrame, stretches: DataFrame) -> DataFrame:
    """``doc, place, size`` of the stretches whose lines also stand at an earlier place.

    ``lines`` has ``doc, place, line_id``, once each; ``stretches`` has ``doc, place, size, whole``.
    A stretch with ``whole`` is compared with others of that kind alone.
    """
    at = F.struct("doc", "place")
    ranks, depth = _ranked(lines, "line_id"), 1
    single = F.col("whole") | (F.col("size") > 1)
    found = [stretches.filter(~single).join(ranks.filter(at != F.col("rank")), ["doc", "place"]).select("doc", "place", "size")]
    stretches = stored(stretches.filter(single), "line-stretches")
    while True:
        # Two prefixes of ``depth`` lines cover a stretch of up to twice as many.
        tails = ranks.select("doc", F.col("place").alias("tail_place"), F.col("rank").alias("tail"))
        covered = (stretches.filter(F.col("size").between(depth // 2 * 2 + 1, 2 * depth))
                   .join(ranks, ["doc", "place"]).withColumn("tail_place", F.col("place") + F.col("size") - depth)
                   .join(tails, ["doc", "tail_place"]))
        keys = ["size", "whole", "rank", "tail"]
        originals = covered.groupBy(*keys).agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first != last")
        found.append(covered.join(originals, keys).filter(at != F.col("first")).select("doc", "place", "size"))
        stretches = stretches.filter(F.col("size") > 2 * depth)
        if stretches.isEmpty() or ranks.isEmpty():
            return reduce(DataFrame.union, found)
        after = ranks.select("doc", (F.col("place") - depth).alias("place"), F.col("rank").alias("then"))
        ranks = _ranked(ranks.withColumnRenamed("rank", "head").join(after, ["doc", "place"]), "head", "then")
        depth *= 2


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` without later copies of runs of lines that have at least ``min_words`` words.

    A document with fewer words is a copy if an earlier one has the same lines and no more.
    Adds ``n_lines`` (lines with more than white space) and ``n_removed_lines``,
    replacing columns of these names. Blank lines stay and do not interrupt a
    run; white space at a line's ends does not count. Null texts stay null, with
    0 lines. Rows that repeat both ``doc_id`` and text are one document: they are
    no copies of each other and lose the same lines. A null ``doc_id`` comes first.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("doc")
    full = F.filter(F.transform(F.split(text, "\n"), _stripped), lambda line: line != "")
    # Words beyond ``min_words`` need not be counted.
    words = lambda line: F.when(line.rlike(rf"^(?:{WORD}\s*+){{{min_words}}}"), min_words).otherwise(
        F.regexp_count(line, F.lit(WORD)))
    lines = stored(docs.select(doc, full.alias("full")).filter(F.size("full") > 0)
                   .select("doc", F.transform("full", lambda line: F.xxhash64(line)).alias("line_ids"),
                           _bound(F.transform("full", words), lambda w: _stretches(w, min_words)).alias("stretches"))
                   .dropDuplicates(["doc"]), "lines")
    copied = copied_stretches(lines.select("doc", F.posexplode("line_ids").alias("place", "line_id")),
                              lines.select("doc", F.inline("stretches")))
    removed = (copied.select("doc", F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias("place"))
               .groupBy("doc").agg(F.collect_set("place").alias("places")))

    def rebuilt(parts: Column) -> Column:
        positions = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: _stripped(parts[i]) != "")
        gone = _bound(positions, lambda at: F.transform("places", lambda place: at[place]))
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
        return F.array_join(F.transform(left, lambda i: parts[i]), "\n")

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), doc)
    place = {c: F.col(f"row.`{c}`") for c in docs.columns}
    is_copy = F.col("places").isNotNull()
    new_text = F.when(is_copy, _bound(F.split(place[text], "\n"), rebuilt)).otherwise(place[text])
    return rows.join(removed, "doc", "left").select(
        *((new_text if c == text else value).alias(c) for c, value in place.items()),
        F.when(place[text].isNull(), 0).otherwise(F.size(F.filter(
            F.split(place[text], "\n"), lambda line: _stripped(line) != ""))).alias("n_lines"),
        F.when(is_copy, F.size("places")).otherwise(0).alias("n_removed_lines"))


def run_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts of every document and the hash of the text that is left."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed_lines",
                                            F.sha2("text", 256).alias("kept_sha256"))
