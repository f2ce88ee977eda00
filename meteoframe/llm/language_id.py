"""Recognises the language of a text by cross-parsing it with samples of each language.

A text is parsed against a language's sample from left to right: each phrase is the
longest match that occurs anywhere in the sample. Text of the same language falls into
few long phrases, other text into many short ones, and the language that needs the
fewest wins. Phrases are normalised by the size of the sample: each counts as the bits
that point to its place there. Their sum estimates the cross-entropy.

The longest matches come from a suffix automaton of the sample. Its transitions form a
table, and many pieces of text walk through the automata of all languages side by side,
one byte at a time, in numpy. Long texts are cut into pieces for this; each cut ends a
phrase, in all languages alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.text_arrays import text_chunks
from meteoframe.operators.rank import top_ranked
from meteoframe.sources.tables import read_table

#: Labelled documents and bytes of text that stand for each language.
SAMPLE_DOCUMENTS = 60
SAMPLE_BYTES = 40_000
#: Places of a sampled document, spread over its whole text, that its share comes from.
EXCERPTS = 8
#: Bytes that are parsed as one piece.
PIECE_BYTES = 512
#: What a text without a letter gets.
UNDETERMINED = "und"


def simplified(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters in lower case, and one space for anything between them, of each row."""
    letter = ((data | 0x20) - np.uint8(97) < 26) | (data >= 0x80)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    low = np.where(letter, data, 0x20).astype(np.uint8)
    low[(data >= 65) & (data <= 90)] += 32
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E)]
    low[capital] += 32
    return low[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def suffix_automaton(text: bytes, codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings; 0 is the start, -1 no match."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in codes[np.frombuffer(text, np.uint8)].tolist():
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            found = following[at][symbol]
            if length[found] == length[at] + 1:
                link[state] = found
            else:
                copy = len(following)
                following.append(dict(following[found]))
                length.append(length[at] + 1)
                link.append(link[found])
                while at >= 0 and following[at].get(symbol) == found:
                    following[at][symbol] = copy
                    at = link[at]
                link[found] = link[state] = copy
        last = state
    table = np.full((len(following), width), -1, np.int32)
    for state, row in enumerate(following):
        table[state, list(row)] = list(row.values())
    return table


class LanguageModel:
    """Automata of all languages in one table, and the bits of a phrase in each."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        used = np.unique(np.frombuffer(b"".join(samples.values()) + b" ", np.uint8))
        # Bytes that no sample has share the last symbol, which has no transition.
        self.codes = np.full(256, len(used), np.uint8)
        self.codes[used] = np.arange(len(used))
        self.width = len(used) + 1
        tables, roots, size = [], [], 0
        for language in self.languages:
            table = suffix_automaton(samples[language], self.codes, self.width)
            tables.append(np.where(table >= 0, table + size, -1))
            roots.append(size)
            size += len(table)
        self.table = np.concatenate([np.zeros(0), *(t.reshape(-1) for t in tables)]).astype(np.int32)
        self.roots = np.array(roots, np.int32)
        self.bits = np.array([np.log2(len(samples[x]) + 2) for x in self.languages])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each row (first axis) needs in each language."""
        codes = self.codes[data]
        pieces = -(-np.diff(offsets) // PIECE_BYTES)
        row = np.repeat(np.arange(len(pieces)), pieces)
        start = offsets[row] + PIECE_BYTES * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(PIECE_BYTES, offsets[1:][row] - start)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        alive = np.searchsorted(-length, -np.arange(PIECE_BYTES), "left")
        roots = np.repeat(self.roots[:, None], len(start), 1)
        state = roots.copy()
        count = np.ones(state.shape, np.int32)
        for step in range(int(length[0]) if len(length) else 0):
            n = alive[step]
            symbol = codes[start[:n] + step]
            moved = self.table[state[:, :n] * self.width + symbol]
            ended = moved < 0
            if ended.any():
                count[:, :n] += ended
                fresh = self.table[(roots[:, :n] * self.width + symbol)[ended]]
                moved[ended] = np.where(fresh < 0, roots[:, :n][ended], fresh)
            state[:, :n] = moved
        return np.array([np.bincount(row[order], c, len(pieces)) for c in count]).reshape(-1, len(pieces)).T


def fit_language_model(labelled: DataFrame, language: str = "lang", text: str = "text",
                       key: str = "doc_id") -> LanguageModel:
    """A model of every non-null value of ``language``.

    Per language it reads ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of ``key``,
    and up to ``SAMPLE_BYTES`` of their text in equal shares. A document's share comes from
    places all over its text, so a header that many documents open with stays a small part.
    Without a document that has a language, the model knows none.
    """
    rows = labelled.filter(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(language).alias("language"), F.col(key).alias("key"), F.xxhash64(text).alias("text_key"))
    chosen = top_ranked(rows, ["language"], [F.xxhash64("key"), F.col("text_key")], SAMPLE_DOCUMENTS)
    known = labelled.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_key")).alias("document"),
                            F.col(text).alias("text"))
    size = F.greatest(F.ceil(F.length("text") / EXCERPTS), F.lit(1))
    excerpts = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(
        "text", (i * size + 1).cast("int"), F.least(size, F.lit(SAMPLE_BYTES)).cast("int")))
    texts = (known.join(F.broadcast(chosen.select("language", "rank", F.struct("key", "text_key").alias("document"))), "document")
             .dropDuplicates(["language", "rank"]).select("language", "rank", excerpts.alias("parts"))
             .orderBy("language", "rank").toPandas())
    samples = {}
    for name, group in texts.groupby("language"):
        share = max(1, SAMPLE_BYTES // len(group) // EXCERPTS)
        parts = [part.encode()[:share] for parts in group["parts"] for part in parts]
        data, _ = simplified(np.frombuffer(b" ".join(parts), np.uint8), np.array([0]))
        samples[name] = data.tobytes()
    return LanguageModel(samples)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    Each row is judged by itself, so repeated rows get the same language.

    The score is the share of the winner if each language weighs 2 to the power of minus
    its bits. Null and texts without a letter get ``und`` with score 0. Of languages with
    equally many bits, the first in the alphabet wins.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            letters = pc.match_substring_regex(pc.fill_null(batch.column(text), ""), r"\pL").to_numpy(zero_copy_only=False)
            for first, texts in text_chunks(batch, text):
                phrases = model.phrases(*simplified(texts.data, texts.offsets))
                known = letters[first:first + len(texts)] & bool(model.languages)
                bits = phrases * model.bits
                best = np.where(known, bits.argmin(1) if model.languages else 0, len(model.languages))
                weights = np.exp2(np.maximum(bits.min(1, keepdims=True, initial=np.inf) - bits, -1000))
                score = np.where(known, np.take_along_axis(np.pad(weights, ((0, 0), (0, 1))), best[:, None], 1)[:, 0]
                                 / np.maximum(weights.sum(1), 1e-300), 0.0)
                rows = batch.select([f.name for f in kept]).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                                                 names=[*rows.schema.names, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "lang_pred string", "score double"])
    return docs.mapInArrow(predict, schema)


def run_language_id(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from the samples."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang", "text")
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs.drop("lang"), model)
