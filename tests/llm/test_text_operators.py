"""Text operators against brute-force versions on small texts made up for these tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteoframe.llm import jaccard_join, line_dedup, packing, piece_encoding, repetition_rules, substring_dedup, token_files
from meteoframe.llm.language_id import fit_language_model, with_language
from meteoframe.llm.quality_neighbours import fit_neighbour_model, with_quality
from meteoframe.llm.text_arrays import text_chunks
from meteoframe.llm.token_ids import read_tokenizer
from meteoframe.llm.vector_search import Index, nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "é 漢字 😀", "a " * 3000]


def _texts(seed: int, n: int, length: int, vocabulary: int = 400) -> list:
    rng = random.Random(seed)
    words = lambda k: [f"w{rng.randrange(vocabulary)}" for _ in range(k)]
    texts = [words(rng.randrange(length)) for _ in range(n)]
    for _ in range(n):
        a, b = rng.randrange(n), rng.randrange(n)
        texts[a] = texts[a][:7] + texts[b] if rng.random() < 0.5 else texts[b][:-3] + words(2)
    return ODD + [rng.choice([" ", "\n"]).join(t) for t in texts]


def _table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string, n_words long")


def test_repetition_measures(spark):
    texts = _texts(1, 60, 40, 6)
    rows = repetition_rules.with_repetition_measures(_table(spark, texts), min_repeat=4).collect()
    for row in rows:
        words = WORD.findall(texts[row["doc_id"]] or "")

        def covered(k):
            places = defaultdict(list)
            for i in range(len(words) - k + 1):
                places[tuple(words[i:i + k])].append(i)
            return len({j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + k)})

        assert (row["n_words"], row["n_repeat_words"]) == (len(words), covered(3))
        if len(words) < 1000:
            longest = max((k for k in range(4, len(words)) if covered(k)), default=0)
            assert (row["n_covered_words"], row["longest_repeat"]) == (covered(4), longest)


@pytest.mark.parametrize("min_words", [1, 2, 3, 5, 9])
def test_later_copies_of_maximal_line_runs_go(spark, min_words):
    rng = random.Random(3)
    texts = ODD + ["\n".join(rng.choice(["a", "b ", "c", "", "  ", "d e", "f g h", "漢字"]) for _ in range(rng.randrange(12)))
                   for _ in range(50)]
    texts += ["\n".join(["x", "y"] * 30), "\n".join(["x", "y"] * 30), texts[20] + "\n" + texts[21]]
    full = [[(i, line.strip(" \t\r\f\v")) for i, line in enumerate((text or "").split("\n")) if line.strip(" \t\r\f\v")]
            for text in texts]
    words = lambda lines: sum(len(re.findall("[漢字]|[^\\s漢字]+", line)) for _, line in lines)
    places = [(doc, p) for doc, lines in enumerate(full) for p in range(len(lines))]
    gone = set()
    for at, (doc, p) in enumerate(places):
        for earlier, q in places[:at]:
            n = 0
            while p + n < len(full[doc]) and q + n < len(full[earlier]) and full[doc][p + n][1] == full[earlier][q + n][1]:
                n += 1
            whole = p == q == 0 and n == len(full[doc]) == len(full[earlier])
            if n and (words(full[doc][p:p + n]) >= min_words or whole and doc != earlier):
                gone |= {(doc, i) for i, _ in full[doc][p:p + n]}
    want = {doc: None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone)
            for doc, text in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, places string, removed boolean")
    found = line_dedup.drop_repeated_lines(docs, min_words).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want
    assert all(r["places"] == "x" and r["removed"] for r in found)
    assert {r["doc_id"]: r["n_removed_lines"] for r in found if r["n_removed_lines"]} == dict(Counter(doc for doc, _ in gone))


def test_repeated_rows_and_an_empty_table_of_lines(spark):
    long = "one two three four five six seven eight nine ten"
    rows = [(1, long), (1, long), (2, f"Title\n{long}"), (2, f"Title\n{long}"), (3, "Title"), (None, "Title"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["text"], r["n_lines"]) for r in line_dedup.drop_repeated_lines(docs).collect() if r["text"] is not None)
    assert found == [("1", long, 1)] * 2 + [("2", "Title", 2)] * 2 + [("3", "", 1), ("None", "Title", 1)]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def _near_copies(seed: int, n: int, length: int = 80) -> list[str]:
    """Copies of one text with up to four words replaced: about half of their pairs are linked."""
    rng = random.Random(seed)
    copies = [[f"base{i}" for i in range(length)] for _ in range(n)]
    for words in copies:
        for _ in range(rng.randrange(5)):
            words[rng.randrange(length)] = f"new{rng.randrange(9999)}"
    return [" ".join(words) for words in copies]


def test_similar_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ELEMENTS", 400)
    texts = _texts(5, 120, 90) + _near_copies(6, 60)
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and 100 * len(x & y) >= 80 * len(x | y)]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.similar_groups(_table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_shared_passages(spark):
    texts = _texts(7, 80, 60)
    first, want = {}, {}
    for doc, text in enumerate(texts):
        words = WORD.findall(text or "")
        for i in range(len(words) - 9):
            first.setdefault(tuple(words[i:i + 10]), doc)
        gone = {j for i in range(len(words) - 9) if first[tuple(words[i:i + 10])] < doc for j in range(i, i + 10)}
        want[doc] = [w for i, w in enumerate(words) if i not in gone]
    found = substring_dedup.drop_shared_passages(_table(spark, texts), window=10).collect()
    assert {r["doc_id"]: WORD.findall(r["text"] or "") for r in found} == want


def test_token_files_and_packing_hold_every_id(spark, scratch):
    from tokenizers import Tokenizer

    texts, definition = _texts(9, 40, 300), read_tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    docs = _table(spark, texts)
    token_files.write_token_files(docs, f"{scratch}/ids", definition, 2)
    start = 0
    for row in sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect()):
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, want[row["doc_id"]])
        start += len(want[row["doc_id"]])
    sequences, packed = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, definition, 2, capacity=256).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        packed[row["doc_id"]].append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in packed.items()} == want
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_pieces_decode_to_the_same_text(spark):
    model = piece_encoding.read_model("piece_bpe_32k.model")
    texts = [*_texts(11, 20, 50), "  two  spaces ", "\x00\x01"]
    found = piece_encoding.decode_pieces(piece_encoding.encode_pieces(_table(spark, texts), model), model)
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == texts


def test_memory_for_pieces_does_not_grow_with_the_batch():
    model = piece_encoding.read_model("piece_bpe_32k.model")
    pieces = piece_encoding.pieces_of(model)
    assert pieces.goto.nbytes < 32 << 20
    rng = random.Random(12)
    texts = [" " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(1000)) for _ in range(500)]
    ids = []
    for _, chunk in text_chunks(pa.record_batch({"text": texts}), max_bytes=piece_encoding.SPLIT_BYTES):
        found, before = pieces.encode(chunk)
        ids += [found[a:b].astype("<u4").tobytes() for a, b in zip(before, before[1:])]
    batch, row = pa.record_batch({"ids": [None, *ids, b""]}), 0
    expected = [None, *(t[1:] for t in texts), ""]
    piece_encoding.written_pieces(model)
    tracemalloc.start()
    for part in piece_encoding.decoded_batches(iter([batch]), model, "text"):
        assert part.column("text").to_pylist() == expected[row:row + len(part)]
        row += len(part)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row == len(expected)
    assert most < batch.nbytes / 4


def test_classifiers_on_held_out_texts_and_without_any(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").select("doc_id", "quality")
    learned = docs.filter("doc_id % 3 != 1")
    scored = with_quality(docs.filter("doc_id % 3 = 1"), fit_neighbour_model(learned, labels, "quality"))
    assert scored.join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0] > 0.95
    model = fit_language_model(learned)
    named = with_language(docs.filter("doc_id % 3 = 1"), model)
    assert named.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
    odd = with_language(_table(spark, [None, "", "12 !"]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}


def test_pieces_have_the_best_total_score(spark):
    """Compared with a plain search over all ways to split each word."""
    from sentencepiece import SentencePieceProcessor

    model = piece_encoding.read_model("piece_bpe_32k.model")
    known = SentencePieceProcessor(model_proto=model)
    pieces = piece_encoding.pieces_of(model)
    scores = {w: known.get_score(i) for i, w in enumerate(piece_encoding.written_pieces(model))
              if w and not known.is_byte(i)}
    rng = random.Random(6)
    texts = ["".join(rng.choice("aaeinorst é漢") for _ in range(rng.randrange(1, 25))) for _ in range(60)]
    for row in piece_encoding.encode_pieces(_table(spark, texts), model).collect():
        data = (" " + texts[row["doc_id"]]).encode()
        best = [0.0]
        for end in range(1, len(data) + 1):
            best.append(max([best[end - 1] + pieces.byte_score] + [
                best[start] + scores[data[start:end]] for start in range(end) if data[start:end] in scores]))
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert sum(pieces.byte_score if known.is_byte(i) else known.get_score(i) for i in ids) == pytest.approx(best[-1])


def test_packing_is_as_tight_as_a_plain_best_fit(spark):
    rng = random.Random(8)
    docs = _table(spark, [" ".join(rng.choice(["tree", "bird"]) for _ in range(rng.randrange(1, 600))) for _ in range(120)])
    rows = packing.pack_documents(docs, read_tokenizer("word_bpe_49k.json"), 1, capacity=256).collect()
    pieces = sorted((r["length"] for r in rows), reverse=True)
    room: list[int] = []
    for length in pieces:
        fitting = [i for i, free in enumerate(room) if free >= length]
        if fitting:
            room[min(fitting, key=lambda i: room[i])] -= length
        else:
            room.append(256 - length)
    assert len({r["sequence_id"] for r in rows}) <= len(room) + 1


def test_a_language_is_learned_from_whole_texts_and_may_be_unknown(spark):
    """All documents open with the same long notice, made up for this test."""
    rng = random.Random(3)
    notice = "This notice may be copied freely. " * 40
    words = {"x": ["kala", "meri", "tuuli", "saari"], "y": ["vento", "mare", "isola", "pesce"]}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    docs = spark.createDataFrame([(i, lang, notice + text(lang, 300)) for i in range(20) for lang in "xy"],
                                 "doc_id long, lang string, text string")
    new = spark.createDataFrame([(lang, text(lang, 40), True) for lang in "xyxy"], "lang string, text string, _letters boolean")
    found = with_language(new, fit_language_model(docs)).collect()
    assert all(r["lang_pred"] == r["lang"] and r["_letters"] for r in found)
    for nothing in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        found = with_language(new, fit_language_model(nothing)).collect()
        assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}


def test_quality_follows_the_wording_of_alike_texts(spark):
    rng = random.Random(4)
    words = {0: ["spam", "deal", "cash", "gold"], 1: ["leaf", "tree", "bird", "pond"]}
    text = lambda label: " ".join(rng.choice(words[label]) for _ in range(60))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(120)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    known = fit_neighbour_model(docs.filter("doc_id < 80"), labels, "quality")
    scored = with_quality(docs.filter("doc_id >= 80"), known).collect()
    assert len(scored) == 40 and all(r["predicted"] == r["doc_id"] % 2 for r in scored)
    dealt_anew = fit_neighbour_model(docs.filter("doc_id < 80").repartition(7), labels, "quality")
    assert {r["doc_id"]: r["score"] for r in with_quality(docs.filter("doc_id >= 80"), dealt_anew).collect()} == {
        r["doc_id"]: r["score"] for r in scored}
    nothing = fit_neighbour_model(docs, labels.limit(0), "quality")
    assert {r["score"] for r in with_quality(docs, nothing).collect()} == {0.5}


def test_nearest_vectors_without_clusters(spark):
    rng = np.random.default_rng(5)
    known = rng.normal(size=(600, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(known)] + [
        (1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_vectors(table, table.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row["vec_id"])
        assert row["score"] == pytest.approx(float(known[row["query_id"]] @ known[row["vec_id"]]))
    best = {q: [int(i) for i in np.argsort(-known @ known[q]) if i != q][:10] for q in range(0, 600, 20)}
    assert set(found) == set(best)
    assert np.mean([len({*found[q]} & {*best[q]}) / 10 for q in best]) >= 0.9


def test_clustered_vectors_need_few_lists():
    random = np.random.default_rng(9)
    centres = random.normal(size=(40, 24)) * 6
    clustered = centres[random.integers(0, 40, 4000)] + random.normal(size=(4000, 24))
    index = lambda sample: Index(sample, float(np.linalg.norm(sample, axis=1).max()))
    few, many = index(clustered), index(random.normal(size=(4000, 24)))
    assert few.probed < len(few.centres) / 3 < many.probed


def test_nearest_vectors_of_a_small_table(spark, sf_medium):
    table = spark.read.parquet(f"{sf_medium}/embeddings.parquet").select("vec_id", "embedding")
    rows = table.collect()
    ids, known = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows])
    found = defaultdict(set)
    for row in nearest_vectors(table, table.filter("vec_id % 20 = 0")).collect():
        found[row["query_id"]].add(row["vec_id"])
    shares = []
    for q in np.flatnonzero(ids % 20 == 0):
        order = np.argsort(-known @ known[q])
        shares.append(len(found[ids[q]] & set(ids[order[order != q][:20]].tolist())) / 20)
    assert np.mean(shares) >= 0.93


def test_remembered_units_are_encoded_again_only_after_they_were_forgotten():
    from meteoframe.llm.token_ids import RememberedUnits

    asked = []

    def encode(units):
        asked.extend(units)
        return [list(range(int(u), int(u) + int(u) % 4)) for u in units]

    units = RememberedUnits(encode, limit=3)

    def ids_of(*numbers):
        starts, lengths = units.find(np.array(numbers, np.uint64), lambda places: [str(numbers[i]) for i in places])
        return [units.ids[a:a + n].tolist() for a, n in zip(starts, lengths)]

    assert ids_of(2, 4, 7) == [[2, 3], [], [7, 8, 9]]
    assert ids_of(1, 4, 5, 7, 9) == [[1], [], [5], [7, 8, 9], [9]] and asked == ["2", "4", "7", "1", "5", "9"]
    assert ids_of(3, 7) == [[3, 4, 5], [7, 8, 9]] and len(units.hashes) == 7
    # More than twice the limit are known now: the three that were met last stay.
    assert ids_of(2, 3, 7) == [[2, 3], [3, 4, 5], [7, 8, 9]] and asked[6:] == ["3", "2"]
    assert len(units.hashes) == 4
