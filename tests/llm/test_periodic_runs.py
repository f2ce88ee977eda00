"""The search for periodic runs against a direct search on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from meteoframe.llm.periodic_runs import WaveletTree, run_digests, with_periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((i, len(run), q))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts() -> list:
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a " * 5, "a " * 6, "b " + "a " * 3000, "é 漢字 😀 " * 9, "a b " * 3 + "a", "a b " * 4]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randrange(1, 5)):
            phrase = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
            words += phrase * rng.randrange(1, 9) + phrase[:rng.randrange(len(phrase))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    # Phrases longer than the smaller blocks, and a text above the size of one chunk.
    texts += [" ".join(f"w{i % p}" for i in range(4 * p + extra)) for p in (17, 32, 33, 100) for extra in (-1, 0, 5)]
    return texts + [" ".join(f"{i}" for i in range(400_000)) + " x y z" * 7]


def test_runs_and_what_is_left(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, n_words int")
    docs = docs.union(docs.filter("doc_id < 20"))
    rows = with_periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 20
    for row in rows:
        words = WORD.findall(texts[row["doc_id"]] or "")
        want = direct_runs(words) if len(words) < 5000 else [(400_000, 21, 3)]
        assert [tuple(r) for r in row["runs"]] == want
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row["n_words"] == len(words) and row["text"] == texts[row["doc_id"]]


def test_digests_name_the_strongest_run(spark):
    texts = _texts()[:-1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in run_digests(docs).collect():
        runs = direct_runs(WORD.findall(texts[row["doc_id"]] or ""))
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_no_rows(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_wavelet_tree_finds_successors():
    random_numbers = np.random.default_rng(2)
    for n in (1, 2, 9, 200):
        values = random_numbers.permutation(3 * n)[:n]
        first = random_numbers.integers(0, n, 300)
        last = np.minimum(n, first + random_numbers.integers(0, n + 1, 300))
        least = random_numbers.integers(0, 5 * n, 300)
        found = WaveletTree(values).successor(first, last, least)
        for a, b, x, got in zip(first, last, least, found):
            assert got == min((v for v in values[a:b] if v >= x), default=-1)
