"""Fingerprint groups against a comparison of all pairs, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from meteoframe.llm.simhash_join import (
    allocated_thresholds, close_fingerprints, divided, fingerprint_groups, pigeonhole_masks)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in fingerprints}
    pairs = [(a, b) for a, b in combinations(sorted(fingerprints), 2)
             if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_documents_are_grouped_like_by_comparing_all(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one two", "ONE two", "É é", "long " * 2000]
    texts += [" ".join(f"w{rng.randrange(90)}" for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    for _ in range(80):
        words = rng.choice(texts[8:]).split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append("\n".join(words))
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string")
    found = {r["doc_id"]: r for r in fingerprint_groups(docs.union(docs.filter("doc_id < 15"))).collect()}
    fingerprints = {i + 5: direct_fingerprint(t) for i, t in enumerate(texts)}
    groups = direct_groups(fingerprints)
    assert len(set(groups.values())) < len(texts) - 20
    for i, fingerprint in fingerprints.items():
        assert found[i]["fingerprint"] % (1 << 64) == fingerprint
        assert found[i]["component_id"] == groups[i]


def test_rows_without_an_id_name_no_group(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e f g h i"), (None, None)],
                                 "doc_id long, text string")
    found = fingerprint_groups(docs).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(None, 7), (7, 7), (None, None)}
    assert len(found) == 4
    assert fingerprint_groups(docs.limit(0)).collect() == []


def test_a_large_group_of_close_fingerprints_loses_no_pair(spark):
    """3,000 fingerprints that share 52 bits meet in every probe of the first round."""
    rng = random.Random(8)
    base, free = rng.getrandbits(64), rng.sample(range(64), 12)
    values = set()
    while len(values) < 3000:
        values.add(base ^ sum(1 << b for b in free if rng.random() < 0.5))
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    frame = spark.createDataFrame([(int(v),) for v in signed], "fingerprint long")
    found = {(r["left"], r["right"]) for r in close_fingerprints(frame).collect()}
    ordered = np.sort(signed)
    want = set()
    for i, v in enumerate(ordered):
        near = np.bitwise_count((ordered[i + 1:] ^ v).view(np.uint64)) <= 2
        want |= {(int(v), int(w)) for w in ordered[i + 1:][near]}
    assert found == want


@pytest.mark.parametrize("total", [100, 10**7, 10**11])
def test_masks_leave_out_no_close_pair(total):
    sample = np.random.default_rng(3).integers(0, 2**63, 500).astype(np.uint64)
    masks = pigeonhole_masks(sample, total)
    differences = [0] + [1 << a for a in range(64)] + [1 << a | 1 << b for a, b in combinations(range(64), 2)]
    assert all(any(d & m == 0 for m in masks) for d in differences)
    assert all(any(d & m == 0 for m in divided(masks[0])) for d in differences if d & masks[0] == 0)


def test_thresholds_are_the_cheapest():
    costs = [[0.0, 5, 9, 20], [0.0, 1, 30, 90], [0.0, 7, 8, 9]]
    want = min((sum(row[t + 1] for row, t in zip(costs, ts)), list(ts))
               for ts in np.ndindex(4, 4, 4) for ts in [tuple(t - 1 for t in ts)] if sum(ts) == 0)
    assert allocated_thresholds(costs, 0) == want
