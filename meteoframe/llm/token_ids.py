"""Token ids of many texts, computed once for each distinct word.

A tokenizer that splits text before merging never joins characters across a cut
between a word and the white space after it. Texts are therefore encoded in units
of white space plus word, without the punctuation behind it, and a worker remembers the
ids of units it has met lately.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from meteoframe.llm.text_arrays import BYTE_BASE, BYTE_CODES, Texts, span_hashes

#: Units that a worker remembers at least; it forgets others once they are twice as many.
REMEMBERED_UNITS = 400_000
#: Punctuation that starts a unit of its own behind a letter.
PUNCTUATION = b".,;:!?*$%&#"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _unit_starts(texts: Texts, stops: np.ndarray) -> np.ndarray:
    """Where white space follows a word or one of ``stops`` a letter, and where rows start.

    White space outside ASCII can form one run with what follows it, so there
    is no cut behind the code blocks that hold such characters.
    """
    data, space = texts.data, ~texts.in_word
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1]
    wide = np.zeros(len(data), bool)
    wide[2:] = (data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0))
    lead = data[:-3].astype(np.uint16) << 8 | data[1:-2]
    wide[3:] |= np.isin(lead, (0xE19A, 0xE280, 0xE281, 0xE380))
    cut &= ~wide
    letter = (data[:-1] | 0x20) - np.uint8(97) < 26
    cut[1:] |= letter & stops[data[1:]]
    cut[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class RememberedUnits:
    """Ids of the units met lately, in arrays ordered by the units' hashes.

    Units that are known cost no Python step of their own. Beyond twice ``limit`` units, only
    the ``limit`` that were met last are kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = REMEMBERED_UNITS):
        self.encode, self.limit, self.turn = encode, limit, 0
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        #: Where the ids of each unit start, how many they are, and when it was last met.
        self.starts, self.lengths, self.met = (np.zeros(0, np.int64) for _ in range(3))

    def find(self, hashes: np.ndarray, text_of: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``self.ids`` and number of the ids of each unit; ``hashes`` ascend without repeats.

        ``text_of`` gives the texts of the units at some places of ``hashes``.
        """
        self.turn += 1
        if len(self.hashes) > 2 * self.limit:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        fresh = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        fresh[inside] = self.hashes[at[inside]] != hashes[inside]
        if fresh.any():
            coded = self.encode(text_of(np.flatnonzero(fresh)))
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            ids = np.fromiter(chain.from_iterable(coded), np.uint32, lengths.sum())
            place = at[fresh]
            self.hashes = np.insert(self.hashes, place, hashes[fresh])
            self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, place, lengths)
            self.met = np.insert(self.met, place, self.turn)
            self.ids = np.concatenate([self.ids, ids])
            at += np.cumsum(fresh) - fresh
        self.met[at] = self.turn
        return self.starts[at], self.lengths[at]

    def _forget(self) -> None:
        kept = np.sort(np.argpartition(-self.met, self.limit)[:self.limit])
        self.ids = self.ids[spans(self.starts[kept], self.lengths[kept])]
        self.hashes, self.lengths, self.met = self.hashes[kept], self.lengths[kept], self.met[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start .. start + length - 1`` of all spans, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


@lru_cache(maxsize=2)
def unit_encoder(definition: str) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their ids and the number of ids before each row."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    # A token that the tokenizer looks for in raw text must not be cut.
    whole = "".join(t["content"] for t in json.loads(definition).get("added_tokens") or ()).encode()
    stops = np.isin(np.arange(256), [c for c in PUNCTUATION if c not in whole])

    def encode_units(units: list[str]) -> list[list[int]]:
        return [c.ids for i in range(0, len(units), 4096)
                for c in tokenizer.encode_batch(units[i:i + 4096], add_special_tokens=False)]

    remembered = RememberedUnits(encode_units)

    def encode(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        starts = _unit_starts(texts, stops)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], len(texts.data))
        hashes = span_hashes(BYTE_CODES[texts.data], starts, ends, BYTE_BASE)
        order = np.argsort(hashes)
        ordered = hashes[order]
        is_new = np.append(True, ordered[1:] != ordered[:-1])
        firsts = order[is_new]
        unit = np.empty(len(order), np.int64)
        unit[order] = np.cumsum(is_new) - 1

        def text_of(places: np.ndarray) -> list[str]:
            raw, chosen = texts.data.tobytes(), firsts[places]
            return [raw[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())]

        first_id, lengths = remembered.find(ordered[is_new], text_of)
        each = lengths[unit]
        total = np.concatenate([[0], np.cumsum(each)])
        return remembered.ids[spans(first_id[unit], each)], total[np.searchsorted(starts, texts.offsets)]

    return encode
