"""Find documents that hold passages of a benchmark, even with words replaced.

Spaced seeds find the places: a mask picks some words of a short window and
ignores the others, so a replaced word at an ignored position does not hide the
match. Wherever a document and a benchmark item agree on a mask's words, the
two are laid side by side and every stretch of words is checked.

The benchmark is held in memory in blocks of bounded size; documents are read
once and never shuffled.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Word positions that count. Any 13 words with at most 2 of them replaced match one of these masks somewhere.
_MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
_SPAN, _COVERED = 8, 13
#: Items of fewer words say too little to be found with words replaced.
_LEAST_WORDS = 8
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which have no spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK_BYTES, _PLACES = 32 << 20, 1 << 14


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, min_words: int = 13, min_equal: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, end, item_start, n_equal) for every benchmark passage in a document.

    A passage is a run of overlapping stretches of ``min_words`` words (or of a
    whole shorter item) in which at least ``min_equal`` of the words are equal,
    case and punctuation aside. Items of fewer than 8 words must be there word
    for word. Positions count words; in scripts without spaces every letter is
    one. Null texts hold nothing. Repeated documents are reported each, repeated
    items once.
    """
    rows = documents.select("doc_id", _overlaps(documents, benchmark, min_words, min_equal).alias("found"))
    return rows.select("doc_id", F.inline("found"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_words: int = 13, min_equal: float = 0.8) -> DataFrame:
    """The rows of ``documents`` in which no benchmark passage is found."""
    return documents.where(F.size(_overlaps(documents, benchmark, min_words, min_equal)) == 0)


def _overlaps(documents: DataFrame, benchmark: DataFrame, min_words: int, min_equal: float) -> Column:
    """Column of all passages found in ``documents.text``, from one function for each benchmark block."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BLOCK_BYTES + 1
    kind = "array<struct<item_id:bigint,start:bigint,end:bigint,item_start:bigint,n_equal:bigint>>"
    found = []
    for i in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
        shared = documents.sparkSession.sparkContext.broadcast(SeedIndex.of(own["item_id"].to_pylist(), own["text"].to_pylist(), min_words, min_equal))
        search = F.arrow_udf(lambda texts, shared=shared: shared.value.search(texts), kind)
        found.append(search.asNondeterministic()(documents["text"]))  # so that it runs once a row
    return F.concat(*found)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' lower-case words in one row, and where each text begins in it (and the end)."""
    spaced = (t if t.isascii() else _UNSPACED.sub(r" \g<0> ", t) for t in (t or "" for t in texts))
    hashes = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) for words in (_WORD.findall(t.lower().encode()) for t in spaced)]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.cumsum([0, *map(len, hashes)])


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the words that ``mask`` picks, for every window that fits."""
    n = max(0, len(words) - mask[-1])
    return sum((words[i : i + n] * np.uint64(pow(_FACTOR, k, 1 << 64)) for k, i in enumerate(mask, 1)), np.full(n, xxh3_64_intdigest(repr(mask)), np.uint64))


def _replaceable(item_words: int, min_words: int, min_equal: float) -> int:
    """How many words of a stretch may differ, in an item of so many words."""
    size = min(min_words, item_words)
    return 0 if item_words < _LEAST_WORDS else max(0, min(size - 1, size - math.ceil(min_equal * size)))


def short_masks(size: int, replaced: int) -> list[tuple[int, ...]]:
    """Masks for a whole stretch of ``size`` words, one of which avoids any ``replaced`` words.

    The stretch is cut into three groups more than words may be replaced, and
    each mask picks three groups.
    """
    groups = [g.tolist() for g in np.array_split(np.arange(size), min(size, replaced + 3))]
    return [tuple(i for g in picked for i in g) for picked in combinations(groups, len(groups) - replaced)]


@dataclass
class SeedIndex:
    """Seed hashes of benchmark items, sorted, with the word each one starts at."""

    item_ids: np.ndarray
    words: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    filled: np.ndarray
    masks: list[tuple[int, ...]]
    min_words: int
    min_equal: float

    @classmethod
    def of(cls, item_ids: list[int | None], texts: list[str], min_words: int, min_equal: float) -> SeedIndex:
        words, ends = word_hashes(texts)
        sizes = np.diff(ends)
        left = np.repeat(ends[1:], sizes) - np.arange(len(words))
        kinds = np.minimum(sizes, max(min_words, _LEAST_WORDS))  # items of one kind share their masks
        kind_of_word = np.repeat(kinds, sizes)
        seeds, places, masks = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
        for kind in np.unique(kinds[kinds > 0]).tolist():
            size = min(min_words, kind)
            replaced = _replaceable(kind, min_words, min_equal)
            # With fewer than 3 replaced words for every 13, some 13 words in a row have at most 2.
            own, span = (_MASKS, _SPAN) if replaced < 3 * (size // _COVERED) else (short_masks(size, replaced), size)
            starts = np.flatnonzero((kind_of_word == kind) & (left >= span))
            seeds += [_seeds(words, mask)[starts] for mask in own]
            places += [starts] * len(own)
            masks += own
        seeds, places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(seeds, kind="stable")
        filled = np.zeros(1 << 22, bool)  # a first look that most windows of a document do not pass
        filled[seeds >> np.uint64(42)] = True
        return cls(np.array([-1 if i is None else i for i in item_ids], np.int64), words, ends, seeds[order], places[order], filled, list(dict.fromkeys(masks)), min_words, min_equal)

    def search(self, texts: pa.Array) -> pa.Array:
        words, ends = word_hashes(texts.to_pylist())
        found: list[list[dict[str, int]]] = [[] for _ in texts]
        for text, item, shift in self._alignments(words, ends):
            found[text] += self._passages(words[ends[text] : ends[text + 1]], item, shift)
        kind = pa.struct({k: pa.int64() for k in ("item_id", "start", "end", "item_start", "n_equal")})
        return pa.array(found, pa.list_(kind))

    def _alignments(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, shift) wherever seeds agree: word i of the item stands beside word i + shift of the text."""
        pairs = [np.empty((0, 3), np.int64)]
        for mask in self.masks:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(self.filled[seeds >> np.uint64(42)])
            for at in np.split(at, range(_PLACES, len(at), _PLACES)):
                low, high = np.searchsorted(self.seeds, seeds[at]), np.searchsorted(self.seeds, seeds[at], "right")
                n = high - low
                place = self.places[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                at = np.repeat(at, n)
                text, item = np.searchsorted(ends, at, "right") - 1, np.searchsorted(self.ends, place, "right") - 1
                pairs.append(np.unique(np.stack([text, item, at - ends[text] - place + self.ends[item]], axis=1), axis=0))
        return [tuple(x) for x in np.unique(np.concatenate(pairs), axis=0).tolist()]

    def _passages(self, text: np.ndarray, item: int, shift: int) -> list[dict[str, int]]:
        """Where enough words are equal, with the item laid beside the text."""
        own = self.words[self.ends[item] : self.ends[item + 1]]
        first, last = max(0, -shift), min(len(own), len(text) - shift)
        size = min(self.min_words, len(own))
        if last - first < size:
            return []
        equal = np.concatenate(([0], np.cumsum(own[first:last] == text[first + shift : last + shift])))
        good = np.flatnonzero(equal[size:] - equal[:-size] >= size - _replaceable(len(own), self.min_words, self.min_equal))
        if not len(good):
            return []
        cuts = np.flatnonzero(np.diff(good) > size) + 1
        return [{"item_id": int(self.item_ids[item]), "start": int(run[0]) + first + shift, "end": int(run[-1]) + size + first + shift,
                 "item_start": int(run[0]) + first, "n_equal": int(equal[run[-1] + size] - equal[run[0]])} for run in np.split(good, cuts)]
