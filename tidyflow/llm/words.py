"""Encode texts with a BPE tokenizers file, each distinct word once.

BPE never merges across words, so the ids of a text are those of its words in
a row. Most words of a corpus repeat: a task encodes each distinct one once and
copies its ids from then on.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

#: A space beside other white space, where a cut before it would change the ids.
_SPACE = r"[\pZ\s\x{1c}-\x{1f}\x{85}]"
_UNCUT = f"  |{_SPACE} ({_SPACE}|$)"
#: Words and ids that a task remembers at most before the next slice, and bytes of text that it encodes at once.
_MOST_WORDS, _MOST_IDS, _SLICE_BYTES = 3 << 19, 16 << 20, 4 << 20
#: Characters of the longest word whose ids the library's answers are kept for.
_SHORT = 64
#: Letters that every Unicode version knows, then signs.
_PLAIN = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: Byte-level models spell each byte as a printable character: those that have none, from U+0100 on.
_BYTES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

#: Ids of many words in one row, and how many each word has; -1 for a word that isn't known.
Ids = tuple[np.ndarray, np.ndarray]


class WordEncoder:
    """Encodes texts as the tokenizers library does with ``add_special_tokens=False``.

    ``find`` may know the ids of some words; the library merges the others.
    Tokenizers that drop spaces are asked for word after word, byte-level ones
    for each word with the space before it, and any other kind for whole texts.
    Words are remembered by a 64-bit hash.
    """

    def __init__(self, tokenizer_json: str, find: Callable[[list[str]], Ids] | None = None) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.find = find
        config = json.loads(tokenizer_json)
        cutter = config["pre_tokenizer"] or {}
        first = cutter.get("pretokenizers", [cutter])[0]
        self.drops_spaces = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
        self.byte_level = first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] and not config["normalizer"]
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes of the words seen so far
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one row, and where each text begins in it (and the end). A null text has none."""
        texts = texts.fill_null("")
        slices = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // _SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        parts = [self._encode(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
        pa.default_memory_pool().release_unused()  # several tasks share a machine
        sizes = [np.diff(ends) for _, ends in parts]
        return np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in parts)]), np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > _MOST_WORDS or len(self.ids) > _MOST_IDS:  # texts that are encoded whole have many ids each
            self._forget()
        whole = pc.match_substring_regex(texts, _UNCUT) if self.byte_level else pa.array(np.full(len(texts), not self.drops_spaces))
        words = split_words(pc.if_else(whole, "", texts))
        coded = words.flatten().dictionary_encode()
        listed, flat = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        if not self.drops_spaces:  # a text's first word has no space before it
            first = pc.if_else(whole, texts, words.flatten().take(pa.array(ends[:-1])))
            flat[ends[:-1]] = len(listed) + np.arange(len(texts))
            listed = [" " + word for word in listed] + first.to_pylist()
        at = self._look_up(listed)[flat]
        sizes, starts = self.sizes[at], self.starts[at]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        return self.ids[at], offsets[ends]

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Places of words in the memory, after adding those that it lacks."""
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        order = np.argsort(hashes)  # looked up in order, they are found several times faster
        hashes = hashes[order]
        missing = np.append(self.known, np.uint64(0))[np.searchsorted(self.known, hashes)] != hashes
        missing[1:] &= hashes[1:] != hashes[:-1]
        if missing.any():
            self._learn(hashes[missing], [words[i] for i in order[missing]])
        places = np.empty(len(words), np.int64)
        places[order] = np.searchsorted(self.known, hashes)
        return places

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = self.find(words) if self.find else (np.empty(0, np.int32), np.full(len(words), -1))
        unknown = np.flatnonzero(sizes < 0)
        merged, lengths = self.merge([words[i] for i in unknown])
        sizes = np.maximum(sizes, 0)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        sizes[unknown] = lengths
        starts[unknown] = len(self.ids) + len(ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.known, hashes)
        self.known, self.starts, self.sizes = np.insert(self.known, at, hashes), np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate((self.ids, ids, merged))

    def merge(self, words: list[str]) -> Ids:
        """Ids of words by the library's own merges, without any memory of words.

        Plain words go straight to its BPE model, which saves half of the time;
        closing signs are merged apart from them in any case.
        """
        ids, sizes = array("i"), np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            if plain := _PLAIN.fullmatch(word):
                core = plain[1].lower() if self.drops_spaces else plain[1]
                spelt = core.replace(" ", "Ġ") if core.isascii() else core.encode().decode("latin-1").translate(_BYTES)
                own = [token.id for token in self.tokenizer.model.tokenize(spelt)]
                own += self._library(plain[2]) if plain[2] else []
            else:
                own = self._library(word) if len(word) <= _SHORT else self.tokenizer.encode(word, add_special_tokens=False).ids
            ids.extend(own)
            sizes[i] = len(own)
        return np.array(ids, np.int32), sizes

    @functools.lru_cache(maxsize=1 << 10)
    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=1)
def task_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks find with the words it has learnt."""
    return WordEncoder(tokenizer_json)


def split_words(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts, " ")
