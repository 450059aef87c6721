"""Remove long passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Equal windows
are counted in Spark, and a word goes if any window over it occurs elsewhere,
so overlapping windows merge into maximal removal intervals.

Hashes travel packed: documents are dealt into chunks of bounded size, a chunk
sends each of its distinct hashes once to the hash's range, and gets back one
bit per hash. A passage that very many documents share thus costs one hash per
chunk and window. A corpus of very many chunks has as many ranges; its hashes
then travel by relays, so that no chunk sends more than a fixed number of pieces.

A hash has 96 bits, from two rolling sums. Among 10 trillion windows, the
chance that any two different ones share a hash is below 1 in 1,000.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Odd multipliers of the two rolling sums.
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: A window's hash: ``high`` decides its range, ``low`` tells apart windows that agree there.
_HASH = np.dtype([("high", "<u8"), ("low", "<u4")])
#: Bytes of text in a chunk, and the most pieces that a chunk sends.
_CHUNK_BYTES, _MOST_PIECES = 12 << 20, 1 << 12


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text, removed) for every row of ``documents``.

    Words are separated by ASCII white space and compared unchanged; a null
    text has none. ``removed`` lists (start, end) word positions, end exclusive,
    as judged on the input; ``kept_text`` joins the other words by one space.
    Repeated rows count as documents of their own, so they lose their passages.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = size // _CHUNK_BYTES + 1
    coarse = min(n_chunks, _MOST_PIECES)
    fine = -(-n_chunks // coarse)  # ranges within each coarse range, and relays that serve it
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).alias("chunk")
    texts = documents.select(chunk, F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces, answer = "sender bigint, receiver bigint, hashes binary", "sender bigint, receiver bigint, shared binary"
    sent = texts.groupBy("chunk").applyInArrow(_send(window, coarse, fine), pieces)
    if fine == 1:
        answers = sent.groupBy("receiver").applyInArrow(_answer, answer)
    else:
        found = sent.groupBy("receiver").applyInArrow(_relay(coarse, fine), pieces).groupBy("receiver").applyInArrow(_answer, answer)
        answers = sent.groupBy("receiver").cogroup(found.groupBy("sender")).applyInArrow(_answer_by_relay(coarse, fine), answer)
    return texts.groupBy("chunk").cogroup(answers.groupBy("sender")).applyInArrow(
        _remove(window, coarse, fine), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, removed array<struct<start:bigint,end:bigint>>")


def window_hashes(texts: list[str | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling hashes of all windows, the word each one starts at, and each text's first word (and the end).

    Words are numbered across all texts; no window spans two texts.
    """
    hashes = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) for words in map(split_words, texts)]
    ends = np.cumsum([0, *map(len, hashes)])
    words = np.concatenate([np.empty(0, np.uint64), *hashes])
    last = np.repeat(ends[1:], np.diff(ends)) - window  # where the last window of each word's text starts
    starts = np.flatnonzero(np.arange(len(words)) <= last)
    both = np.empty(len(starts), _HASH)
    both["high"] = _rolling_sums(words, starts, window, _BASES[0])
    both["low"] = _rolling_sums(words, starts, window, _BASES[1]) >> np.uint64(32)
    return both, starts, ends


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _rolling_sums(words: np.ndarray, starts: np.ndarray, window: int, base: int) -> np.ndarray:
    """For each start, the sum of ``words[start + i] * base**i`` over a window, modulo 2**64."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * _powers(base, len(words)), dtype=np.uint64)))
    return (sums[starts + window] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(words))[starts]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes, which of them occur more than once, and the place of each given hash among them."""
    order = np.argsort(hashes["high"])
    new = _differs(hashes[order])
    if (new[1:] & (np.diff(hashes["high"][order]) == 0)).any():  # different windows agree in ``high``
        order = np.lexsort((hashes["low"], hashes["high"]))
        new = _differs(hashes[order])
    first = np.flatnonzero(new)
    places = np.empty(len(hashes), np.int64)
    places[order] = np.cumsum(new) - 1
    return hashes[order[first]], np.diff(first, append=len(hashes)) > 1, places


def _differs(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash differs from the one before it."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes["high"][1:] != hashes["high"][:-1]) | (hashes["low"][1:] != hashes["low"][:-1])
    return new


def _cuts(hashes: np.ndarray, first: int, n: int, of: int) -> list[int]:
    """Where ranges ``first`` to ``first + n`` of ``of`` equal ones begin in the sorted ``hashes``, and the end."""
    return np.searchsorted(hashes["high"], np.array([(i << 64) // of for i in range(first, first + n)], np.uint64)).tolist() + [len(hashes)]


def _pieces(sender: int, hashes: np.ndarray, cuts: list[int], receivers: range) -> pa.Table:
    filled = [i for i in range(len(receivers)) if cuts[i] < cuts[i + 1]]
    return pa.table({"sender": pa.array([sender] * len(filled), pa.int64()), "receiver": pa.array([receivers[i] for i in filled], pa.int64()),
                     "hashes": pa.array([_packed(hashes[cuts[i]:cuts[i + 1]]) for i in filled], pa.binary())})


def _packed(hashes: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: the high ones of sorted hashes repeat, so Spark's shuffle compresses them."""
    return hashes.view(np.uint8).reshape(-1, _HASH.itemsize).T.tobytes()


def _send(window: int, coarse: int, fine: int) -> Callable[[pa.Table], pa.Table]:
    """A chunk's hashes, one piece for each coarse range; relay ``chunk % fine`` of the range receives it."""
    def send(texts: pa.Table) -> pa.Table:
        chunk = texts["chunk"][0].as_py()
        hashes, _, _ = _distinct(window_hashes(texts["text"].to_pylist(), window)[0])
        return _pieces(chunk, hashes, _cuts(hashes, 0, coarse, coarse), range(chunk % fine, coarse * fine, fine))

    return send


def _relay(coarse: int, fine: int) -> Callable[[pa.Table], pa.Table]:
    """What one relay has received, sent on to the ranges within its coarse range."""
    def relay(sent: pa.Table) -> pa.Table:
        own = sent["receiver"][0].as_py()
        first = own - own % fine
        hashes, _, _ = _distinct(_joined(sent))
        return _pieces(own, hashes, _cuts(hashes, first, fine, coarse * fine), range(first, first + fine))

    return relay


def _joined(sent: pa.Table) -> np.ndarray:
    columns = (np.frombuffer(piece, np.uint8).reshape(_HASH.itemsize, -1) for piece in sent["hashes"].to_pylist())
    return np.concatenate([np.empty((0, _HASH.itemsize), np.uint8), *(x.T for x in columns)]).view(_HASH).ravel()


def _answer(sent: pa.Table) -> pa.Table:
    """For each hash of each piece, a bit that says whether another piece has it too."""
    _, repeated, places = _distinct(_joined(sent))
    return _bits(sent, repeated[places])


def _answer_by_relay(coarse: int, fine: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The same, where pieces that other relays received count as well."""
    def answer(sent: pa.Table, found: pa.Table) -> pa.Table:
        own = sent["receiver"][0].as_py()
        first = own - own % fine
        hashes, repeated, places = _distinct(_joined(sent))
        _mark(repeated, found, _cuts(hashes, first, fine, coarse * fine), lambda receiver: receiver - first)
        return _bits(sent, repeated[places])

    return answer


def _bits(sent: pa.Table, shared: np.ndarray) -> pa.Table:
    ends = np.cumsum([0, *(len(piece) // _HASH.itemsize for piece in sent["hashes"].to_pylist())])
    return pa.table({"sender": sent["sender"], "receiver": sent["receiver"],
                     "shared": pa.array([np.packbits(shared[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})


def _mark(repeated: np.ndarray, answers: pa.Table, cuts: list[int], piece: Callable[[int], int]) -> None:
    """Add the answers to what is known to be repeated; ``piece`` tells which of the pieces a receiver had."""
    for i, shared in zip(map(piece, answers["receiver"].to_pylist()), answers["shared"].to_pylist()):
        repeated[cuts[i]:cuts[i + 1]] |= np.unpackbits(np.frombuffer(shared, np.uint8), count=cuts[i + 1] - cuts[i]).astype(bool)


def _remove(window: int, coarse: int, fine: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        listed = texts["text"].to_pylist()
        hashes, starts, ends = window_hashes(listed, window)
        distinct, repeated, places = _distinct(hashes)
        _mark(repeated, answers, _cuts(distinct, 0, coarse, coarse), lambda receiver: receiver // fine)
        starts = starts[repeated[places]]
        steps = np.zeros(ends[-1] + 1, np.int64)
        steps[starts] += 1
        steps[starts + window] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        cleaned = [_cut(text, gone[a:b]) for text, a, b in zip(listed, ends, ends[1:])]
        return pa.table({
            "doc_id": texts["doc_id"], "n_words": pa.array(np.diff(ends)), "n_removed": pa.array([int(gone[a:b].sum()) for a, b in zip(ends, ends[1:])], pa.int64()),
            "kept_text": pa.array([text for text, _ in cleaned], pa.string()),
            "removed": pa.array([spans for _, spans in cleaned], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))})

    return remove


def _cut(text: str | None, gone: np.ndarray) -> tuple[str, list[dict[str, int]]]:
    """The words that stay, and where the others were."""
    words = split_words(text)
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    kept = [word for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)]) for word in words[a:b]]
    return b" ".join(kept).decode(), [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
