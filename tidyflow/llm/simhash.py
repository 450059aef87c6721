"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Two documents are linked if the 64-bit fingerprints of their word shingles
differ in a few bits. Candidates are found without comparing all pairs:

1. The 64 bits are cut into one segment more than bits may differ. Linked
   fingerprints agree on at least one segment, so only fingerprints with an
   equal segment meet. Those with an oversized segment in common are dealt
   into blocks, and every two blocks meet. Very large tables have one segment
   more and two must be equal, so that few fingerprints meet by chance.
2. Fingerprints that meet are sorted by Gray rank, which puts similar bit
   patterns side by side, and grouped into a tree. A node holds the bits that
   all fingerprints below it share. Two nodes whose shared bits already differ
   too much are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidyflow.llm.components import connected_components

_SEED = 42
_LANES = np.uint64(0x0101010101010101)
#: Fingerprints in one block of an oversized group, children of a tree node, and node pairs handled at once.
_BLOCK, _FANOUT, _PAIRS = 1 << 15, 8, 1 << 20
#: From so many documents on, fingerprints meet only if two segments are equal.
_MANY = 1 << 27


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half of their hashes.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    n = max(1, len(words) - shingle_words + 1)
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, n)
    # Eight counters fit in a word: each holds one bit of 255 hashes at most.
    lanes = ((padded >> np.arange(8, dtype=np.uint64)[:, None]) & _LANES).reshape(8, -1, 255).sum(axis=2)
    counts = lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)  # [bit of the byte, byte]
    return int.from_bytes(np.packbits(2 * counts.T > n, axis=1, bitorder="little").tobytes(), "little")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document: one row for each row of ``documents``.

    ``fingerprint`` is a bigint with the 64 bits. ``component_id`` is the
    smallest doc_id that links reach, the document itself included; it is null
    only where all of them are null. Documents without words link to each other.
    """
    rows, rooted = _rooted_fingerprints(documents, shingle_words, max_bits)
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_fingerprint = rooted.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest doc_id, nulls last.

    Of several such rows, those with the smallest fingerprint are preferred;
    any one of these stays.
    """
    rows, rooted = _rooted_fingerprints(documents, shingle_words, max_bits)
    first = F.min(F.struct(F.col("least").isNull().alias("unnumbered"), F.col("least").alias("kept_id"), F.col("fingerprint").alias("kept_fingerprint")))
    kept = rooted.groupBy("root").agg(first.alias("first")).select("first.kept_id", "first.kept_fingerprint").checkpoint()
    repeated = rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    shared = kept.join(repeated, kept["kept_id"] == repeated["doc_id"], "left_semi").union(kept.where("kept_id is null")).checkpoint()
    if shared.isEmpty():
        return documents.join(kept, documents["doc_id"] == kept["kept_id"], "left_semi")
    alone = kept.join(shared.select(F.col("kept_id").alias("shared_id")), F.col("kept_id") == F.col("shared_id"), "left_anti").where("kept_id is not null")
    mark = "_".join(["fingerprint", *documents.columns])  # longer than any name in use
    marked = documents.withColumn(mark, _hashed(shingle_words)("text"))
    same = marked["doc_id"].eqNullSafe(shared["kept_id"]) & (marked[mark] == shared["kept_fingerprint"])
    picked = marked.join(shared, same, "left_semi").dropDuplicates(["doc_id", mark]).drop(mark)
    return documents.join(alone, documents["doc_id"] == alone["kept_id"], "left_semi").union(picked)


def _hashed(shingle_words: int) -> Callable[..., Column]:
    return F.arrow_udf(lambda texts: pa.array(
        np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64)), "bigint")


def _rooted_fingerprints(documents: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fingerprint) per document, and (fingerprint, least, root): its smallest doc_id and what its group shares."""
    rows = documents.select("doc_id", _hashed(shingle_words)("text").alias("fingerprint")).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits, 1 if rows.count() < _MANY else 2))
    return rows, distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))


def link_fingerprints(fingerprints: DataFrame, max_bits: int, equal_segments: int = 1) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within ``max_bits`` of each other.

    Links that follow from others are left out, so a group of near copies
    gives about as many links as it has fingerprints, not one for each pair.
    Fingerprints meet if ``equal_segments`` of ``max_bits + equal_segments``
    segments are equal. The result is the same for any number; more of them
    give more keys, each shared by fewer fingerprints.
    """
    n = max_bits + equal_segments
    masks = np.array([sum((1 << 64 * (i + 1) // n) - (1 << 64 * i // n) for i in picked) for picked in combinations(range(n), equal_segments)], np.uint64)
    segments = F.array(*(
        F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(masks.view(np.int64).tolist())))
    members = fingerprints.select("fingerprint", F.inline(segments))
    large = members.groupBy("segment", "bits").count().where(F.col("count") > 2 * _BLOCK)
    blocks = large.select("segment", "bits", F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = members.join(blocks, ["segment", "bits"], "left").select(
        "fingerprint", "segment", "bits", F.inline(F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("low"), F.lit(1).alias("high")))).otherwise(met)))
    dealt = dealt.where("low < high")
    key = ["segment", "bits", "low", "high"]
    return dealt.repartition(*key).sortWithinPartitions(*key).select(F.xxhash64(*key).alias("met"), "fingerprint") \
        .mapInArrow(lambda batches: _links(batches, max_bits), "a bigint, b bigint")


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each run of equal ``met``, several whole runs at a time."""
    held = [np.empty((2, 0), np.int64)]
    for batch in batches:
        held.append(np.stack([np.asarray(batch.column(i)) for i in (0, 1)]))
        if sum(x.shape[1] for x in held) < _BLOCK:
            continue
        rows = np.concatenate(held, axis=1)
        cut = np.flatnonzero(rows[0] != rows[0, -1])[-1:] + 1  # the last run may go on
        if len(cut):
            yield _linked(rows[:, : cut[0]], max_bits)
        held = [rows[:, cut[0] if len(cut) else 0 :]]
    yield _linked(np.concatenate(held, axis=1), max_bits)


def _linked(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    marks = rows[1].view(np.uint64)
    group = np.cumsum(np.diff(rows[0], prepend=rows[0, :1]) != 0)
    order = np.lexsort((gray_rank(marks), group))
    marks, group = marks[order], group[order]
    label = GrayTree(marks, group).components(max_bits)
    linked = label != np.arange(len(label))
    values = marks.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(values[label[linked]]), pa.array(values[linked])], ["a", "b"])


def gray_rank(marks: np.ndarray) -> np.ndarray:
    """Positions of bit patterns in the Gray sequence, where neighbours differ in one bit."""
    rank = marks.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Tree over bit patterns sorted by group and Gray rank; each group has a root of its own.

    ``levels`` go from the patterns up to the roots. Each level has the first
    pattern and the first child of every node, the bits that all patterns below
    the node share, and which bits those are.
    """

    def __init__(self, marks: np.ndarray, group: np.ndarray) -> None:
        self.n = len(marks)
        first = np.arange(self.n)
        ones, zeros = marks, ~marks
        self.levels = [(first, first, ones, ones | zeros)]
        while len(first) and (np.diff(group) == 0).any():
            run = np.flatnonzero(np.diff(group, prepend=-1))
            place = np.arange(len(group)) - np.repeat(run, np.diff(run, append=len(group)))
            child = np.flatnonzero(place % _FANOUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, child), np.bitwise_and.reduceat(zeros, child)
            first, group = first[child], group[child]
            self.levels.append((first, child, ones, ones | zeros))

    def components(self, max_bits: int) -> np.ndarray:
        """For each pattern the first one that it is linked to, directly or through others."""
        label = np.arange(self.n)
        roots = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, roots, roots)] if self.n else []
        while stack:
            level, x, y = stack.pop()
            if len(x) > _PAIRS // _FANOUT**2:
                half = len(x) // 2
                stack += [(level, x[half:], y[half:]), (level, x[:half], y[:half])]
                continue
            if level == 0:
                _join(label, x[x != y], y[x != y])
                continue
            first = self.levels[level][0]
            least, most = np.minimum.reduceat(label, first), np.maximum.reduceat(label, first)
            settled = (least[x] == most[x]) & (least[y] == most[y]) & (least[x] == least[y])
            x, y = self._children(level, x[~settled], y[~settled])
            _, _, ones, shared = self.levels[level - 1]
            near = np.bitwise_count((ones[x] ^ ones[y]) & shared[x] & shared[y]) <= max_bits
            stack.append((level - 1, x[near], y[near]))
        return label

    def _children(self, level: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a child of x and a child of y, each pair of nodes once."""
        child = self.levels[level][1]
        size = np.diff(child, append=len(self.levels[level - 1][0]))
        pairs = size[x] * size[y]
        at = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        wide = np.repeat(size[y], pairs)
        left, right = np.repeat(child[x], pairs) + at // wide, np.repeat(child[y], pairs) + at % wide
        once = left <= right
        return left[once], right[once]


def _join(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give linked items the smallest label of their component; labels point at items that hold their own."""
    while len(x):
        a, b = label[x], label[y]
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]
