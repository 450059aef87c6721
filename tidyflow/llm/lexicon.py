"""BPE encoding through a lexicon of frequent words, and decoding.

The most frequent words of a corpus are compiled into a minimal acyclic
transducer: words share their beginnings and their endings, and the numbers on
the arcs of a word's path add up to its place in a list of ids. The lexicon is
one small file that tasks map into memory. Words it lacks are merged exactly.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyflow.llm.storage import shared_folder, write_file
from tidyflow.llm.words import Ids, WordEncoder, split_words

_LONGEST = 48


def encode_documents(documents: DataFrame, tokenizer_json: str, lexicon_words: int = 1 << 16) -> DataFrame:
    """Append ``token_ids`` (array<int>): what the tokenizers library gives without special tokens.

    Every row is kept and read whole; a null text has no ids. A column of that
    name is replaced. ``lexicon_words`` bounds the lexicon, not the results.
    """
    spark = documents.sparkSession
    encoder = WordEncoder(tokenizer_json)
    words = [w if encoder.drops_spaces else " " + w for w in frequent_words(documents, lexicon_words)]
    ids, sizes = encoder.merge(words)
    path = shared_folder(spark, "lexicon")
    write_file(spark, path, compile_lexicon([w.encode() for w in words], np.split(ids, np.cumsum(sizes)[:-1])).tobytes())
    spark.sparkContext.addFile(path)
    name, shared = path.rsplit("/", 1)[1], spark.sparkContext.broadcast(tokenizer_json)

    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = _task_encoder(shared.value, name).encode(texts)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return documents.withColumn("token_ids", F.arrow_udf(encode, "array<int>")("text"))


def decode_ids(token_ids: Column | str, tokenizer_json: str) -> Column:
    """The text that the tokenizers library decodes from a column of ids, special tokens included."""
    return F.arrow_udf(lambda lists: decode_lists(lists, tokenizer_json), "string")(token_ids)


def decode_lists(lists: pa.ListArray, tokenizer_json: str) -> pa.StringArray:
    tokens = _tokens(tokenizer_json)
    if tokens is None:
        return pa.array(Tokenizer.from_str(tokenizer_json).decode_batch(lists.to_pylist(), skip_special_tokens=False), pa.string())
    return join_lists(lists, tokens.take(lists.flatten()))


def join_lists(lists: pa.ListArray, texts: pa.StringArray) -> pa.StringArray:
    """Join each list's texts by spaces; ``texts`` has one for every item of ``lists``."""
    return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), texts), " ")


def frequent_words(documents: DataFrame, most: int) -> list[str]:
    """The most frequent words of all documents, as spaces part them: at most ``most``.

    Words of about the same frequency are all in or all out, so no task and
    not the driver either has to sort or hold more words than that.
    """

    def count(batches):
        for batch in batches:
            counts = pc.value_counts(split_words(batch.column(0).fill_null("")).flatten())
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    short = counts.where((F.col("n") > 1) & F.octet_length("word").between(1, _LONGEST))
    levels = short.select("word", F.floor(16 * F.log2("n")).alias("level")).checkpoint()
    lowest, total = None, 0
    for level, n in sorted(levels.groupBy("level").count().collect(), reverse=True):  # a thousand levels at most
        total += n
        if total > most:
            break
        lowest = level
    return [row.word for row in levels.where(F.col("level") >= F.lit(lowest)).select("word").collect()]


def compile_lexicon(words: list[bytes], ids: list[np.ndarray]) -> np.ndarray:
    """The transducer of distinct words and their ids as one row of uint32: five sizes, then five tables.

    The tables are the arcs (256 * state + byte, ascending), the states they
    lead to, the numbers on them, which states end a word, and the ids' ends.
    The ids follow.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    words, ids = [words[i] for i in order], [ids[i] for i in order]
    states: dict[tuple, int] = {}

    def state(low: int, high: int, depth: int) -> int:
        """The state that reads what follows the first ``depth`` bytes of words ``low`` to ``high``."""
        ends = low < high and len(words[low]) == depth
        arcs, at = [], low + ends
        while at < high:
            byte, first = words[at][depth], at
            while at < high and words[at][depth] == byte:
                at += 1
            arcs.append((byte, state(first, at, depth + 1), first - low))
        return states.setdefault((ends, *arcs), len(states))

    root = state(0, len(words), 0)
    arcs = [(256 * number + byte, to, before) for (_, *own), number in states.items() for byte, to, before in own]
    tables = [*np.array(sorted(arcs), np.uint32).reshape(-1, 3).T, np.array([s[0] for s in states], np.uint32),
              np.cumsum([0, *map(len, ids)]).astype(np.uint32), np.concatenate([np.empty(0, np.int32), *ids]).astype(np.uint32)]
    return np.concatenate([np.array([root, len(arcs), len(states), len(words) + 1, len(tables[-1])], np.uint32), *tables])


class Lexicon:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, row: np.ndarray) -> None:
        self.root, arcs, states, ends, ids = row[:5].tolist()
        self.arcs, self.to, self.before, self.final, self.ends, self.ids = np.split(row[5:], np.cumsum([arcs, arcs, arcs, states, ends]))

    def find(self, words: list[str]) -> Ids:
        encoded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        text, starts = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        known = (lengths > 0) & (lengths <= _LONGEST) & (len(self.arcs) > 0)
        for depth in range(int(lengths[known].max(initial=0))):
            on = np.flatnonzero(known & (lengths > depth))
            arc = 256 * state[on] + text[starts[on] + depth]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known[on] = self.arcs[at] == arc
            state[on], place[on] = self.to[at], place[on] + self.before[at]
        known &= self.final[state] == 1
        first, last = self.ends[place * known].astype(np.int64), self.ends[place * known + 1 * known].astype(np.int64)
        sizes = last - first
        at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self.ids[at].astype(np.int32), np.where(known, sizes, -1)


@functools.lru_cache(maxsize=1)
def _task_encoder(tokenizer_json: str, name: str) -> WordEncoder:
    return WordEncoder(tokenizer_json, Lexicon(np.memmap(SparkFiles.get(name), np.uint32, "r")).find)


@functools.lru_cache(maxsize=1)
def _tokens(tokenizer_json: str) -> pa.Array | None:
    """Token texts by id, for tokenizers that decode by joining them with spaces."""
    if json.loads(tokenizer_json)["decoder"] is not None:
        return None
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])
