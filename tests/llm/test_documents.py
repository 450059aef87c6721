"""Corpus operators against brute-force versions. All texts, keys and passwords here are made up for the tests."""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyflow.llm import decontaminate, lexicon, line_dedup, passages, quality, secrets, simhash, storage, token_files, words
from tidyflow.llm.queries import tokenizer_json

SCHEMA = "doc_id bigint, text string, row string, grade int, kept_id bigint"
WORDS = [a + b for a in ("ba", "Ko", "mi", "é", "ru") for b in ("ta", "n.", "lo", "", "SÜ")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choices(WORDS, k=n))
    shared = [line(12) for _ in range(4)]
    docs = ["\n".join(rng.choice(shared) if rng.random() < 0.3 else line(rng.randint(0, 30)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    docs += [docs[0]] * 9 + [docs[1] + " end", docs[1].upper(), "", None, " ", "\n\n", "one", "  two  spaces \n\t here ", "Ω İx́ 漢字 🙂", line(20_000), "<|endoftext|> a"]
    return dict(enumerate(docs))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Rows in no order, with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "r", 1, None) for i, t in sorted(texts.items(), key=lambda x: -x[0])], SCHEMA).repartition(5)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_stay_in_the_first_document(documents, empty, texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    first = {}
    for i, own in lines.items():
        for line in own:
            first.setdefault(key(line), i)
    kept = {i: [x for x in own if len(key(x)) < 10 or first[key(x)] == i] for i, own in lines.items()}
    got = line_dedup.drop_repeated_lines(documents)
    assert got.columns == [*SCHEMA.replace(",", "").split()[::2], "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in got.collect()} == {
        i: ("\n".join(kept[i]), len(lines[i]), len(lines[i]) - len(kept[i])) for i in texts}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_lines_of_null_ids_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a line of text\nb"), (7, "A LINE of text"), (7, "A LINE of text"), (9, " a line of text")], "doc_id bigint, text string")
    assert sorted(((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(df).collect()), key=str) == [
        (7, "A LINE of text"), (7, "A LINE of text"), (9, ""), (None, "b")]


@pytest.mark.parametrize("chunk, pieces", [(3_000, 4_096), (12 << 20, 4_096), (3_000, 9)])
def test_repeated_passages_go_everywhere(documents, empty, texts, monkeypatch, chunk, pieces):
    monkeypatch.setattr(passages, "_CHUNK_BYTES", chunk)
    monkeypatch.setattr(passages, "_MOST_PIECES", pieces)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen = collections.Counter(tuple(w[k : k + 10]) for w in words.values() for k in range(len(w) - 9))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 9) if seen[tuple(w[k : k + 10])] > 1 for j in range(10)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = passages.remove_repeated_passages(documents, window=10).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want and len(got) == len(want)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_windows_that_agree_in_half_of_their_hash_are_told_apart():
    rng = np.random.default_rng(2)
    hashes = np.zeros(2_000, passages._HASH)
    hashes["high"], hashes["low"] = rng.integers(0, 5, 2_000), rng.integers(0, 300, 2_000)
    distinct, repeated, places = passages._distinct(hashes)
    counts = collections.Counter(hashes.tolist())
    assert distinct.tolist() == sorted(counts) and repeated.tolist() == [counts[h] > 1 for h in sorted(counts)]
    assert distinct[places].tolist() == hashes.tolist()


def test_fingerprints_and_groups(documents, empty, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
    got = simhash.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (marks[i], group[i]) for i in marks}
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(documents).collect()) == sorted(set(group.values()))
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("block, equal_segments", [(1 << 15, 1), (16, 1), (16, 2)])
def test_linked_fingerprints_reach_each_other(spark, monkeypatch, block, equal_segments):
    monkeypatch.setattr(simhash, "_BLOCK", block)
    rng = random.Random(3)
    marks = list({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for centre in [rng.getrandbits(63) for _ in range(12)] for _ in range(60)})
    near = np.bitwise_count(np.array(marks)[:, None] ^ np.array(marks)) <= 4
    label = np.arange(len(marks))
    for _ in marks:
        label = np.array([label[row].min() for row in near])
    links = simhash.link_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint bigint"), 4, equal_segments)
    root = {r.node: r.root for r in simhash.connected_components(links).collect()}
    groups = lambda names: sorted(sorted(m for m, n in zip(marks, names) if n == one) for one in set(names))
    assert groups([root.get(m, m) for m in marks]) == groups(label.tolist())


def test_benchmark_passages_are_found_with_words_replaced(spark, empty):
    rng = random.Random(1)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    item, short = fresh(30), fresh(9)
    replaced = [w if i % 7 else "other" for i, w in enumerate(item)]
    docs = [fresh(20) + item + fresh(5), fresh(3) + replaced, fresh(40), fresh(8) + item[:8] + fresh(8), [w.upper() + "," for w in short], []]
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)] + [(9, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "too short")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.start, r.end, r.n_equal) for r in decontaminate.benchmark_overlaps(df, benchmark).collect()}
    assert {(0, 1, 20, 50, 30), (4, 2, 0, 9, 9)} <= got and {(g[0], g[1]) for g in got} == {(0, 1), (1, 1), (4, 2)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(df, benchmark).collect()) == [2, 3, 5, 9]
    assert decontaminate.drop_contaminated(df, benchmark.limit(0)).count() == 7 and decontaminate.benchmark_overlaps(empty, benchmark).count() == 0


def test_masks_meet_every_13_words_with_two_replaced():
    hit = lambda bad: any(not bad & {at + i for i in mask} for mask in decontaminate._MASKS for at in range(13 - 7))
    assert all(hit({a, b}) for a in range(13) for b in range(13))


@pytest.mark.parametrize("min_words, min_equal, size", [(13, 0.7, 13), (13, 0.7, 15), (20, 0.8, 20)])
def test_every_allowed_replacement_is_found_with_other_settings(min_words, min_equal, size):
    item = [f"w{i}" for i in range(size)]
    index = decontaminate.SeedIndex.of([7], [" ".join(item)], min_words, min_equal)
    changed = list(itertools.combinations(range(min_words), min_words - math.ceil(min_equal * min_words)))
    found = index.search(pa.array([" ".join("other" if i in c else w for i, w in enumerate(item[:min_words])) for c in changed]))
    assert [len(own) for own in found.to_pylist()] == [1] * len(changed)


@pytest.mark.parametrize("size", range(1, 13))
def test_short_items_are_found_with_every_allowed_replacement(size):
    item = [f"w{i}" for i in range(size)]
    index = decontaminate.SeedIndex.of([7], [" ".join(item)], 13, 0.8)
    changed = [set(c) for n in range(4) for c in itertools.combinations(range(size), n)]
    texts = ["before " + " ".join("other" if i in c else w for i, w in enumerate(item)) + " after" for c in changed]
    found = index.search(pa.array(texts)).to_pylist()
    allowed = 0 if size < 8 else size - math.ceil(0.8 * size)
    assert [[(f["start"], f["end"], f["n_equal"]) for f in own] for own in found] == [[(1, 1 + size, size - len(c))] if len(c) <= allowed else [] for c in changed]


def test_items_in_scripts_without_spaces_are_found():
    item = "水在标准大气压下的沸点是多少摄氏度"
    index = decontaminate.SeedIndex.of([7], [item], 13, 0.8)
    assert [len(x) for x in index.search(pa.array([f"请问{item}？谢谢", f"请问{item.replace('沸', '冰')}？", "今天天气很好，我们去公园散步吧"])).to_pylist()] == [1, 1, 0]


def test_one_row_stays_of_each_group_with_repeated_or_null_ids(spark):
    a, b, c, d = ("one two three four five", "six seven eight nine ten", "red green blue black white", "salt pepper sugar flour rice")
    rows = [(1, a), (1, a), (None, a), (1, b), (2, c), (3, c), (None, d), (None, d)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = simhash.keep_one_per_group(frame).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, a), (1, b), (2, c), (None, d)]
    more = simhash.keep_one_per_group(frame.selectExpr("*", "'x' AS _fingerprint", "1 AS fingerprint", "2 AS kept_id"))
    assert sorted(map(tuple, more.collect()), key=str) == [(*row, "x", 1, 2) for row in [(1, a), (1, b), (2, c), (None, d)]]


def test_secrets_are_scanned_once_for_each_content(spark, empty):
    key = "0123456789abcdef" * 2
    text = f'é api_key: "{key}" PassWord=short Token = longenough1 AKIAABCDEFGHIJKL AKIASHORT'
    df = spark.createDataFrame([(1, text), (2, text), (3, None), (4, key[:31])], "doc_id bigint, text string")
    ledger = storage.shared_folder(spark, "ledger")
    got = {r.doc_id: [tuple(f) for f in r.findings] for r in secrets.scan_versions(df, ledger).collect()}
    spans = [("assign", "api_key", 10 + 32), ("hex", key, 32), ("assign", "Token", 19), ("access", "AKIAA", 16)]
    assert got == {1: (want := [(kind, text.index(start), text.index(start) + n) for kind, start, n in spans]), 2: want, 3: [], 4: []}
    assert spark.read.parquet(ledger).count() == 3
    again = secrets.scan_versions(df.union(spark.createDataFrame([(5, "new")], df.schema)), ledger)
    assert again.count() == 5 and spark.read.parquet(ledger).count() == 4
    assert secrets.scan_versions(empty, storage.shared_folder(spark, "ledger")).count() == 0


def test_ids_and_decoded_text_are_the_library_s(documents, empty, texts):
    model = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(model)
    rows = lexicon.encode_documents(documents, model, lexicon_words=20).select("doc_id", "token_ids", lexicon.decode_ids("token_ids", model).alias("decoded"))
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: (r.token_ids, r.decoded) for r in rows.collect()} == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in want.items()}
    assert lexicon.encode_documents(empty, model).count() == 0


def test_lexicon_finds_its_words_only():
    words = ["", "tap", "taps", "top", "tops", "é", "x" * 60]
    own = lexicon.Lexicon(lexicon.compile_lexicon([w.encode() for w in words[1:6]], [np.arange(i) for i in range(1, 6)]))
    ids, sizes = own.find([*words, "ta", "topsy", "q"])
    assert sizes.tolist() == [-1, 1, 2, 3, 4, 5, -1, -1, -1, -1] and ids.tolist() == [i for n in range(1, 6) for i in range(n)]
    assert len(own.final) == 6  # "tap" and "top" share their endings


def test_token_files_round_trip(spark, documents, empty, texts, monkeypatch):
    model, path = tokenizer_json("byte_bpe_50k.json"), storage.shared_folder(spark, "tokens")
    library = Tokenizer.from_str(model)
    token_files.write_token_files(documents, model, path)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    starts = dict(zip(ids, np.cumsum([0, *map(len, ids.values())]).tolist()))
    crc = lambda x: __import__("zlib").crc32(np.array(x, "<u4"))
    assert {tuple(r) for r in token_files.read_token_files(spark, path).collect()} == {(i, starts[i], len(x), crc(x)) for i, x in ids.items()}
    folder = path.removeprefix("file:")
    flat = [i for x in ids.values() for i in x]
    first = token_files.TokenFile(np.memmap(os.path.join(folder, min(n for n in os.listdir(folder) if n.startswith("part"))), np.uint8, "r"))
    assert first.ids(5, first.n_ids - 3).tolist() == flat[5 : first.n_ids - 3]
    monkeypatch.setattr(token_files, "_FILE_BYTES", 4_000)  # more files than Spark would make
    token_files.write_token_files(documents, model, path + "-small")
    assert {tuple(r) for r in token_files.read_token_files(spark, path + "-small").collect()} == {(i, starts[i], len(x), crc(x)) for i, x in ids.items()}
    token_files.write_token_files(empty, model, path + "-empty")
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_can_be_read_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = np.frombuffer(token_files.pack(ids, bits), np.uint8)
    assert len(packed) == -(-1000 * bits // 8)
    for a, b in ((0, 1000), (3, 4), (501, 777), (999, 1000), (5, 5)):
        assert token_files.unpack(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_classifier_on_held_out_documents(spark, data_root):
    load = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    documents, labels = load("documents"), load("labels")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    kept = quality.select_by_quality(documents, labels.where(~held_out)).select("doc_id", F.lit(True).alias("kept"))
    rows = labels.where(held_out).join(kept, "doc_id", "left").toPandas()
    kept, good = rows.kept.notna(), (rows.quality == 1) & (rows.toxic == 0)
    assert kept[good].mean() > 0.98 and kept[rows.toxic == 1].mean() < 0.1 and kept[rows.quality == 0].mean() < 0.1


def test_classifier_without_ratings_or_documents(spark, documents, empty):
    nothing = spark.createDataFrame([(1, None)], "doc_id bigint, grade int")
    model = quality.fit_quality_model(documents, nothing, 3)
    graded = quality.grade_documents(documents, model, 2)
    assert graded.columns == [*documents.columns, "expected_grade", "tail_probability"]
    assert {round(r.expected_grade, 6) for r in graded.collect()} == {1.0} and quality.grade_documents(empty, model, 1).count() == 0


def test_encoder_remembers_a_bounded_number_of_ids(monkeypatch):
    monkeypatch.setattr(words, "_MOST_IDS", 50_000)
    monkeypatch.setattr(words, "_SLICE_BYTES", 20_000)
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    encoder, library = words.WordEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    texts = [f"def f{i}():\n    if x:\n        return  {i}\n" * 20 for i in range(600)]
    for start in range(0, len(texts), 60):
        part = texts[start : start + 60]
        ids, ends = encoder.encode(pa.array(part))
        assert len(encoder.ids) <= 50_000 + 20_000
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [e.ids for e in library.encode_batch(part, add_special_tokens=False)]
