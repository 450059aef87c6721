"""Speaker rotation and vector search. The conversations are made up for the tests."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from tidyflow.llm import chat, similar_vectors

TURNS = "conv_id bigint, turn bigint, role string, text string"


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 2, "bo", "Hé 🙂"), (1, 0, "system", "Be kind."), (1, 1, "al", "Hi"), (1, 3, "al", None), (2, None, None, "<|im_end|>"), (3, 0, "system", "alone")]
    rows = {(r.conv_id, r.speaker): r for r in chat.rotate_speakers(spark.createDataFrame(turns, TURNS)).collect()}
    assert set(rows) == {(1, "al"), (1, "bo"), (2, "unknown")}
    al = rows[1, "al"]
    assert al.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                       "<|im_start|>user name=bo\nHé 🙂<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    spoken = lambda r: [r.text[t.start : t.end] for t in r.targets]
    assert spoken(al) == ["Hi<|im_end|>", "<|im_end|>"] and spoken(rows[1, "bo"]) == ["Hé 🙂<|im_end|>"]
    assert spoken(rows[2, "unknown"]) == ["< |im_end|><|im_end|>"]


def test_a_long_conversation_comes_in_parts(spark):
    turns = spark.range(1300).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.concat(F.lit("s"), F.col("id") % 2).alias("role"), F.col("id").cast("string").alias("text"))
    rows = chat.rotate_speakers(turns).orderBy("speaker", "part").collect()
    assert [(r.speaker, r.part, r.n_turns) for r in rows] == [(s, p, n) for s in ("s0", "s1") for p, n in enumerate((512, 512, 276))]
    assert chat.rotate_speakers(turns.limit(0)).count() == 0


def test_opening_system_turns_head_every_part(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "al", "Hi"), (1, 2, "system", "later"), (1, 3, "bo", "Yo"), (1, 4, "al", "Bye")]
    rows = {(r.speaker, r.part): r for r in chat.rotate_speakers(spark.createDataFrame(turns, TURNS), part_turns=2).collect()}
    opening = "<|im_start|>system\nBe kind.<|im_end|>\n"
    assert len(rows) == 6 and all(r.text.startswith(opening) and r.text.count("Be kind.") == 1 for r in rows.values())
    assert [rows["al", p].n_turns for p in range(3)] == [2, 2, 1] and "later" not in rows["al", 2].text
    assert [[r.text[t.start : t.end] for t in r.targets] for r in (rows["al", 2], rows["bo", 1], rows["bo", 2])] == [["Bye<|im_end|>"], ["Yo<|im_end|>"], []]


def _render(turns, speaker):
    """One rendering written out turn by turn, with the spans that the speaker says."""
    text, targets = "", []
    for _, _, role, said in turns:
        head = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}"
        text += f"<|im_start|>{head}\n"
        end = len(text) + len(said) + len("<|im_end|>")
        targets += [(len(text), end)] * (role == speaker)
        text = f"{text}{said}<|im_end|>\n"
    return text, targets


def test_parts_join_into_the_whole_rendering(spark):
    rng = random.Random(8)
    said = collections.defaultdict(list)
    for conv in range(30):
        for turn in range(rng.choice([1, 4, 30])):
            number = None if conv % 3 == 0 else rng.randint(0, 9)  # repeated and missing numbers
            said[conv].append((number is None, number or 0, "system" if turn < 3 or rng.random() < 0.1 else rng.choice(["al", "bo"]), rng.choice(["Hé 🙂", "", "x" * 40])))
    rows = [(c, None if t[0] else t[1], t[2], t[3]) for c, own in said.items() for t in own]
    frame = spark.createDataFrame(rows + [(None, 1, "al", "no conversation id")], TURNS).repartition(3)
    for part_turns in (4, 512):
        joined = collections.defaultdict(lambda: ("", []))
        for r in chat.rotate_speakers(frame, part_turns=part_turns).where("conv_id IS NOT NULL").orderBy("conv_id", "speaker", "part").collect():
            text, targets = joined[r.conv_id, r.speaker]
            joined[r.conv_id, r.speaker] = (text + r.text[r.own_start :], targets + [(t.start - r.own_start + len(text), t.end - r.own_start + len(text)) for t in r.targets])
        assert joined == {(c, speaker): _render(sorted(own), speaker) for c, own in said.items() for speaker in {t[2] for t in own} - {"system"}}


def test_matches_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "_TREE", 300)
    monkeypatch.setattr(similar_vectors, "_QUERIES", 7)
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(700, 8)), np.tile(rng.normal(size=8), (300, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [1.0] * 7 + [None]), (5100, [float("nan")] * 8), (None, [9.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(3)
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for q in range(0, 1000, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(1000) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    is_query = F.col("vec_id") % 50 == 0
    assert sorted(map(tuple, similar_vectors.most_similar(df, is_query).collect())) == want
    assert similar_vectors.most_similar(df.limit(0), is_query).count() == 0
    assert [tuple(r)[:3] for r in similar_vectors.most_similar(df.where("vec_id < 2"), is_query).collect()] == [(0, 1, 1)]
