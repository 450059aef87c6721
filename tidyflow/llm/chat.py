"""Training texts from conversations of several speakers, with DataFrame functions alone.

Each conversation is rendered once for every speaker: that speaker is the
assistant, the others are named users, and only the assistant's words are
training targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyflow.operators.ordering import with_position

_START, _END = "<|im_start|>", "<|im_end|>"


def rotate_speakers(turns: DataFrame, system_role: str = "system", part_turns: int = 512) -> DataFrame:
    """(conv_id, speaker, part, text, targets, n_turns, own_start): each conversation as every speaker's own.

    ``turns`` has conv_id, turn, role and text. ``targets`` are the (start,
    end) code points in ``text``, end exclusive, that the assistant says, its
    end marks included. Turns of ``system_role`` set the scene in every
    rendering and have none of their own.

    A conversation of more than ``part_turns`` turns comes in parts, numbered
    from 0, so that no row outgrows memory. System turns from before anyone
    speaks are repeated at the head of each later part; ``n_turns`` does not
    count them again, and ``own_start`` is the code point after them. So the
    texts of all parts, each from its ``own_start`` on, join into the rendering
    of the whole conversation. Turns are in order of
    turn, role and text, nulls last; repeated rows are repeated turns. A null
    role is a speaker named "unknown" and a null text is empty. Marks inside a
    text are broken up, so that no speaker can pose as another.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    order = ["conv_id", "no_turn", "turn", "role", "text"]
    placed = with_position(turns.select("conv_id", F.col("turn").isNull().alias("no_turn"), "turn", role.alias("role"), text.alias("text")), order, "at")
    first = placed.groupBy(F.col("conv_id").alias("starts")).agg(F.min("at").alias("first"))
    rows = placed.join(first, F.col("conv_id").eqNullSafe(F.col("starts"))).select(
        "conv_id", "role", F.floor((F.col("at") - F.col("first")) / part_turns).alias("part"), F.struct("no_turn", "turn", "role", "text").alias("said"))
    speakers = rows.where(F.col("role") != system_role).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    seen = parts.join(_with_openings(speakers, parts, system_role), F.col("conv_id").eqNullSafe(F.col("of")))
    earlier = F.flatten(F.transform(F.filter("openings", lambda o: o["part"] < F.col("part")), lambda o: o["opening"]))
    repeated = F.coalesce(F.size(earlier), F.lit(0)).alias("n_repeated")
    seen = seen.select("*", F.size("said").alias("n_turns"), F.greatest(repeated, F.lit(0)).alias("n_repeated")).withColumn("said", F.when(F.col("openings").isNull(), F.col("said")).otherwise(F.concat(earlier, "said")))
    heads = F.transform("said", lambda m: _head(m["role"], system_role))
    bodies = F.transform("said", lambda m: F.concat(m["text"], F.lit(_END)))
    rendered = seen.select("conv_id", "speaker", "part", "n_turns", "n_repeated", "said", heads.alias("heads"), bodies.alias("bodies"))
    lengths = F.transform(F.arrays_zip("said", "heads", "bodies"), lambda x: F.struct(
        F.char_length(x["heads"]).alias("head"), F.char_length(x["bodies"]).alias("body"), (x["said"]["role"] == F.col("speaker")).alias("own")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("targets"))
    targets = F.aggregate(lengths, nothing, _step, lambda done: done["targets"])
    lines = F.transform(F.arrays_zip("heads", "bodies"), lambda x: F.concat(x["heads"], x["bodies"], F.lit("\n")))
    own_start = F.char_length(F.array_join(F.slice(lines, F.lit(1), F.col("n_repeated")), ""))
    return rendered.select("conv_id", "speaker", "part", F.array_join(lines, "").alias("text"), targets.alias("targets"), "n_turns", own_start.alias("own_start"))


def _with_openings(speakers: DataFrame, parts: DataFrame, system_role: str) -> DataFrame:
    """``speakers`` with the system turns that open their conversation, by part; null if it has one part only."""
    speaks = F.array_position(F.transform("said", lambda m: m["role"] != system_role), True)
    opening = F.when(speaks == 0, F.col("said")).otherwise(F.slice("said", 1, F.greatest(speaks - 1, F.lit(0)).cast("int")))
    heads = parts.select("conv_id", "part", speaks.alias("speaks"), opening.alias("opening"))
    openings = heads.groupBy("conv_id").agg(
        F.count("*").alias("n_parts"), F.min(F.when(F.col("speaks") > 0, F.col("part"))).alias("first"),
        F.array_sort(F.collect_list(F.when(F.size("opening") > 0, F.struct("part", "opening")))).alias("openings"))
    openings = openings.where("n_parts > 1").select(F.col("conv_id").alias("opened"), F.filter("openings", lambda o: o["part"] <= F.col("first")).alias("openings"))
    return speakers.join(openings, F.col("of").eqNullSafe(F.col("opened")), "left").select("of", "speaker", "openings")


def _head(role: Column, system_role: str) -> Column:
    return (F.when(role == F.col("speaker"), F.lit(f"{_START}assistant\n")).when(role == system_role, F.lit(f"{_START}system\n"))
            .otherwise(F.concat(F.lit(f"{_START}user name="), role, F.lit("\n"))))


def _step(done: Column, turn: Column) -> Column:
    start = done["at"] + turn["head"]
    end = start + turn["body"]
    own = F.array(F.struct(start.alias("start"), end.alias("end")))
    return F.struct((end + 1).alias("at"), F.when(turn["own"], F.concat(done["targets"], own)).otherwise(done["targets"]).alias("targets"))
