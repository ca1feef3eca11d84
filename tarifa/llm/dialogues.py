"""Multi-party perspective rotation: a dialogue as each of its speakers would live it.

For every speaker the dialogue is rendered once with that speaker as the assistant and the
others as named users. Only the assistant's turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers per rendered part; longer dialogues give several parts.
PART_TURNS = 64


def plain(words: Column) -> Column:
    """Words without marks of their own: ``<|`` becomes ``< |``, so that no text can pose as a turn."""
    return F.replace(words, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS, id: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", narrator: str = "system") -> DataFrame:
    """(id, perspective, part, n_turns, text, trained) per dialogue, speaker and part.

    ``text`` marks each turn as ``<|system|>``, ``<|assistant|>`` or ``<|user name=...|>``, then
    gives its words and ``<|end|>``. ``trained`` lists the [start, end) ranges of ``text``, in
    code points, that the loss covers: the assistant's words and end marks. Marks in names and
    words are broken up (see :func:`plain`). The narrator's
    turns instruct and are no perspective; a part without a turn of its speaker has no ranges.

    Turns are in order of their number; several turns of one number are ordered by speaker and
    text. Repeated rows count once. Rows without a dialogue, a turn number, a speaker or a text
    have no place in a dialogue and are left out. Null and empty tables give no rows.
    """
    rows = turns.select(F.col(id).alias("_id"), F.col(turn).cast("bigint").alias("turn"), plain(F.col(speaker)).alias("speaker"), plain(F.col(text)).alias("said")).dropna().distinct()
    speakers = rows.filter(F.col("speaker") != narrator).select(F.col("_id").alias("_of"), F.col("speaker").alias("perspective")).distinct()
    part = F.floor(F.col("turn") / part_turns).alias("part")
    parts = rows.groupBy("_id", part).agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns"))
    seen = parts.join(speakers, F.col("_id") == F.col("_of"))

    def mark(t: Column) -> Column:
        other = F.concat(F.lit("<|user name="), t["speaker"], F.lit("|>"))
        return F.when(t["speaker"] == F.col("perspective"), "<|assistant|>").when(t["speaker"] == narrator, "<|system|>").otherwise(other)

    pieces = F.transform("turns", lambda t: F.struct(mark(t).alias("mark"), F.concat(t["said"], F.lit("<|end|>")).alias("words"), (t["speaker"] == F.col("perspective")).alias("own")))
    kind = "struct<at:bigint,out:array<struct<start:bigint,end:bigint>>>"

    def step(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["mark"])
        end = start + F.length(p["words"])
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(done["out"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(done["out"]).alias("out")).cast(kind)

    rendered = seen.withColumn("pieces", pieces)
    return rendered.select(
        F.col("_id").alias(id),
        "perspective",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["words"])), "").alias("text"),
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), F.array().alias("out")).cast(kind), step)["out"].alias("trained"),
    )
