"""Multi-party dialogues rendered once from the perspective of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.sources.workspace import materialize

BEGIN, END = "<|im_start|>", "<|im_end|>"
TURNS_IN_PART = 64


def _plain(text: Column) -> Column:
    """Text in which nothing reads as one of the format's own markers."""
    return F.regexp_replace(text, r"<\|", "< |")


def _crowded(rows: DataFrame, size: int) -> DataFrame:
    """Ids of the conversations that have more than ``size`` rows in one part."""
    return materialize(rows.groupBy("conv_id", "part").count().where(F.col("count") > size).select("conv_id").distinct())


def _cut_by_rows(rows: DataFrame, size: int) -> DataFrame:
    """The rows of crowded conversations (conv_id, said) with a ``part`` for every ``size`` of them.

    All rows are sorted over many tasks, each of which holds a slice of the order. A row's number in
    its conversation is its number in the slice plus the rows that earlier slices have of it. Parts
    of turns without a number end with -1.
    """
    late = F.col("said")["turn"].isNull()
    order = ["conv_id", "late", "said"]
    ordered = materialize(
        rows.select("conv_id", late.alias("late"), "said").repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("at")))
    held = ordered.groupBy("conv_id", "late", "slice").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv_id", "late")
    before = F.sum("n").over(whole.orderBy("slice")) - F.col("n")
    held = held.select("conv_id", "late", "slice", (before - F.col("first")).alias("shift"),
                       F.when(F.col("late"), F.ceil(F.sum("n").over(whole) / size)).otherwise(0).alias("parts"))
    part = F.floor((F.col("at") + F.col("shift")) / size) - F.col("parts")
    return ordered.join(held, ["conv_id", "late", "slice"]).select("conv_id", part.cast("long").alias("part"), "said")


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text",
                        narrator: str = "system", turns_in_part: int = TURNS_IN_PART) -> DataFrame:
    """Every dialogue once for each speaker, who becomes the assistant of that rendering.

    Returns conv_id, ``part``, ``perspective``, ``n_turns``, ``text`` and ``mask``: the character
    ranges (start included, end not) that the assistant has written, end marker included, which
    are those to train on. The other speakers become users with their names; turns of
    ``narrator`` stay system turns and get no rendering of their own.

    A part holds the turns of ``turns_in_part`` consecutive turn numbers, so a conversation of any
    length is rendered in pieces of bounded size. If more turns than that share such a stretch of
    numbers, or have none, the conversation is cut after every ``turns_in_part`` turns instead.
    Everyone who speaks anywhere in a conversation gets all of its parts, those without a word of
    theirs too, so the parts of a perspective are the whole dialogue.

    Rows without a conversation id belong to no dialogue and are left out. Exactly repeated rows
    count once; different texts under one turn number follow each other in order of speaker and
    text. A null speaker is the narrator, a null text is empty, and turns without a number come
    last, in a part of their own (-1) or, if they are many, in several (..., -2, -1, in this order).
    Other columns are ignored.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit(narrator))
    known = turns.where(F.col(conv_col).isNotNull())
    place = (F.col(conv_col).alias("conv_id"),
             F.coalesce(F.floor(F.col(turn_col) / turns_in_part), F.lit(-1)).cast("long").alias("part"))
    rows = known.select(
        *place,
        F.struct(F.col(turn_col).alias("turn"), speaker.alias("speaker"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("said")).distinct()
    crowded = _crowded(known.select(*place), turns_in_part)
    if not crowded.isEmpty():
        crowded = _crowded(rows.join(crowded, "conv_id", "left_semi"), turns_in_part)  # without repeated rows
        rows = rows.join(crowded, "conv_id", "left_anti").unionByName(
            _cut_by_rows(rows.join(crowded, "conv_id", "left_semi"), turns_in_part))
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    speakers = turns.select(F.col(conv_col).alias("conv_id"), speaker.alias("perspective")).where(
        F.col("perspective") != narrator).distinct()
    seen = parts.join(speakers, "conv_id")

    def rendered(s: Column) -> Column:
        own = s["speaker"] == F.col("perspective")
        head = (F.when(own, F.lit("assistant")).when(s["speaker"] == narrator, F.lit("system"))
                .otherwise(F.concat(F.lit("user name="), _plain(s["speaker"]))))
        return F.struct(own.alias("own"), F.concat(F.lit(BEGIN), head, F.lit("\n")).alias("head"),
                        F.concat(_plain(s["text"]), F.lit(END)).alias("body"))

    def placed(acc: Column, s: Column) -> Column:
        start = acc["at"] + F.length(s["head"])
        end = start + F.length(s["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(s["own"], F.concat(acc["mask"], span)).otherwise(acc["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    return (seen.withColumn("pieces", F.transform("said", rendered))
            .select("conv_id", "part", "perspective", F.size("said").alias("n_turns"),
                    F.concat_ws("", F.transform("pieces", lambda s: F.concat(s["head"], s["body"], F.lit("\n"))))
                    .alias("text"),
                    F.aggregate("pieces", nothing, placed)["mask"].alias("mask")))
