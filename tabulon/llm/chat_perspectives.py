"""Training examples from dialogues, one for each participant's point of view.

For every participant the dialogue is written out with that speaker as the
assistant and all others as users with a name. The mask marks the assistant's
own words, which are what a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Speakers that set the scene and take no part.
NARRATORS = ("system",)
#: What can't stand in a name, with its code as in an address. Codes keep different names different.
NAME_CODES = {"%": "%25", " ": "%20", "\t": "%09", "\n": "%0A", "\x0b": "%0B", "\f": "%0C", "\r": "%0D", "<|": "%3C|"}


def name_text(speaker: Column) -> Column:
    """A speaker's name without white space or marks, so that it can't end the header it stands in."""
    for part, code in NAME_CODES.items():
        speaker = F.replace(speaker, F.lit(part), F.lit(code))
    return speaker


def turn_text(speaker: Column, perspective: Column, text: Column) -> tuple[Column, Column]:
    """Header and body of a turn. `<|` in a text is parted, so that no text can end its turn."""
    role = (
        F.when(speaker == perspective, F.lit("assistant"))
        .when(speaker.isin(*NARRATORS), speaker)
        .otherwise(F.concat(F.lit("user name="), name_text(speaker)))
    )
    body = F.concat(F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(CLOSE))
    return F.concat(F.lit(OPEN), role, F.lit("\n")), body


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation and participant, with the whole dialogue, however long.

    Columns: conv_id, perspective, n_turns, rendered, and mask, the start and end
    (code points, end exclusive) of each stretch to train on. Turns are ordered by
    number, those without one first, then by speaker and text. A missing speaker is
    called `unknown`, a missing text is empty, repeated turns stay, other columns are
    left out, and a dialogue without participants, or of none but narrators, has no rows.
    """
    own = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"), F.col(text).alias("text"),
    )
    participants = own.where(~F.col("speaker").isin(*NARRATORS)).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    header, body = turn_text(F.col("speaker"), F.col("perspective"), F.col("text"))
    seen = own.join(participants.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "perspective", "turn", "speaker", header.alias("header"), body.alias("body")
    )
    # A line break parts each turn from the one before, so a turn ends one short of all lengths so far.
    so_far = Window.partitionBy("conv_id", "perspective").orderBy("turn", "speaker", "body").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("header") + F.length("body") + 1).over(so_far) - 1
    stretch = F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end"))
    said = F.struct("end", F.concat("header", "body").alias("line"), F.when(F.col("speaker") == F.col("perspective"), stretch).alias("own"))
    whole = seen.withColumn("end", end).groupBy("conv_id", "perspective").agg(F.array_sort(F.collect_list(said)).alias("said"))
    return whole.select(
        "conv_id", "perspective", F.size("said").cast("long").alias("n_turns"),
        F.array_join("said.line", "\n").alias("rendered"), F.array_compact("said.own").alias("mask"),
    )
