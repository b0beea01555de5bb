"""Chat formatting: every participant's view of a conversation, with that speaker as the assistant.

A conversation with three speakers gives three dialogues.  In each, one speaker's turns are the assistant's and are
learned from; the others speak as users under their names; system turns stay what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"


def _plain(text: Column) -> Column:
    """A text that can't end its turn or begin another: the template's marks are broken up."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                        speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation and participant, however long the conversation is.

    Columns: the conversation, ``assistant`` (whose view it is), ``turns`` (how many there are),
    ``text`` (the rendered dialogue) and ``learned``: start and stop of the assistant's words in ``text``, in
    characters, each with the mark that ends the turn.  Everything outside those spans is masked.

    A turn that was delivered twice is rendered once; different turns with the same number follow each other by speaker
    and text.  Turns without a number come first.  Turns without a speaker belong to a nameless user who has no view.
    A null text is empty.  A conversation with only system turns has no participant and no row.
    """
    rows = turns.select(F.col(conversation_column).alias("conv"), F.col(turn_column).alias("turn"),
                        F.col(speaker_column).alias("speaker"), _plain(F.col(text_column)).alias("words")).distinct()
    views = (turns.select(F.col(conversation_column).alias("_conv"), F.col(speaker_column).alias("assistant"))
             .where(F.col("assistant") != SYSTEM).distinct())
    seen = rows.join(views, F.col("conv").eqNullSafe(F.col("_conv"))).drop("_conv")
    own = F.coalesce(F.col("speaker") == F.col("assistant"), F.lit(False))
    name = F.regexp_replace(_plain(F.col("speaker")), r"\s+", "_")
    header = (F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM)
              .when(F.col("speaker").isNull(), "user").otherwise(F.concat(F.lit("user name="), name)))
    seen = seen.select("conv", "assistant", "turn", "speaker", "words", own.alias("own"),
                       F.concat(F.lit("<|im_start|>"), header, F.lit("\n")).alias("opening"))
    closing = "<|im_end|>"
    piece = F.concat("opening", "words", F.lit(closing + "\n"))
    dialogue = Window.partitionBy("conv", "assistant").orderBy("turn", "speaker", "words")
    stop = F.sum(F.length("piece")).over(dialogue.rowsBetween(Window.unboundedPreceding, 0)) - 1
    placed = seen.withColumn("piece", piece).select(
        "conv", "assistant", "own", "piece", F.row_number().over(dialogue).alias("place"),
        stop.cast("int").alias("stop"), (F.length("words") + len(closing)).alias("size"))
    found = placed.groupBy("conv", "assistant").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "own", "stop", "size"))).alias("pieces"))
    learned = F.transform(F.filter("pieces", lambda p: p["own"]),
                          lambda p: F.struct((p["stop"] - p["size"]).alias("start"), p["stop"].alias("stop")))
    return found.select(F.col("conv").alias(conversation_column), "assistant", F.size("pieces").alias("turns"),
                        F.array_join(F.col("pieces.piece"), "").alias("text"), learned.alias("learned"))
