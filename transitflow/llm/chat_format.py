"""Multi-party dialogues as chat training samples, once from every participant's side.

For each participant, the dialogue is written with that speaker as the assistant
and all others as named users, and spans mark the text to learn: the speaker's
own turns. On request, long dialogues are cut between turns into parts that follow
each other, at the same places for all participants; each has the system turns
that were given before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.tables import read_table
from transitflow.session import stored

START, END = "<|im_start|>", "<|im_end|>"
# Characters that a turn counts besides its text when dialogues are cut into parts.
MARKUP = 48
# Turn numbers whose lengths are summed in one task.
TURNS_AT_ONCE = 1024


def _with_parts(turns: DataFrame, part_characters: int) -> DataFrame:
    """Adds ``part``, the part of its dialogue that a turn lies in, from running lengths summed in two steps."""
    size = F.char_length("text") + MARKUP
    turns = turns.withColumn("size", size).withColumn("group", F.floor(F.col("turn") / TURNS_AT_ONCE)).withColumn("key", F.struct("conv_id", "group"))
    upto = Window.partitionBy("key").orderBy("turn", "speaker", "text").rowsBetween(Window.unboundedPreceding, 0)
    groups = turns.groupBy("key").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("key.conv_id").orderBy("key.group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("key", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    turns = turns.withColumn("upto", F.sum("size").over(upto)).join(groups, "key")
    return turns.withColumn("part", F.floor((F.col("base") + F.col("upto") - F.col("size")) / part_characters))


def _written(turns: Column, participant: Column) -> Column:
    """Each turn as (head, body): the body of the participant's turns is what is to be learnt."""

    def one(turn: Column) -> Column:
        role = F.when(turn["speaker"] == participant, "assistant").when(turn["speaker"] == "system", "system").otherwise(F.concat(F.lit("user name="), turn["speaker"]))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"), (turn["speaker"] == participant).alias("own"))

    return F.transform(turns, one)


def perspectives(conversations: DataFrame, part_characters: int | None = None) -> DataFrame:
    """Samples of ``conversations`` (conv_id, turn, role, text): conv_id, participant, part, n_turns, text, learn.

    There is one sample for each participant, with the whole dialogue. With
    ``part_characters``, a new part begins with the first turn after so many characters.
    Its sample opens with the system turns of the parts before it.

    ``learn`` lists the (start, length) of the text's characters to learn, the end
    mark included. A role of NULL or without letters is the speaker ``unknown``; in names,
    other characters than letters, digits, ``-`` and ``_`` become ``_``. Turns of
    ``system`` are context and no participant, so a dialogue of these alone gives no
    sample. A NULL text is an empty turn. Turns of equal number are ordered by
    speaker and text, repeated rows are repeated turns, and marks inside texts are broken up.
    """
    name = F.regexp_replace(F.coalesce("role", F.lit("")), r"[^\p{L}\p{N}_-]+", "_")
    speaker = F.when(name.rlike(r"[\p{L}\p{N}]"), name).otherwise("unknown")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|im_", "<| im_")
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), speaker.alias("speaker"), text.alias("text"))
    # A struct is never NULL, so turns without a conv_id form a dialogue too.
    conv = F.struct("conv_id").alias("conv")
    placed = turns.withColumn("part", F.lit(0).cast("long")) if part_characters is None else _with_parts(turns, part_characters)
    parts = placed.groupBy(conv, "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    if part_characters is not None:
        context = placed.where("speaker = 'system'").groupBy(conv).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", "part"))).alias("context"))
        earlier = F.filter(F.coalesce("context", F.array()), lambda turn: turn["part"] < F.col("part"))
        repeated = F.transform(earlier, lambda turn: F.struct(turn["turn"].alias("turn"), turn["speaker"].alias("speaker"), turn["text"].alias("text")))
        parts = parts.join(context, "conv", "left").select("conv", "part", F.concat(repeated, "turns").alias("turns"))
    participants = turns.where("speaker != 'system'").select(F.struct("conv_id").alias("conv"), F.col("speaker").alias("participant")).distinct()
    both = stored(parts, "dialogue-parts").join(stored(participants, "participants"), "conv")
    samples = both.select("conv.conv_id", "participant", "part", _written(F.col("turns"), F.col("participant")).alias("written"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(turn["head"])
        span = F.array(F.struct(start.alias("start"), F.char_length(turn["body"]).alias("length")))
        return F.struct((start + F.char_length(turn["body"]) + 1).alias("at"), F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    lines = F.transform("written", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n")))
    return samples.select("conv_id", "participant", "part", F.size("written").alias("n_turns"), F.array_join(lines, "").alias("text"),
                          F.aggregate("written", none, add, lambda state: state["spans"]).alias("learn"))


def perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each participant."""
    return perspectives(read_table(spark, folder, "conversations"))
