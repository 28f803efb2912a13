"""Training examples for preference tuning from pairs of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"))


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row for each conversation with its turns in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def _completion(turns: Column, first: Column) -> Column:
    """Pieces of text from turn ``first`` (1-based) on, each with whether the loss counts it."""
    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(turn["text"], F.lit("<|im_end|>")).alias("text"), (turn["role"] == TRAINED_ROLE).alias("trained")),
            F.struct(F.lit("\n").alias("text"), F.lit(False).alias("trained")),
        )

    return F.flatten(F.transform(F.slice(turns, first, F.size(turns)), pieces))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format pairs of a preferred and a rejected conversation.

    Both tables have ``conv_id, turn, role, text`` with one row for each turn; the
    conversations of a pair share their ``conv_id``. The turns with which both
    begin are rendered once, as the prompt. What follows becomes two completions:
    lists of pieces (``text``, ``trained``), where only the assistant's words and
    their end mark are trained on.

    Returns ``conv_id, common_turns, prompt, chosen, rejected``. Turns of equal
    number are ordered by role and text, and repeated turns stay. A null role is
    rendered as ``unknown`` and a null text as empty. Two equal conversations have
    two empty completions. A conversation without a partner, or without an id,
    gives no row. Other columns are ignored.
    """
    pairs = _conversations(chosen, "one").join(_conversations(rejected, "other"), "conv_id")
    same = F.zip_with("one", "other", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("one")).cast("int")
    pairs = pairs.withColumn("common_turns", common)
    prompt = F.transform(
        F.slice("one", F.lit(1), F.col("common_turns")), lambda t: F.concat(_header(t), t["text"], F.lit("<|im_end|>\n"))
    )
    after = F.col("common_turns") + 1
    return pairs.select(
        "conv_id", "common_turns", F.array_join(prompt, "").alias("prompt"),
        _completion(F.col("one"), after).alias("chosen"), _completion(F.col("other"), after).alias("rejected"),
    )
