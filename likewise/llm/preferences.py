"""Preference pairs from two versions of a conversation.

The chosen and the rejected version mostly share their first turns. The longest
common run of turns is rendered once, as the prompt; what follows in either
version becomes a completion, cut into segments that say whether they bear
loss. Only what an assistant says does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_TURN = "struct<turn:bigint,role:string,text:string>"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """A turn's text and its end; a marker inside the text is broken by a space."""
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(text, F.lit(f"{CLOSE}\n"))


def _segments(turns: Column) -> Column:
    pairs = F.transform(
        turns,
        lambda t: F.array(
            F.struct(_head(t).alias("text"), F.lit(False).alias("loss")),
            F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("loss")),
        ),
    )
    return F.flatten(pairs)


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format conversations that exist in both tables (conv_id, turn, role, text).

    Returns conv_id, shared_turns, prompt, and chosen and rejected: arrays of
    (text, loss) whose texts, joined, are the completion. Turns are taken in
    ascending order, rows repeated exactly count once, and turns with one number
    follow in the order of role and text. A null role is a user's, a null text is
    empty. Equal versions give two empty completions. Rows without a conv_id, and
    conversations in one table only, make no pair.
    """

    def turns(side: DataFrame, name: str) -> DataFrame:
        turn = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text").cast(_TURN)
        return side.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias(name))

    def equal(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull()

    same = F.zip_with("_chosen", "_rejected", equal)
    differs = F.array_position(same, F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("_chosen")).cast("int")

    def after(name: str) -> Column:
        return _segments(F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name), F.lit(1)))).alias(name[1:])

    prompt = F.transform(F.slice("_chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_head(t), _body(t)))
    return (
        turns(chosen, "_chosen")
        .join(turns(rejected, "_rejected"), "conv_id")
        .withColumn("shared_turns", shared)
        .select("conv_id", "shared_turns", F.array_join(prompt, "").alias("prompt"), after("_chosen"), after("_rejected"))
    )
