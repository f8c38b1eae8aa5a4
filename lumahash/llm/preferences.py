"""Preference pairs as training text: one shared prompt and two completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumahash.runtime import materialize

TEMPLATE = "<|{role}|>\n{text}<|end|>\n"


def preference_segments(turns: DataFrame, template: str = TEMPLATE, learn_role: str = "assistant") -> DataFrame:
    """Render pairs of conversations for preference training.

    ``turns`` has ``pair_id, side, turn, role, text``, with ``side`` 'chosen' or
    'rejected'.  The longest run of turns that both sides begin with is the
    prompt and is rendered once; what follows is each side's completion.

    Returns one row per message: ``pair_id, part`` ('prompt', 'chosen' or
    'rejected'), ``turn, segment`` (the rendered text) and ``learn``, the loss
    mask: true for the assistant's messages in a completion.  Joined in the
    order of turn and segment, a part's segments are its text; conversations of
    any length stay spread over rows.

    Rows that repeat a message count once.  Several messages of one turn are
    compared together.  A null text or role is empty, and a null turn comes
    first.  Conversations that are equal have a prompt only; one without a
    partner has a completion only.  Rows of another side are left out.
    """
    before = F.lit("-9223372036854775808").cast("bigint")
    clean = (turns.where(F.col("side").isin("chosen", "rejected"))
             .select("pair_id", "side", F.coalesce(F.col("turn").cast("bigint"), before).alias("turn"),
                     F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct())
    # Equal sums of message hashes: both sides have the same messages in this turn.
    message = F.xxhash64("role", "text").cast("decimal(20,0)")
    side_sum = lambda side: F.sum(F.when(F.col("side") == side, message))
    splits = (clean.groupBy("pair_id", "turn")
              .agg(side_sum("chosen").eqNullSafe(side_sum("rejected")).alias("same"))
              .groupBy("pair_id").agg(F.min(F.when(~F.col("same"), F.col("turn"))).alias("split")))
    splits = materialize(splits.where("split is not null").withColumnRenamed("pair_id", "of"), "splits")
    head, middle, tail = template.replace("{text}", "{role}").split("{role}")
    joined = clean.join(splits, F.col("pair_id").eqNullSafe(F.col("of")), "left")
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    return (joined.where(~shared | (F.col("side") == "chosen"))
            .select("pair_id", F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
                    F.when(F.col("turn") != before, F.col("turn")).alias("turn"),
                    F.concat(F.lit(head), "role", F.lit(middle), "text", F.lit(tail)).alias("segment"),
                    (~shared & (F.col("role") == learn_role)).alias("learn")))
