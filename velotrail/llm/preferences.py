"""Format pairs of conversations, one preferred over the other, as training examples.

Both conversations of a pair usually begin with the same turns. The longest common
run of first turns is rendered once, as the prompt. The turns after it become two
completions, cut into segments that say whether a trainer should learn from them:
only the assistant's words count, while names of roles and words of others are masked.

Everything is joins, aggregations and array functions; there is no Python code in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered: its role between markers, its text, and an end marker.
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
ASSISTANT = "assistant"
_SEGMENTS = "array<struct<text:string,learned:boolean>>"


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per ``conv_id`` with its turns in order, as an array of ``role, text``.

    Exact copies of a turn are dropped first. Turns of equal number are ordered by
    role and text. Turns without ``conv_id`` belong to no conversation and are left
    out. A null role is ``unknown``, a null text is empty, a null turn number comes first.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair two tables of turns (``conv_id, turn, role, text``) on ``conv_id``.

    Returns ``conv_id``, ``prompt_turns``, ``prompt`` (text), ``chosen`` and
    ``rejected`` (arrays of ``text, learned``). A conversation found on one side
    only has no partner and is left out; so is a pair without any difference.
    A completion is empty when its conversation ends with the prompt. Markers
    inside a turn's own text are broken up, so that no text can pose as a turn.
    """
    pairs = conversations(chosen, "good").join(conversations(rejected, "bad"), "conv_id")
    # The first place where the two differ; the shorter one is padded with nulls.
    same = F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b))
    pairs = pairs.withColumn("differs", F.array_position(same, F.lit(False)).cast("int")).where("differs > 0")
    prompt = F.array_join(F.transform(F.slice("good", 1, F.col("differs") - 1), lambda t: F.concat(_opening(t), _body(t))), "")
    rest = lambda side: F.slice(side, F.col("differs"), F.size(side))
    return pairs.select(
        "conv_id", (F.col("differs") - 1).alias("prompt_turns"), prompt.alias("prompt"),
        _completion(rest("good")).alias("chosen"), _completion(rest("bad")).alias("rejected"))


def _safe(text: Column) -> Column:
    return F.replace(text, F.lit(OPEN), F.lit("< |"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _safe(turn["role"]), F.lit(CLOSE))


def _body(turn: Column) -> Column:
    return F.concat(_safe(turn["text"]), F.lit(END))


def _completion(turns: Column) -> Column:
    """Two segments per turn: its opening, always masked, and its words with the end marker."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(_body(t).alias("text"), (t["role"] == ASSISTANT).alias("learned"))))).cast(_SEGMENTS)
