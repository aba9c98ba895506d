"""Training pairs from preferred and rejected conversations.

Both conversations of a pair usually begin alike.  Their longest common prefix
of turns is rendered once, as the prompt; what follows on either side is a
completion in which only the assistant's words count for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that are rendered together before the parts of a conversation are joined.
TURNS_TOGETHER = 256


def _message(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def format_preferences(messages: DataFrame, turns_together: int = TURNS_TOGETHER) -> DataFrame:
    """``pair_id, prompt, chosen, rejected, differs``, a row for each pair, from one row per message.

    ``messages`` has ``pair_id, side`` (``chosen`` or ``rejected``), ``turn,
    role, text``.  Completions are arrays of ``text, trained``, in order;
    joined, the texts give the rendered completion.  Turns compare equal if
    role and text are.  Messages that share a turn are taken in order of role
    and text, repeated ones once.  A null role is rendered as ``user``, a null
    text as empty, a null turn comes first, and rows of another side are
    ignored.  If both sides are the same, all is prompt and ``differs`` is
    false.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    of = lambda side: F.sort_array(F.collect_set(F.when(F.col("side") == side, said))).alias(side)
    turns = (
        messages.filter(F.col("side").isin("chosen", "rejected"))
        .groupBy("pair_id", F.coalesce("turn", F.lit(-1)).cast("bigint").alias("turn"))
        .agg(of("chosen"), of("rejected"))
    )
    parting = turns.groupBy(F.col("pair_id").alias("_pair")).agg(
        F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))).alias("parting")
    )
    placed = turns.join(parting, F.col("pair_id").eqNullSafe(F.col("_pair")))
    common = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    rows = placed.groupBy("pair_id", F.floor(F.col("turn") / turns_together).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", common.alias("common"), "chosen", "rejected"))).alias("turns"),
        F.first("parting").isNotNull().alias("differs"),
    )

    def messages_of(side: str, shared: bool) -> Column:
        return F.flatten(F.transform(F.filter("turns", lambda t: t["common"] == shared), lambda t: t[side]))

    def completion(side: str) -> Column:
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        no = F.lit(False)
        return F.flatten(
            F.transform(
                messages_of(side, False),
                lambda m: F.array(
                    piece(F.concat(F.lit("<|"), m["role"], F.lit("|>\n")), no),
                    piece(F.concat(m["text"], F.lit("<|end|>\n")), m["role"] == "assistant"),
                ),
            )
        )

    prompt = F.array_join(F.transform(messages_of("chosen", True), lambda m: _message(m["role"], m["text"])), "")
    part = F.struct("part", prompt.alias("prompt"), completion("chosen").alias("chosen"), completion("rejected").alias("rejected"))
    pairs = rows.select("pair_id", "differs", part.alias("part")).groupBy("pair_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.first("differs").alias("differs")
    )
    return pairs.select(
        "pair_id",
        F.array_join("parts.prompt", "").alias("prompt"),
        F.flatten("parts.chosen").alias("chosen"),
        F.flatten("parts.rejected").alias("rejected"),
        "differs",
    )
