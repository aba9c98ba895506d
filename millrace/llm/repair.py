"""Repair of conversations whose turns are missing, repeated, blank or misattributed.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn.  Every turn is kept, given another role or deleted, and
empty turns may be inserted, so that the conversation becomes sound at the
lowest cost.  Costs: 2 for a role or an insertion, 3 for a deletion, which blank
and repeated turns need, and 1 for a truncated turn that stays.

The cheapest edits come from a dynamic program over four states, the role that
came last.  Turns are symbols of role and fault, and equal symbols in a row are a
run: its cost from each state to each is a power of the symbol's matrix under
minimum and addition, put together from cached binary powers.  The choices are
then unrolled turn by turn, halving each run by the same powers.

A conversation may hold a third of all turns.  It is therefore cut into blocks of
bounded length.  Each block gives one small matrix, and the matrices of a
conversation, in order, give the costs that lie behind each block, so blocks are
unrolled side by side, from every state in which they may be entered.

Defined results: null roles and texts are empty strings, turns are ordered by
number, nulls first, then by role and text, and repeated rows are turns of their
own.  Roles count by their first letter.  Among equally cheap repairs the first
in order of the edits' initials is taken.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from millrace.operators.records import global_positions
from millrace.sources.storage import Materializer

#: Turns of a conversation that are repaired together.
BLOCK = 4096

#: States: the role that came last, or none yet.  A conversation is sound if it ends in the first or last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after an inserted turn or one with a new role: a user's turn, or an assistant's after a user's.
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40

def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices, or of a matrix and a vector, under minimum and addition."""
    return np.minimum((a[:, :, None] + b[None]).min(1) if b.ndim == 2 else (a + b).min(1), NEVER)


def _kept(symbol: str, state: int) -> int | None:
    """State after keeping a turn as it is, if that is allowed.

    The symbol of a turn is its role's initial, ``-`` for other roles, as a
    capital letter or ``+`` if the turn is truncated, and ``x`` if it must go.
    """
    role = symbol.lower()
    if role == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if role == "ua"[NEXT[state] == ASSISTANT] else None


#: Cost of inserting turns, from each state to each.
INSERTED = np.full((4, 4), NEVER)
np.fill_diagonal(INSERTED, 0)
for _state in range(4):
    INSERTED[_state, NEXT[_state]] = 2
INSERTED = _times(INSERTED, INSERTED)


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> np.ndarray:
    """Costs of ``2 ** exponent`` equal turns, with insertions before each, from each state to each."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _times(half, half)
    step = np.full((4, 4), NEVER)
    np.fill_diagonal(step, 3)
    for state in range(4):
        if symbol != "x":
            truncated = int(symbol in "SUA+")
            step[state, NEXT[state]] = min(step[state, NEXT[state]], 2 + truncated)
            if (kept := _kept(symbol, state)) is not None:
                step[state, kept] = truncated
    return _times(INSERTED, step)


def runs(symbols: str) -> list[tuple[str, int]]:
    """Equal neighbouring symbols and how many there are."""
    codes = np.frombuffer(symbols.encode(), np.uint8)
    starts = np.flatnonzero(np.diff(codes, prepend=0))
    return [(symbols[i], int(n)) for i, n in zip(starts, np.diff(np.append(starts, len(codes))))]


def block_costs(symbols: str) -> np.ndarray:
    """Costs of repairing a block, from each state to each."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for symbol, length in runs(symbols):
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                total = _times(total, power(symbol, exponent))
    return total


#: Cost from each state to the end of a conversation.
LAST = INSERTED[:, ASSISTANT].copy()
LAST[START] = 0


def _choose(symbol: str | None, state: int, left: np.ndarray) -> list[tuple[str, int]]:
    """Edits up to and with one turn, each with the state after it; ``left`` has the costs from there on.

    Without ``symbol`` the conversation ends here.  The edits come first in
    order of their initials among those of the lowest cost.
    """
    edits = []
    while not edits or edits[-1][0] == "I":
        ways = []
        if symbol is None:
            if state in (START, ASSISTANT):
                return edits
        else:
            truncated = int(symbol in "SUA+")
            ways.append((3 + left[state], "D", state))
            if symbol != "x":
                ways.append((2 + truncated + left[NEXT[state]], "R", NEXT[state]))
                if (kept := _kept(symbol, state)) is not None:
                    ways.append((truncated + left[kept], "K", kept))
        onward = LAST if symbol is None else _times(power(symbol, 0), left)
        ways.append((2 + onward[NEXT[state]], "I", NEXT[state]))
        _, edit, state = min(ways)
        edits.append((edit, state))
    return edits


def unroll(symbols: str, state: int, left: list[int], last: bool) -> list[tuple[str, int]]:
    """Edits of a block entered in ``state``, each with the state after it; ``left`` has the costs behind the block."""
    todo, left = [], np.array(left)
    for symbol, length in reversed(runs(symbols)):
        todo.append((symbol, length, left))
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                left = _times(power(symbol, exponent), left)
    edits = []
    while todo:
        symbol, length, left = todo.pop()
        if length > 1:
            exponent = (length - 1).bit_length() - 1
            todo.append((symbol, 1 << exponent, left))
            todo.append((symbol, length - (1 << exponent), _times(power(symbol, exponent), left)))
            continue
        edits += _choose(symbol, state, left)
        state = edits[-1][1]
    return edits + _choose(None, state, LAST) if last else edits


def steps(symbols: str, state: int, left: list[int], last: bool) -> list[dict]:
    """The edits of a block, with the place of the turn in the block and the role it gets, where it has them."""
    out, place = [], 0
    for edit, after in unroll(symbols, state, left, last):
        out.append({"edit": edit, "place": None if edit == "I" else place, "role": ROLES[after] if edit in "IR" else None})
        place += edit != "I"
    return out


def exits(symbols: str, left: list[int], last: bool) -> list[int]:
    """State after a block for each in which it may be entered; of no matter for the last block."""
    return [START] * 4 if last else [unroll(symbols, state, left, False)[-1][1] for state in range(4)]


def costs_left(blocks: list[dict]) -> list[dict]:
    """For the blocks of a conversation in order: costs from each state behind each, and whether it is the last."""
    left, out = LAST, []
    for block in reversed(blocks):
        out.append({"start": block["start"], "left": left.tolist(), "last": not out, "cost": 0})
        left = _times(np.array(block["costs"]).reshape(4, 4), left)
    out[-1]["cost"] = int(left[START])  # of the whole conversation, with its first block
    return out


def entries(blocks: list[dict]) -> list[dict]:
    """For the blocks of a conversation in order: the state in which each is entered."""
    state, out = START, []
    for block in blocks:
        out.append({"start": block["start"], "state": state})
        state = block["exits"][state]
    return out


def _each(work, kind: str):
    """``work`` on the values of each row as an Arrow function."""
    result = to_arrow_type(_parse_datatype_string(kind))

    def rows(*columns: pa.Array) -> pa.Array:
        return pa.array([work(*row) for row in zip(*(c.to_pylist() for c in columns))], result)

    return F.arrow_udf(rows, kind)


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, position, fault``: turns in order and the first fault of each, as a written table.

    Faults are ``blank``, ``duplicate`` (role and text seen earlier in the
    conversation) and ``truncated`` (no closing ``.``, ``!`` or ``?``).
    """
    tables = Materializer(turns.sparkSession, "repair")
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = tables(global_positions(clean, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]))
    # Where each text of a conversation stands first: single positions, so no join key is common.
    first = ordered.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position"))
    first = first.select("position", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return tables(ordered.join(first, "position", "left").withColumn("fault", fault).drop("first"))


def plan_repairs(faults: DataFrame, block: int = BLOCK) -> DataFrame:
    """``conv_id, start, illegal, cost, steps``: the cheapest edits of each block of turns, as a written table.

    ``illegal`` counts the turns whose role may not follow the one before.
    The blocks of a conversation add up to its total ``illegal`` and ``cost``.
    """
    tables = Materializer(faults.sparkSession, "repair-plans")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.translate(F.upper(initial), "-", "+"))
        .otherwise(initial)
    )
    # A block also has the last turn before it, for the roles that meet there.
    number = F.floor(F.col("position") / block)
    last_of_block = (F.col("position") + 1) % block == 0
    dealt = faults.select(
        "conv_id", "position", initial.alias("initial"), symbol.alias("symbol"),
        F.explode(F.when(last_of_block, F.array(number, number + 1)).otherwise(F.array(number))).alias("block"),
    )
    own = F.col("block") == number
    letters = lambda which: F.array_join(F.transform(F.col("turns"), lambda t: t[which]), "")
    grouped = dealt.groupBy("conv_id", "block").agg(
        F.min(F.when(own, F.col("position"))).alias("start"),
        F.sort_array(F.collect_list(F.struct("position", "initial", F.when(own, F.col("symbol")).otherwise("").alias("symbol")))).alias("turns"),
    )
    blocks = grouped.filter("start is not null").select("conv_id", "start", letters("initial").alias("initials"), letters("symbol").alias("symbols"))
    legal = {"su", "ua", "au"}
    count_illegal = _each(lambda initials: sum(a + b not in legal for a, b in zip(initials, initials[1:])), "bigint")
    costs = _each(lambda symbols: block_costs(symbols).ravel().tolist(), "array<bigint>")
    blocks = tables(blocks.select("conv_id", "start", "symbols", count_illegal("initials").alias("illegal"), costs("symbols").alias("costs")))

    def by_conversation(table: DataFrame, column: str, work, kind: str) -> DataFrame:
        # One small row for each block.
        lists = table.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", column))).alias("blocks"))
        return lists.select(F.inline(_each(work, f"array<struct<{kind}>>")("blocks")))

    left = by_conversation(blocks, "costs", costs_left, "start:bigint,left:array<bigint>,last:boolean,cost:bigint")
    ends = _each(exits, "array<int>")("symbols", "left", "last").alias("exits")
    blocks = tables(blocks.drop("costs").join(left, "start").select("*", ends))
    states = by_conversation(blocks, "exits", entries, "start:bigint,state:int")
    made = _each(steps, "array<struct<edit:string,place:int,role:string>>")("symbols", "state", "left", "last")
    return tables(blocks.join(states, "start").select("conv_id", "start", "illegal", "cost", made.alias("steps")))


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, start, place, edit, turn, role, text``: every turn of the repaired conversations, and the deleted ones.

    Ordered by ``start`` and ``place``.  ``edit`` is ``K`` for kept turns, ``R`` for
    those with a new role, ``D`` for deleted and ``I`` for inserted ones.
    """
    made = plans.select("conv_id", "start", F.posexplode("steps").alias("place", "step"))
    # Inserted turns have no position; each gets a number that is none.
    position = F.coalesce(F.col("start") + F.col("step.place"), -(F.col("start") + F.col("place")))
    made = made.select("conv_id", "start", "place", "step.edit", F.col("step.role").alias("new_role"), position.alias("position"))
    found = made.join(faults.select("position", "turn", "role", "text"), "position", "left")
    return found.select(
        "conv_id", "start", "place", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_reports(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of each conversation.

    ``gaps`` counts the numbers missing between the first and the last turn, and
    ``audit`` lists the initials of all edits.
    """
    turn = F.col("turn")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0))
    kinds = [F.count(F.when(F.col("fault") == k, 1)).alias(k) for k in ("blank", "duplicate", "truncated")]
    counts = faults.groupBy("conv_id").agg(gaps.alias("gaps"), *kinds)
    edits = F.array_join(F.col("steps.edit"), "").alias("edits")
    audits = plans.select("conv_id", "start", "illegal", "cost", edits).groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("start", "edits")))["edits"], "").alias("audit"),
    )
    return counts.join(audits, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: digest of each conversation's ``role:text`` lines, deleted turns left out.

    Each block's lines are joined first.  A task then reads its conversations'
    blocks in order and holds one batch of them at a time.
    """
    line = F.struct("place", F.concat_ws(":", "role", "text").alias("line"))
    lines = F.sort_array(F.collect_list(F.when(F.col("edit") != "D", line)))["line"]
    blocks = repaired.groupBy("conv_id", "start").agg(lines.alias("lines"))
    blocks = blocks.select("conv_id", "start", F.size("lines").alias("n"), F.array_join("lines", "\n").alias("text"))

    def digests(batches):
        now, digest, empty = None, None, True
        for batch in batches:
            found = []
            for conv_id, n, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "n", "text"))):
                if digest is None or conv_id != now:
                    if digest is not None:
                        found.append((now, digest.hexdigest()))
                    now, digest, empty = conv_id, hashlib.sha256(), True
                if n:
                    digest.update((text if empty else "\n" + text).encode())
                    empty = False
            yield _digest_rows(found)
        if digest is not None:
            yield _digest_rows([(now, digest.hexdigest())])

    def _digest_rows(found):
        return pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["conv_id", "repaired_sha256"]
        )

    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.mapInArrow(digests, "conv_id bigint, repaired_sha256 string")
