"""Repair the turn structure of chat conversations at the least cost.

A sound conversation is empty, or has pairs of user and assistant turns after
at most one system turn.  Turns can be kept, given another role or deleted, and
empty turns can be put in.  The cheapest way to a sound conversation is a
dynamic programme over the turns: for each of four states, what the rest of
the conversation costs.

The method is that of the Four Russians.  Up to a constant only a handful of
cost vectors exist, so the vector before a block of turns follows from the one
after it by table lookup.  Blocks are expanded backward only to read off the
edits, which lets ties go to the smallest edit letters.

Long conversations are cut into pieces of bounded size.  A piece's effect is a
small table over vectors and states, and chaining these tables gives every
piece its place in the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsight.llm.tables import stored

SPACES = " \t\n\x0b\f\r"
PIECE = 4096
BLOCK = 4

# Costs: another role, deletion, a new empty turn, and a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# A new or changed turn continues the alternation: its role and the next state.
FREE = (("u", USER), ("u", USER), ("a", ASSISTANT), ("u", USER))
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
        "a": {USER: ASSISTANT}}
# One symbol for each kind of turn: must go, or sound/cut off and its role.
MUST_GO = "x"
SYMBOLS = "xsuaoSUAO"

Vector = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Vector:
    """Costs when empty turns may come first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[FREE[s][1]]) for s, c in enumerate(costs)]
    return tuple(costs)


END: Vector = _with_inserts([0, 99, 99, 0])


def _choices(symbol: str, state: int, after: Vector) -> Iterator[tuple[str, int, int, str]]:
    """Ways to treat a turn: (edit, cost of all that follows, next state, role)."""
    yield "D", DELETE + after[state], state, ""
    if symbol != MUST_GO:
        stays = CUT_OFF if symbol.isupper() else 0
        onward = KEPT.get(symbol.lower(), {}).get(state)
        if onward is not None:
            yield "K", stays + after[onward], onward, "k"
        role, onward = FREE[state]
        yield "R", stays + REROLE + after[onward], onward, role


def _before(symbol: str, after: Vector) -> Vector:
    return _with_inserts([min(c[1] for c in _choices(symbol, s, after)) for s in range(4)])


def _normal(costs: Vector) -> Vector:
    least = min(costs)
    return tuple(c - least for c in costs)


def _all_vectors() -> list[Vector]:
    """Every cost vector that can come up, less its smallest cost."""
    found = [_normal(END)]
    for vector in found:
        for symbol in SYMBOLS:
            before = _normal(_before(symbol, vector))
            if before not in found:
                found.append(before)
    return found


VECTORS = _all_vectors()
NUMBER = {vector: i for i, vector in enumerate(VECTORS)}


@lru_cache(maxsize=None)
def block_before(block: str, after: int) -> int:
    """Number of the cost vector before a block, from the one after it."""
    vector = VECTORS[after]
    for symbol in reversed(block):
        vector = _before(symbol, vector)
    return NUMBER[_normal(vector)]


@lru_cache(maxsize=None)
def block_edits(block: str, after: int, state: int) -> tuple[tuple[str, ...], int]:
    """Edits of a block's turns and the state after it.

    Each turn has a text of (edit, role) letter pairs: new turns before it,
    then its own edit, with role ``k`` for a kept and ``-`` for a deleted turn.
    """
    vectors = [VECTORS[after]]
    for symbol in reversed(block):
        vectors.append(_before(symbol, vectors[-1]))
    edits = []
    for i, symbol in enumerate(block):
        here, onward = vectors[len(block) - i], vectors[len(block) - i - 1]
        text = ""
        while True:
            options = [(edit, role, to) for edit, cost, to, role in _choices(symbol, state, onward)
                       if cost == here[state]]
            role, to = FREE[state]
            if INSERT + here[to] == here[state]:
                options.append(("I", role, to))
            edit, role, state = min(options)
            text += edit + (role or "-")
            if edit != "I":
                break
        edits.append(text)
    return tuple(edits), state


def _blocks(symbols: str) -> list[str]:
    return [symbols[i:i + BLOCK] for i in range(0, len(symbols), BLOCK)]


def vector_before(symbols: str, after: int) -> int:
    """The cost vector before a piece, block by block from its end."""
    for block in reversed(_blocks(symbols)):
        after = block_before(block, after)
    return after


def edits_of(symbols: str, after: int = 0, state: int = START,
             last: bool = True) -> tuple[list[str], int]:
    """Edits of each turn of a piece, and the state after it.

    New turns that close the conversation are added to its last turn.
    """
    blocks = _blocks(symbols)
    afters = [after]
    for block in reversed(blocks[1:]):
        afters.append(block_before(block, afters[-1]))
    edits: list[str] = []
    for block, vector in zip(blocks, reversed(afters), strict=True):
        found, state = block_edits(block, vector, state)
        edits += found
    while last and END[state]:
        role, state = FREE[state]
        edits[-1] += "I" + role
    return edits, state


def edit_cost(symbols: str, edits: list[str]) -> int:
    """What the edits of some turns cost."""
    price = {"D": DELETE, "R": REROLE, "I": INSERT, "K": 0}
    return sum(sum(price[e] for e in text[::2]) + CUT_OFF * (s.isupper() and "D" not in text[::2])
               for s, text in zip(symbols, edits, strict=True))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with ``row``, a number that follows conversation, turn, role and text.

    The order spreads over all tasks, so a conversation may span several.
    """
    keys = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text")]
    return stored(turns.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("row", F.monotonically_increasing_id()), "turns")


def _faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault and its symbol."""
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    plain = turns.select("conv_id", "turn", "row", "role", F.md5("text").alias("digest"),
                         (said == "").alias("blank"),
                         (~F.substring(said, -1, 1).isin(".", "!", "?")).alias("open"))
    again = plain.groupBy("conv_id", "role", "digest").agg(
        F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1") \
        .toDF("conv", "said_by", "said", "first", "n")
    same = (F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("role") == F.col("said_by"))
            & (F.col("digest") == F.col("said")))
    fault = (F.when(F.col("blank"), "blank").when(F.col("row") > F.col("first"), "duplicate")
             .when(F.col("open"), "truncated"))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return plain.join(again, same, "left").select(
        "conv_id", "turn", "row", fault.alias("fault"), letter.alias("initial")) \
        .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                    .when(F.col("fault") == "truncated", F.upper("initial"))
                    .otherwise(F.col("initial")))


def _joined(column: str) -> Column:
    """The column's letters of one piece in the order of its rows."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", column))),
                                    lambda r: r[column]), "")


def _places(pieces: DataFrame) -> DataFrame:
    """For pieces of conversations in several pieces: the vector after and the state before each.

    Each piece is first summed up by itself for all vectors and states.
    """
    @F.pandas_udf("array<int>")
    def vectors(symbols: pd.Series) -> pd.Series:
        return symbols.map(lambda s: [vector_before(s, v) for v in range(len(VECTORS))])

    @F.pandas_udf("array<int>")
    def states(symbols: pd.Series) -> pd.Series:
        return symbols.map(lambda s: [edits_of(s, v, state, last=False)[1]
                                      for v in range(len(VECTORS)) for state in range(4)])

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        after = [0]
        for table in reversed(rows["vectors"].tolist()[1:]):
            after.append(int(table[after[-1]]))
        after.reverse()
        before = [START]
        for table, vector in zip(rows["states"], after, strict=True):
            before.append(int(table[vector * 4 + before[-1]]))
        return pd.DataFrame({"piece": rows["piece"], "group": rows["group"],
                             "after": after, "state": before[:-1]})

    summed = pieces.where("pieces > 1").select(
        "group", "piece", vectors("symbols").alias("vectors"), states("symbols").alias("states"))
    return summed.groupBy("group").applyInPandas(
        chain, "piece long, group long, after int, state int")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Null roles and texts count as one space.  Turns are taken by number, nulls
    first; equal numbers by role, then text.  A turn's first fault counts:
    blank, duplicate (role and text stood earlier in the conversation) or
    truncated (no ``.!?`` at its end).  Blank and duplicate turns are deleted.
    Roles are told by their first letter; one that is not s, u or a can't stay.

    Returns two tables.  The first has the repaired turns and the deleted ones:
    conv_id, row, step, edit (K, R, D or I), role, text (both null for D).  The
    second has one row per conversation: conv_id, gaps (missing turn numbers),
    blank, duplicate, truncated, illegal (neighbouring turns whose roles do not
    follow each other) and cost.  A null conv_id is a conversation of its own.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = _in_order(turns)
    marked = stored(_faults(ordered), "turn_faults")
    pieces = marked.groupBy("conv_id", F.expr(f"row div {PIECE}").alias("piece")).agg(
        F.min("row").alias("first"), _joined("symbol").alias("symbols"), _joined("initial").alias("roles"))
    conversation = Window.partitionBy("conv_id")
    pieces = stored(pieces.select(
        "*", F.count("*").over(conversation).alias("pieces"),
        F.min("first").over(conversation).alias("group"),
        F.max("piece").over(conversation).alias("last"),
        F.lag("roles").over(conversation.orderBy("piece")).alias("earlier")), "pieces")
    placed = pieces.join(_places(pieces), ["group", "piece"], "left")

    @F.pandas_udf("struct<edits: array<string>, cost: long, illegal: long>")
    def repaired(symbols: pd.Series, roles: pd.Series, after: pd.Series, state: pd.Series,
                 last: pd.Series) -> pd.DataFrame:
        out = []
        for s, r, vector, begin, end in zip(symbols, roles, after, state, last, strict=True):
            edits, _ = edits_of(s, int(vector), int(begin), bool(end))
            wrong = sum(r[i:i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1))
            out.append((edits, edit_cost(s, edits), wrong))
        return pd.DataFrame(out, columns=["edits", "cost", "illegal"])

    border = F.concat(F.substring("earlier", -1, 1), F.substring("roles", 1, 1))
    solved = stored(placed.withColumn("found", repaired(
        "symbols", "roles", F.coalesce("after", F.lit(0)), F.coalesce("state", F.lit(START)),
        F.col("piece") == F.col("last"))).select(
        "conv_id", "first", "found.edits", "found.cost",
        (F.col("found.illegal") + F.when(~border.isin("su", "ua", "au"), 1).otherwise(0))
        .alias("illegal")), "repairs")

    edits = solved.select("first", F.posexplode("edits").alias("at", "edits")).select(
        (F.col("first") + F.col("at")).alias("row"), "edits")
    pair = F.substring("edits", F.col("step") * 2 + 1, F.lit(2))
    letter = F.substring("pair", 2, 1)
    lines = ordered.join(edits, "row").select(
        "*", F.explode(F.sequence(F.lit(0), (F.length("edits") / 2 - 1).cast("int"))).alias("step")) \
        .withColumn("pair", pair).select(
            "conv_id", "row", "step", F.substring("pair", 1, 1).alias("edit"),
            F.when(letter == "k", F.col("role")).when(letter == "u", "user")
            .when(letter == "a", "assistant").alias("role"),
            F.when(F.col("pair").startswith("I"), "").when(letter != "-", F.col("text")).alias("text"))

    spans = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    costs = solved.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    report = spans.join(costs.withColumnRenamed("conv_id", "conv"),
                        F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
    return lines, report


def repair_digests(lines: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256): all edit letters, and a digest of the repaired text.

    The text has one ``role:text`` a turn, joined by newlines.  It is hashed
    as a stream, so no conversation is held in memory.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, audit, state, empty = None, [], None, True
        for rows in batches:
            done = []
            for conv, missing, edit, role, text in zip(
                    rows["conv_id"], rows["no_id"], rows["edit"], rows["role"], rows["text"],
                    strict=True):
                key = None if missing else int(conv)
                if state is None or key != current:
                    if state is not None:
                        done.append((current, "".join(audit), state.hexdigest()))
                    current, audit, state, empty = key, [], sha256(), True
                audit.append(edit)
                if edit != "D":
                    state.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                    empty = False
            yield frame(done)
        if state is not None:
            yield frame([(current, "".join(audit), state.hexdigest())])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["conv_id", "audit", "repaired_sha256"])
        return out.astype({"conv_id": "Int64"})

    return lines.select(F.coalesce("conv_id", F.lit(0)).cast("long").alias("conv_id"),
                        F.col("conv_id").isNull().alias("no_id"), "row", "step", "edit", "role", "text") \
        .repartition("conv_id", "no_id").sortWithinPartitions("conv_id", "no_id", "row", "step") \
        .mapInPandas(digest, "conv_id long, audit string, repaired_sha256 string")
