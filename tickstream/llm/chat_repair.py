"""Role repair of conversations by a minimum-cost path, then rendering.

A legal conversation is an optional system turn, then user and assistant turns that alternate,
the user first.  Each given turn may start a turn of its own, as it is or under another role,
may be merged into the turn before it, or may follow an inserted empty turn.  Dynamic
programming over the automaton of legal turns picks the cheapest repair of the whole
conversation, which is then rendered with role marks.

The cost of a stretch of turns is a small matrix: from each state before it to each state after
it.  Matrices of neighbouring stretches combine, so a conversation of any length is repaired in
parts that fit into tasks, with the same total cost as in one go.

Defined cases: turns are ordered by `turn` (null first), then by role and text; a null text
counts as empty; an unknown or null role is relabelled; role names ignore case and outer
spaces; role marks within a text are broken up by a space, so no text can forge a turn; turns
with a null conversation id form one conversation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table, written

ROLES = ("system", "user", "assistant")
#: States are the role of the last turn, or BEGIN before the first.
BEGIN = 3
NEXT = {BEGIN: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = float("inf")

#: Turns that one task repairs together.
SLICE_TURNS = 20_000
#: Longer conversations may be returned in several parts.
WHOLE_TURNS = 10_000

RENDERED = "conv_id long, part int, n_turns long, cost long, text string"


def moves(role: int | None) -> list[list[tuple[float, str | int]]]:
    """Cost and action of the cheapest way from each state to each state over one given turn.

    An action is "turn", "merge", or the role to insert before the turn.
    """
    table = [[(NEVER, "turn")] * 4 for _ in range(4)]
    for state in range(4):
        options = [(q, 0, "turn") for q in NEXT[state]]
        options += [(q, INSERT, between) for between in NEXT[state] for q in NEXT[between]]
        if state != BEGIN:
            options.append((state, MERGE, "merge"))
        for target, cost, action in options:
            cost += 0 if target == role else RELABEL
            if cost < table[state][target][0]:
                table[state][target] = cost, action
    return table


MOVES = {role: moves(role) for role in (0, 1, 2, None)}


def path_costs(roles: list[int | None]) -> list[list[float]]:
    """Least cost from each state before some turns to each state after them."""
    costs = [[0.0 if a == b else NEVER for b in range(4)] for a in range(4)]
    for role in roles:
        step = MOVES[role]
        costs = [[min(row[x] + step[x][b][0] for x in range(4)) for b in range(4)] for row in costs]
    return costs


def repair(roles: list[int | None], begin: int = BEGIN, end: int | None = None) -> tuple[float, list[tuple[int, str | int]]]:
    """The cheapest repair from one state to another (any, if None).

    Returns its cost, and for each turn the state after it and the action.
    """
    costs = [0.0 if s == begin else NEVER for s in range(4)]
    back = []
    for role in roles:
        step = MOVES[role]
        froms = [min(range(4), key=lambda x, b=b: costs[x] + step[x][b][0]) for b in range(4)]
        costs = [costs[x] + step[x][b][0] for b, x in enumerate(froms)]
        back.append(froms)
    state = min(range(4), key=costs.__getitem__) if end is None else end
    total, found = costs[state], []
    for role, froms in zip(reversed(roles), reversed(back)):
        found.append((state, MOVES[role][froms[state]][state][1]))
        state = froms[state]
    return total, found[::-1]


def render(texts: list[str], repaired: list[tuple[int, str | int]], begin: int = BEGIN, last: bool = True) -> str:
    """Text of repaired turns; the parts of a conversation join to the text of the whole."""
    close = "<|end|>\n"
    found, opened = [], begin != BEGIN
    for text, (state, action) in zip(texts, repaired):
        text = (text or "").replace("<|", "< |")
        if action == "merge":
            found.append("\n" + text)
            continue
        found.append(close if opened else "")
        if action != "turn":
            found.append(f"<|{ROLES[action]}|>\n{close}")
        found.append(f"<|{ROLES[state]}|>\n{text}")
        opened = True
    return "".join(found) + (close if last and opened else "")


def role_code(role) -> int | None:
    """Place of a role's name in ROLES, or None."""
    name = role.strip().lower() if isinstance(role, str) else None
    return ROLES.index(name) if name in ROLES else None


def sliced(turns: DataFrame) -> DataFrame:
    """Orders all turns and cuts them into slices of about equal length.

    Only conversations longer than WHOLE_TURNS stay cut.  Returns conv_id, role, text, slice,
    and `at`, which rises in order.
    """
    order = ["conv_id", "turn", "tie", "row"]
    count = max(1, -(-turns.count() // SLICE_TURNS))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    rows = (
        rows.withColumns({"tie": F.xxhash64("role", "text"), "row": F.monotonically_increasing_id()})
        .repartitionByRange(count, *order)
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("at"))
    )
    rows = written(rows, "ordered-turns")
    # A slice's end cuts one conversation at most, so there are no more rows here than slices.
    home = (
        rows.groupBy("conv_id")
        .agg(F.min("slice").alias("home"), F.max("slice").alias("last"), F.count(F.lit(1)).alias("turns"))
        .where((F.col("home") < F.col("last")) & (F.col("turns") <= WHOLE_TURNS))
        .select(F.col("conv_id").alias("cut"), "home")
    )
    return rows.join(F.broadcast(home), F.col("conv_id").eqNullSafe(F.col("cut")), "left").select(
        "conv_id", "role", "text", F.coalesce("home", "slice").alias("slice"), "at"
    )


def boundary_states(rows: DataFrame) -> dict:
    """For conversations in several slices: (conversation, slice) -> part, states before and after, last.

    Holds no more entries than there are slices, twice.
    """
    long_ones = (
        rows.groupBy("conv_id").agg(F.min("slice").alias("low"), F.max("slice").alias("high")).where("low < high")
        .select(F.col("conv_id").alias("cut"))
    )

    def costs(key, frame):
        roles = [role_code(x) for x in frame.sort_values("at")["role"]]
        return pd.DataFrame({"conv_id": pd.array([key[0]], "Int64"), "slice": [key[1]], "costs": [sum(path_costs(roles), [])]})

    parts = (
        rows.join(F.broadcast(long_ones), F.col("conv_id").eqNullSafe(F.col("cut")))
        .select("conv_id", "slice", "at", "role")
        .groupBy("conv_id", "slice")
        .applyInPandas(costs, "conv_id long, slice int, costs array<double>")
    )
    by_conversation: dict = {}
    for row in sorted(parts.collect(), key=lambda x: x.slice):
        by_conversation.setdefault(row.conv_id, []).append((row.slice, row.costs))
    found = {}
    for conversation, stretches in by_conversation.items():
        total, back = [NEVER] * 3 + [0.0], []
        for _, costs_ in stretches:
            froms = [min(range(4), key=lambda x, b=b: total[x] + costs_[4 * x + b]) for b in range(4)]
            total = [total[x] + costs_[4 * x + b] for b, x in enumerate(froms)]
            back.append(froms)
        state = min(range(4), key=total.__getitem__)
        for part in reversed(range(len(stretches))):
            before = back[part][state]
            found[conversation, stretches[part][0]] = part, before, state, part == len(stretches) - 1
            state = before
    return found


def format_chats(turns: DataFrame) -> DataFrame:
    """Repairs and renders conversations (conv_id, turn, role, text).

    Returns one row per conversation: conv_id, part, n_turns, cost and text.  A conversation of
    more than WHOLE_TURNS turns may have several rows, whose texts join in the order of `part`.
    """
    rows = sliced(turns)
    states = turns.sparkSession.sparkContext.broadcast(boundary_states(rows))

    def formatted(key, frame):
        frame = frame.sort_values("at")
        ids = frame["conv_id"].astype("Int64")
        codes = {role: role_code(role) for role in frame["role"].unique()}
        found = []
        for conversation, some in frame.groupby(ids.fillna(0).astype("int64") * 2 + ids.isna(), sort=False):
            conv_id = None if pd.isna(some["conv_id"].iloc[0]) else int(some["conv_id"].iloc[0])
            part, begin, end, last = states.value.get((conv_id, key[0]), (0, BEGIN, None, True))
            cost, repaired = repair([codes[x] for x in some["role"]], begin, end)
            text = render(some["text"].tolist(), repaired, begin, last)
            found.append((conv_id, part, len(some), int(cost), text))
        result = pd.DataFrame(found, columns=["conv_id", "part", "n_turns", "cost", "text"])
        return result.astype({"conv_id": "Int64"})

    return rows.groupBy("slice").applyInPandas(formatted, RENDERED)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return format_chats(read_table(spark, data_dir, "conversations"))
