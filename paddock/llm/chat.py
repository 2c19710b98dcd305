"""Role repair of conversations by dynamic programming over legal turn orders.

A legal conversation may open with a system turn and then alternates between
user and assistant, user first.  For any other order the cheapest repair is
found that merges turns, changes their roles or inserts empty ones.

A conversation may be too long for one task, so turns are sorted into pieces.
The part of a conversation in one piece acts on the costs of its four states as
a 4 x 4 matrix.  Only the matrices at the pieces' edges meet on the driver, which
settles the states there; every piece is then repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import spark_type, stored, struct_array, table

#: States after a turn; nothing has been said in the first.
STATES = ("", "system", "user", "assistant")
LEGAL_NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}

MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 4, 1

#: Opens a turn of a role, and ends any turn.
OPENING, ENDING = "<|{role}|>\n", "<|end|>\n"

NEVER = 1 << 40
DECISION = pa.struct([("place", pa.int64()), ("position", pa.int64()), ("state", pa.int32()), ("merged", pa.bool_()),
                      ("inserted", pa.int32()), ("last", pa.bool_()), ("closing", pa.int32())])


def _options(role: str | None) -> list[list[tuple[int, bool, int]]]:
    """For every state before and after a turn of ``role``: the cost, merged or not, and the state inserted before."""
    table = [[(NEVER, False, 0)] * 4 for _ in STATES]
    for before in range(4):
        for after in range(1, 4):
            change = 0 if role == STATES[after] else RELABEL if role in STATES[1:] else NAME_UNKNOWN
            ways = [(change, False, 0)] if after in LEGAL_NEXT[before] else []
            ways += [(change + MERGE, True, 0)] if after == before else []
            ways += [(change + INSERT, False, m) for m in LEGAL_NEXT[before] if after in LEGAL_NEXT[m]]
            table[before][after] = min(ways, default=table[before][after])
    return table


OPTIONS = {role: _options(role) for role in (*STATES[1:], None)}
COSTS = {role: np.array([[way[0] for way in row] for row in table]) for role, table in OPTIONS.items()}

#: A conversation that ends on its system turn gets an empty user turn.
CLOSING_COSTS = np.array([0, INSERT, 0, 0])


def known_role(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in STATES[1:] else None


def cost_matrix(roles: list[str | None]) -> np.ndarray:
    """The least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        total = np.minimum((total[:, :, None] + COSTS[role]).min(axis=1), NEVER)
    return total


def repair(roles: list[str | None], before: int = 0, after: int | None = None) -> list[tuple[int, bool, int]]:
    """The cheapest (state, merged, inserted state) for each turn.

    ``before`` and ``after`` fix the states around the turns; without ``after``
    the conversation ends here.  Of equally cheap repairs, each turn from the last
    takes the first state before it.
    """
    costs = [0 if s == before else NEVER for s in range(4)]
    came = []
    for role in roles:
        options = OPTIONS[role]
        best = [min((costs[s] + options[s][t][0], s) for s in range(4)) for t in range(4)]
        costs = [min(cost, NEVER) for cost, _ in best]
        came.append([s for _, s in best])
    state = int(np.argmin(costs + CLOSING_COSTS)) if after is None else after
    found = []
    for role, origins in zip(reversed(roles), reversed(came), strict=True):
        origin = origins[state]
        found.append((state, *OPTIONS[role][origin][state][1:]))
        state = origin
    return found[::-1]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Each piece with its conversations: (key, first place, roles)."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for piece, turns in groupby(rows, key=lambda row: row[0]):
        found = []
        for key, own in groupby(turns, key=lambda row: row[1]):
            own = [(place, known_role(role)) for _, _, place, role in own]
            found.append((key, own[0][0], [role for _, role in own]))
        yield piece, found


def _settle_edges(edges: list) -> dict[int, tuple[int, int, int | None]]:
    """For the first place of each part of a cut conversation: states before and after it, and turns before it."""
    settled = {}
    for _, parts in groupby(edges, key=lambda e: e.key):
        parts = list(parts)
        matrices = [np.array(p.costs).reshape(4, 4) for p in parts]
        costs = [np.array([0, NEVER, NEVER, NEVER])]
        for matrix in matrices:
            costs.append((costs[-1][:, None] + matrix).min(axis=0))
        state = int(np.argmin(costs[-1] + CLOSING_COSTS))
        states = [state]
        for matrix, before in zip(reversed(matrices), reversed(costs[:-1]), strict=True):
            state = int(np.argmin(before + matrix[:, state]))
            states.append(state)
        states.reverse()
        turns = 0
        for i, part in enumerate(parts):
            settled[part.place] = states[i], turns, None if i == len(parts) - 1 else states[i + 1]
            turns += part.turns
    return settled


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its repaired role and the text that it adds to its conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns count in
    the order of turn, role and text, nulls first; a null conv_id is a
    conversation of its own, a null text is empty, and a role that is null or
    unknown takes the one that fits.  ``rendered``, joined in the order of
    ``position``, is the whole repaired conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    laid = turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    laid = stored(laid.withColumn("place", F.monotonically_increasing_id()), "turns")
    piece = F.shiftright("place", 33).alias("piece")
    roles = laid.select(piece, F.col("conv_id").cast("string").alias("key"), "place", "role")
    roles = roles.repartition("piece").sortWithinPartitions("place")

    def edge_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, found in _pieces(batches):
            edges = found[:1] + found[1:][-1:]
            yield pa.RecordBatch.from_pydict({
                "piece": [piece] * len(edges), "key": pa.array([e[0] for e in edges], pa.string()),
                "place": [e[1] for e in edges], "turns": [len(e[2]) for e in edges],
                "costs": [cost_matrix(e[2]).ravel().tolist() for e in edges]})

    edges = roles.mapInArrow(edge_costs, "piece bigint, key string, place bigint, turns bigint, costs array<bigint>")
    settled = _settle_edges(sorted(edges.collect(), key=lambda e: e.place))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _pieces(batches):
            rows = []
            for _, place, own in found:
                before, turns, after = settled.get(place, (0, 0, None))
                repaired = repair(own, before, after)
                ends = after is None
                rows += [(place + i, turns + i, state, merged, inserted, ends and i == len(own) - 1,
                          2 if ends and i == len(own) - 1 and state == 1 else 0)
                         for i, (state, merged, inserted) in enumerate(repaired)]
            columns = dict(zip(DECISION.names, map(list, zip(*rows, strict=True)), strict=True))
            yield pa.RecordBatch.from_arrays(struct_array(DECISION, columns).flatten(), schema=pa.schema(list(DECISION)))

    schema = ", ".join(f"{f.name} {spark_type(f.type)}" for f in DECISION)
    decided = stored(roles.mapInArrow(decide, schema), "repairs")
    name = lambda state: F.element_at(F.array(*map(F.lit, STATES)), F.col(state) + 1)
    opening = lambda state: F.replace(F.lit(OPENING), F.lit("{role}"), name(state))
    empty_turn = lambda state: F.when(F.col(state) > 0, F.concat(opening(state), F.lit(ENDING))).otherwise("")
    rendered = F.concat(
        F.when(F.col("merged"), "\n").otherwise(F.concat(
            F.when(F.col("position") > 0, ENDING).otherwise(""), empty_turn("inserted"), opening("state"))),
        F.coalesce("text", F.lit("")),
        F.when(F.col("last"), F.concat(F.lit(ENDING), empty_turn("closing"))).otherwise(""))
    return laid.join(decided, "place").select(
        "conv_id", "position", F.col("role").alias("given_role"), name("state").alias("role"), "merged",
        F.when(F.col("inserted") > 0, name("inserted")).alias("inserted_before"),
        rendered.alias("rendered"))


def repaired_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations, turn by turn, with repaired roles and rendered text."""
    return repair_turns(table(spark, base_dir, "conversations"))
