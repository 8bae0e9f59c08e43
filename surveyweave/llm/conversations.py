"""Repair of conversation structure: the cheapest edits after which roles alternate, by divide and conquer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.frames import cut_lineage

WHITE = " \t\n\x0b\f\r"
SALTS = 64
NEVER = 1 << 60
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
INITIALS = ("", "s", "u", "a")
ROLES = {2: "user", 3: "assistant"}
# The user or assistant turn that may follow each state, and what a conversation costs that ends there.
FOLLOWS = (2, 2, 3, 2)
ENDING = (0, 4, 2, 0)
Costs = tuple[int, ...]


def options(kind: int) -> list[list[tuple[str, int, int]]]:
    """For each state, the edits (initials, cost, next state) that take a row of this kind, ASCII-least first.

    Kind 0 has to go; others are 1 + 2 * (place in INITIALS) + (1 if truncated).
    """
    place, cut = divmod(kind - 1, 2)
    found: list[list[tuple[str, int, int]]] = []
    for state in range(4):
        ways, paid = [], 0
        for added in ("", "I", "II"):
            ways.append((f"{added}D", paid + 3, state))
            if kind:
                ways.append((f"{added}R", paid + 2 + cut, FOLLOWS[state]))
                if place and (place == FOLLOWS[state] or (state, place) == (0, 1)):
                    ways.append((f"{added}K", paid + cut, place))
            state, paid = FOLLOWS[state], paid + 2
        found.append(sorted(ways))
    return found


OPTIONS = [options(kind) for kind in range(9)]


def forward(kinds: bytes, costs: Costs) -> Costs:
    """Least cost of reaching each state behind ``kinds``, from the costs of the states before."""
    for kind in kinds:
        after = [NEVER] * 4
        for paid, ways in zip(costs, OPTIONS[kind]):
            for _, cost, state in ways:
                after[state] = min(after[state], paid + cost)
        costs = tuple(after)
    return costs


def backward(kinds: bytes, costs: Costs) -> Costs:
    """Least cost from each state before ``kinds``, given the cost of what follows each state behind them."""
    for kind in reversed(kinds):
        costs = tuple(min(cost + costs[state] for _, cost, state in ways) for ways in OPTIONS[kind])
    return costs


def cheapest(kinds: bytes, start: int, after: Costs) -> tuple[list[str], int]:
    """Edits of each row and the last state: the cheapest way from ``start``, ASCII-least among equals.

    The costs from both ends meet in the middle.  Where several states are
    equally good there, the left half, which decides the order of the initials,
    picks one.  Only two cost vectors are held at a time.
    """
    if not kinds:
        return [], start
    if len(kinds) == 1:
        ways = OPTIONS[kinds[0]][start]
        best = min(cost + after[state] for _, cost, state in ways)
        initials, _, state = next(way for way in ways if way[1] + after[way[2]] == best)
        return [initials], state
    middle = len(kinds) // 2
    left, right = kinds[:middle], kinds[middle:]
    here, there = forward(left, entering(start)), backward(right, after)
    best = min(map(sum, zip(here, there)))
    first, state = cheapest(left, start, tuple(b if a + b == best else NEVER for a, b in zip(here, there)))
    second, state = cheapest(right, state, after)
    return first + second, state


def entering(state: int) -> Costs:
    return tuple(0 if state == k else NEVER for k in range(4))


def edits(kinds: bytes, start: int, after: Costs, ends: bool) -> tuple[str, tuple[int | None, ...], tuple[str | None, ...]]:
    """Initial of every edit, its row (none for inserted turns) and the role that it gives."""
    found, last = cheapest(kinds, start, after)
    initials, rows, roles, state = [], [], [], start
    for row, step in enumerate([*found, "II"[: ENDING[last] // 2] if ends else ""]):
        for edit in step:
            if edit == "K":
                state = (kinds[row] - 1) // 2
            elif edit != "D":
                state = FOLLOWS[state]
            initials.append(edit)
            rows.append(None if edit == "I" else row)
            roles.append(ROLES[state] if edit in "IR" else None)
    return "".join(initials), tuple(rows), tuple(roles)


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, bool, pa.RecordBatch]]:
    """Part, whether first and last in it, and rows of each conversation; columns 0 and 1 are part and conv_id."""

    def groups() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        held: list[pa.RecordBatch] = []
        now = None
        for batch in batches:
            keys = [*zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
            for lo, hi in zip(cuts[:-1], cuts[1:]) if keys else ():
                if held and keys[lo] != now:
                    yield now, pa.concat_batches(held)
                    held = []
                now = keys[lo]
                held.append(batch.slice(lo, hi - lo))
        if held:
            yield now, pa.concat_batches(held)

    before, waiting = None, None
    for (part, _), rows in groups():
        if waiting:
            yield waiting[0], waiting[0] != before, waiting[0] != part, waiting[1]
            before = waiting[0]
        waiting = part, rows
    if waiting:
        yield waiting[0], waiting[0] != before, True, waiting[1]


def row_kinds(rows: pa.RecordBatch) -> bytes:
    return rows.column(2).to_numpy().astype("uint8").tobytes()


def at_edges(answer: Callable[[int, bytes], list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function (part, conv_id, kind) -> ``answer`` for the first and the last conversation of each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first, last, rows in whole_conversations(batches):
            if first or last:
                found = pa.array([answer(part, row_kinds(rows))], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(c.slice(0, 1) for c in rows.columns[:2]), found], ["part", "conv_id", "found"])

    return run


def crossings(turns: DataFrame) -> dict[tuple[int, bool], tuple[int, Costs, bool]]:
    """For conversations that go on over partitions: state at the start, costs after the end, and whether they end.

    The key is the partition and whether the conversation began in an earlier
    one.  Two rows of each partition reach the driver, whatever the data's size.
    """
    kinds = turns.select("part", "conv_id", "kind")
    schema = T.StructType([turns.schema["part"], turns.schema["conv_id"], T.StructField("found", T.ArrayType(T.LongType()))])
    every = lambda part, row: [cost for state in range(4) for cost in forward(row, entering(state))]
    edges = sorted(kinds.mapInArrow(at_edges(every), schema).collect(), key=lambda e: e.part)
    chains: list[list] = []
    for edge in edges:
        if chains and chains[-1][-1].conv_id == edge.conv_id and chains[-1][-1].part != edge.part:
            chains[-1].append(edge)
        else:
            chains.append([edge])
    chains = [chain for chain in chains if len(chain) > 1]
    after: dict[tuple[int, bool], Costs] = {}
    for chain in chains:
        costs: Costs = ENDING
        for edge in reversed(chain):
            after[edge.part, edge is not chain[0]] = costs
            costs = tuple(min(edge.found[4 * q + r] + costs[r] for r in range(4)) for q in range(4))
    if not chains:
        return {}

    def last_states(part: int, row: bytes) -> list[int]:
        known = [after.get((part, began)) for began in (False, True)]
        return [cheapest(row, state, costs)[1] if costs else 0 for costs in known for state in range(4)]

    ends: dict[tuple, list[int]] = {}
    for edge in kinds.mapInArrow(at_edges(last_states), schema).collect():
        ends[edge.part, edge.conv_id] = edge.found
    found: dict[tuple[int, bool], tuple[int, Costs, bool]] = {}
    for chain in chains:
        state = 0
        for edge in chain:
            began = edge is not chain[0]
            found[edge.part, began] = state, after[edge.part, began], edge is chain[-1]
            state = ends[edge.part, edge.conv_id][4 * began + state]
    return found


def with_faults(turns: DataFrame) -> DataFrame:
    """Order of the rows, first fault of each and its kind for the search, in sorted partitions."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text("role"), text("text"))
    same, by_turn = ["conv_id", "role", "text"], F.xxhash64("turn")
    # equal rows are counted first, and equal texts numbered in parts, so that none gather in one task
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("again", F.row_number().over(Window.partitionBy(*same, F.pmod(by_turn, F.lit(SALTS))).orderBy("turn")) > 1)
    rows = rows.withColumn("again", F.col("again") | (F.row_number().over(Window.partitionBy(*same, F.when(F.col("again"), by_turn)).orderBy("turn")) > 1))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("again") | (F.col("copy") > 1), "duplicate").when(~last.isin(*".!?"), "truncated")
    place = F.greatest(F.array_position(F.array(*map(F.lit, INITIALS)), F.substring("role", 1, 1)) - 1, F.lit(0))
    rows = rows.withColumn("fault", fault).withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(1 + 2 * place + F.col("fault").isNotNull().cast("int")).cast("int"))
    order = ["conv_id", "turn", "role", "text", "copy"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv_id", "kind", "turn", "role", "text", "fault")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit every conversation so that its roles read: system at most once and first, then user and assistant by turns.

    Needs conv_id, turn, role and text; other columns are ignored.  A
    conversation's rows are taken by turn (nulls first), role and text; a null role
    or text counts as empty, and a null conv_id is a conversation of its own.  Each
    row's first fault is ``blank`` (white space only), ``duplicate`` (role and text
    stand earlier in the conversation) or ``truncated`` (no . ! ? at the end).

    Keeping a row costs 0, giving it another role 2, deleting it 3 and inserting a
    turn with empty text 2; a truncated row that stays adds 1.  Blank and duplicate
    rows are deleted.  The edits chosen cost least; among equals, those whose
    initials (D, I, K, R) come first in the alphabet.

    Returns one row per edit: conv_id, part and place (its order), edit (initial),
    fault, cost, turn and old_role (null for inserted turns), role and text.  An
    empty table gives no rows.

    Rows lie sorted over range partitions, so a long conversation is spread over
    many tasks; the costs of its parts meet at the partitions' edges.
    """
    turns = cut_lineage(with_faults(turns))
    known = crossings(turns)
    fields = {f.name: f.dataType for f in turns.schema.fields}
    schema = T.StructType([T.StructField(n, t) for n, t in [
        ("conv_id", fields["conv_id"]), ("part", T.IntegerType()), ("place", T.LongType()), ("edit", T.StringType()), ("turn", fields["turn"]),
        ("old_role", T.StringType()), ("fault", T.StringType()), ("role", T.StringType()), ("text", T.StringType())]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, place = lru_cache(1 << 14)(edits), 0
        for part, first, last, rows in whole_conversations(batches):
            start, after, ends = (first and known.get((part, True))) or (last and known.get((part, False))) or (0, ENDING, True)
            initials, at, roles = chosen(row_kinds(rows), start, after, ends)
            n, at = len(initials), pa.array(at, pa.int64())
            turn, old, text, fault = (rows.column(k).take(at) for k in (3, 4, 5, 6))
            role = pc.coalesce(pa.array(roles, pa.string()), old.cast(pa.string()))
            part, conv_id = (rows.column(k).take(pa.array([0] * n, pa.int64())) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [conv_id, part, pa.array(range(place, place + n), pa.int64()), pa.array(list(initials), pa.string()), turn, old, fault, role, pc.fill_null(text, "")], schema.names)
            place += n

    price = F.when(F.col("edit") == "K", 0).when(F.col("edit") == "D", 3).otherwise(2)
    price += ((F.col("edit") != "D") & F.col("fault").eqNullSafe("truncated")).cast("int")
    return turns.mapInArrow(run, schema).withColumn("cost", price)


def conversation_summary(edited: DataFrame) -> DataFrame:
    """Faults, cost and digest of each conversation, from the rows of ``repair_conversations``.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (rows), illegal (neighbouring rows whose roles may
    not follow each other), cost, audit (initials of the edits in order) and
    repaired_sha256 (of the repaired ``role:text`` lines).
    """
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    before = F.transform(F.filter("steps", lambda s: s["edit"] != "I"), lambda s: F.substring(s["old_role"], 1, 1))
    pairs: Column = F.zip_with(before, F.slice(before, F.lit(2), F.greatest(F.size(before), F.lit(1))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    illegal = F.filter(pairs, lambda p: p["b"].isNotNull() & ~F.concat(p["a"], F.lit("|"), p["b"]).isin("s|u", "u|a", "a|u"))
    lines = F.transform(F.filter("steps", lambda s: s["edit"] != "D"), lambda s: F.concat(s["role"], F.lit(":"), s["text"]))
    turns = F.array_distinct(F.array_compact(F.transform("steps", lambda s: s["turn"])))
    gaps = F.when(F.size(turns) > 0, F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns)).otherwise(0)
    grouped = edited.groupBy("conv_id").agg(
        *faults, F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("part", "place", "edit", "turn", "old_role", "role", "text"))).alias("steps"))
    return grouped.select(
        "conv_id", gaps.cast("bigint").alias("gaps"), "blank", "duplicate", "truncated", F.size(illegal).cast("bigint").alias("illegal"), "cost",
        F.array_join(F.transform("steps", lambda s: s["edit"]), "").alias("audit"), F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
