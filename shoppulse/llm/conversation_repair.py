"""Repair of chat logs whose turns were lost, emptied, cut off, repeated or mislabelled.

A sound conversation is a sequence of roles: perhaps a system message, then one
or more exchanges of a user and an assistant; or nothing at all.  Repair finds the cheapest
edits that give such a sequence, by weighted interval parsing (CYK).  The grammar is in
Chomsky normal form.  Its symbol (p, q) stands for rows that lead from state p
of the conversation to state q; (p, r) expands to (p, q) (q, r), and a symbol for
one row to keeping, relabelling or deleting it.  Each span of rows has a cell
for every symbol with the least (cost, edits).  Cells are closed under insertion, so
missing turns may be added at either end of a span.  Spans are combined bottom-up by
length, neighbours in pairs: in this grammar every split of a span gives the same cells, so
one is enough, and the work grows in proportion to the rows.

Spans may lie in different tasks.  Rows are sorted over all tasks, each task's part
of a conversation becomes one span, and only the cells of those spans meet.  No
task holds the texts of a conversation.

Odd rows: a null role or text counts as one space.  Rows without a turn come first, and rows of the same
turn are taken by role and text.  A null conversation id is an id like any other.
An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.sources.intermediate import stored


KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1  # for each row that stays although it breaks off

# States of a conversation: nothing yet, then what came last.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
INITIALS = "sua"  # of the roles, in the order of their states; any other is "-"
SPACE = r"[\x20\x09-\x0D]"
SPAN_CACHE = 8

Cells = tuple  # 16 of (cost, edits) or None, at 4 * p + q


def _turn_after(state: int) -> int:
    """The only state but SYSTEM that can follow."""
    return ASSISTANT if state == USER else USER


def _least(options) -> Cells:
    cells: list = [None] * 16
    for at, option in options:
        if cells[at] is None or option < cells[at]:
            cells[at] = option
    return tuple(cells)


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two spans that lie side by side."""
    return _least((4 * p + r, (left[4 * p + q][0] + right[4 * q + r][0], left[4 * p + q][1] + right[4 * q + r][1]))
                  for p in range(4) for q in range(4) if left[4 * p + q] for r in range(4) if right[4 * q + r])


def _insertions() -> Cells:
    """Cells of no rows: nothing, or the fewest turns that lead from one state to another."""
    options = []
    for first in range(4):
        state, added = first, 0
        while added < 4:
            options.append((4 * first + state, (COST[INSERT] * added, INSERT * added)))
            state, added = _turn_after(state), added + 1
    return _least(options)


NO_ROWS = _insertions()


@lru_cache(None)
def _row(code: str) -> Cells:
    """Cells of one row.  Its code is the initial of its role and its fault."""
    initial, fault = code
    options = [(5 * p, (COST[DELETE], DELETE)) for p in range(4)]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        for p in range(4):
            options.append((4 * p + _turn_after(p), (COST[RELABEL] + extra, RELABEL)))
            goes_to = INITIALS.find(initial) + 1
            if goes_to and (goes_to == _turn_after(p) or (p, goes_to) == (START, SYSTEM)):
                options.append((4 * p + goes_to, (COST[KEEP] + extra, KEEP)))
    return combine(combine(NO_ROWS, _least(options)), NO_ROWS)


def _combine_all(spans: list[Cells]) -> Cells:
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs):]
    return spans[0] if spans else NO_ROWS


@lru_cache(1 << 15)
def _short_span(codes: str) -> Cells:
    return _combine_all([_row(codes[i:i + 2]) for i in range(0, len(codes), 2)])


def span_cells(codes: str) -> Cells:
    """Cells of a span, given the two letters of each of its rows."""
    step = 2 * SPAN_CACHE
    return _combine_all([_short_span(codes[i:i + step]) for i in range(0, len(codes), step)])


def edited_roles(edits: str, initials: str) -> list[tuple[int | None, str, str | None]]:
    """For each edit: the index of its row (none if inserted), the edit, and the new role if it sets one."""
    state, row, out = START, 0, []
    for edit in edits:
        role = None
        if edit == KEEP:
            state = INITIALS.index(initials[row]) + 1
        elif edit != DELETE:
            state = _turn_after(state)
            role = "assistant" if state == ASSISTANT else "user"
        out.append((None if edit == INSERT else row, edit, role))
        row += edit != INSERT
    return out


CELLS = "array<struct<cost:long,edits:string>>"


def _parse_spans(batches):
    for batch in batches:
        cells = [[c and {"cost": c[0], "edits": c[1]} for c in span_cells(codes)] for codes in batch.column("codes").to_pylist()]
        kind = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, kind)], [*batch.schema.names, "cells"])


def _finish(batches):
    for batch in batches:
        out: dict[str, list] = {"conv_id": [], "illegal": [], "cost": [], "audit": [], "edits": []}
        for conv_id, spans in zip(*(c.to_pylist() for c in batch.columns)):
            cells = _combine_all([tuple(c and (c["cost"], c["edits"]) for c in s["cells"]) for s in spans])
            cost, audit = min(cells[4 * START + end] for end in COMPLETE if cells[4 * START + end])
            initials = "".join(s["codes"][::2] for s in spans)
            numbers = [n for s in spans for n in s["numbers"]]
            out["conv_id"].append(conv_id)
            out["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
            out["cost"].append(cost)
            out["audit"].append(audit)
            out["edits"].append([{"number": None if row is None else numbers[row], "edit": edit, "role": role}
                                 for row, edit, role in edited_roles(audit, initials)])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(),
                 pa.list_(pa.struct([("number", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))


def _with_faults(rows: DataFrame) -> DataFrame:
    """Rows in order, each with a rising ``number`` and its first fault: b(lank), d(uplicate), t(runcated) or none."""
    given = rows.select(rows["conv_id"].cast("long").alias("conv_id"), rows["turn"].cast("long").alias("turn"),
                        F.coalesce(rows["role"], F.lit(" ")).alias("role"), F.coalesce(rows["text"], F.lit(" ")).alias("text"))
    marked = given.withColumn("mark", F.md5(F.to_json(F.struct("role", "text"))))
    order = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)))
    first = (marked.groupBy(F.col("conv_id").alias("c"), F.col("mark").alias("m")).agg(F.min(order).alias("first")))
    joined = marked.join(first, marked["conv_id"].eqNullSafe(first["c"]) & (marked["mark"] == first["m"]))
    later = joined.withColumn("later", order > F.col("first")).drop("c", "m", "first")
    # Equal keys share a task, so copies within a turn lie side by side there.
    keys = ["conv_id", "turn", "role", "text"]
    ordered = later.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "turns")
    copies = numbered.groupBy("conv_id", "turn", "mark").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("kept")).where("n > 1")
    repeated = copies.select(F.col("conv_id").alias("c"), F.col("mark").alias("m"), F.col("turn").alias("t"), "kept")
    same = (numbered["conv_id"].eqNullSafe(repeated["c"]) & numbered["turn"].eqNullSafe(repeated["t"])
            & (numbered["mark"] == repeated["m"]))
    last = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){SPACE}*\z", 1)
    fault = (F.when(last == "", "b").when(F.col("later") | (F.col("number") > F.coalesce("kept", "number")), "d")
             .when(~last.isin(".", "!", "?"), "t").otherwise("-"))
    return numbered.join(repeated, same, "left").select("conv_id", "turn", "role", "text", "number", fault.alias("fault"))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the cheapest repair, and the repaired turns.

    The first table has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``: turn numbers missing between the first and the last, rows by
    first fault, neighbours whose roles don't follow each other, and the edits, one letter each.  The second has
    ``conv_id, place, role, text`` in the order of ``place``.
    """
    faulty = stored(_with_faults(rows), "faults")
    count = lambda letter: F.count_if(F.col("fault") == letter)
    counts = faulty.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"))
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin(*INITIALS), initial).otherwise("-"), "fault")
    in_order = F.array_sort(F.collect_list(F.struct("number", code.alias("code"))))
    spans = (faulty.groupBy("conv_id", F.shiftright("number", 33).alias("task")).agg(in_order.alias("rows"))
             .select("conv_id", "task", F.array_join("rows.code", "").alias("codes"), F.col("rows.number").alias("numbers")))
    parsed = spans.mapInArrow(_parse_spans, f"conv_id long, task long, codes string, numbers array<long>, cells {CELLS}")
    joined = parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("task", "codes", "numbers", "cells"))).alias("spans"))
    repairs = stored(joined.mapInArrow(
        _finish, "conv_id long, illegal long, cost long, audit string, edits array<struct<number:long,edit:string,role:string>>"), "repairs")
    report = counts.withColumnRenamed("conv_id", "c").join(repairs, F.col("c").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    steps = repairs.select("conv_id", F.posexplode("edits").alias("place", "step")).where(F.col("step.edit") != DELETE)
    texts = faulty.select("number", F.col("role").alias("old_role"), "text")
    repaired = steps.select("conv_id", "place", "step.*").join(texts, "number", "left").select(
        "conv_id", "place", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired
