"""Repair the structure of conversations at the least cost.

Turns go missing, repeat, lose their text or carry the wrong role. Each turn is
first judged by itself and reduced to one character. Sorted by conversation and
turn over all tasks, these characters form strings that are repaired by a search
over the edit lattice. A conversation that spans tasks, or is very long, is searched
in parts of bounded length whose results are joined, so no task ever searches
or holds one whole. Last, the edits run alongside the sorted turns, which
stream through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm import edit_lattice as EL
from riskline.session import materialise, ship_package

PART_TURNS = 256
SOLID = r"[^\x20\x09-\x0D]"
# A turn's last character that isn't white space, when it ends no sentence.
CUT_SHORT = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*$"
FAULTS = ("blank", "duplicate", "truncated")

PART = (
    "part int, number int, first_turn long, last_turn long, n_turns long, first_role string, last_role string, "
    "blank long, duplicate long, truncated long, illegal long, repairs array<struct<before:int,after:int,cost:long,edits:string>>"
)
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN = "position long, edit string, role string, text string"
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with a digest of role and text, which also orders turns of the same number."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def _judged(turns: DataFrame) -> DataFrame:
    """One small row for each turn: its place, its role's initial, and whether it is blank or cut short."""
    return turns.select(
        "conv_id",
        "turn",
        "digest",
        F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(SOLID)).alias("blank"),
        F.col("text").rlike(CUT_SHORT).alias("cut"),
    )


def _part(index: int, number: int, rows: list[tuple], starts: bool, ends: bool) -> tuple:
    """Measures of some turns in a row, and their cheapest repairs between all states they may lie between."""
    symbols, faults, illegal = [], dict.fromkeys(FAULTS, 0), 0
    for i, (_, initial, fault) in enumerate(rows):
        if fault:
            faults[fault] += 1
        symbol = initial if initial in ("s", "u", "a") else EL.OTHER
        symbols.append(EL.FAULTY if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
        illegal += i > 0 and rows[i - 1][1] + initial not in LEGAL
    repairs = []
    for before in (EL.START,) if starts else range(4):
        for goal in (EL.ENDS,) if ends else ((state,) for state in range(4)):
            found = EL.cheapest("".join(symbols), before, goal)
            if found:
                repairs.append({"before": before, "after": goal[-1], "cost": found[0], "edits": found[1]})
    numbers = [turn for turn, _, _ in rows if turn is not None]
    span = (numbers[0], numbers[-1], len(set(numbers))) if numbers else (None, None, 0)
    return (index, number, *span, rows[0][1], rows[-1][1], *faults.values(), illegal, repairs)


def _with_last(items: Iterator) -> Iterator[tuple]:
    """Each item and whether it is the last."""
    held = next(items, None)
    for item in items:
        yield held, False
        held = item
    if held is not None:
        yield held, True


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tables(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _arrow_schema(df: DataFrame, columns: str) -> tuple[str, pa.Schema]:
    """Spark's and Arrow's schema of rows that begin with the conversation's id."""
    ddl = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns}"
    return ddl, df.sparkSession.createDataFrame([], ddl).toArrow().schema


def _parts(judged: DataFrame) -> DataFrame:
    """Cut the sorted turns into parts of a conversation and search each."""
    firsts = judged.groupBy("conv_id", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    here = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    same = F.col("t.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("t.digest") == F.col("f.digest"))
    ordered = (
        judged.alias("t")
        .join(firsts.alias("f"), same)
        .select("t.*", (~here.eqNullSafe(F.col("first"))).alias("again"))
        .repartitionByRange("conv_id", "turn", "digest")
        .sortWithinPartitions("conv_id", "turn", "digest")
        .select("conv_id", "turn", "digest", "initial", "blank", "cut", "again")
    )
    ddl, schema = _arrow_schema(judged, PART)

    def turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        before = None
        for _, turn, digest, initial, blank, cut, again in rows:
            # Turns that are equal in number, role and text lie side by side.
            again = again or before == (turn, digest)
            before = (turn, digest)
            yield turn, initial, "blank" if blank else "duplicate" if again else "truncated" if cut else None

    def pieces(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        held = []
        for row in turns(rows):
            held.append(row)
            if len(held) == PART_TURNS:
                yield held
                held = []
        if held:
            yield held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TaskContext.get().partitionId()

        def found() -> Iterator[tuple]:
            # A task's first conversation may have begun in the task before, and its last may go on in the next.
            held, first = None, True
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                if held:
                    yield held[0], *_part(*held[1:], ends=True)
                for number, (piece, last) in enumerate(_with_last(pieces(rows))):
                    here = (conversation, index, number, piece, number == 0 and not first)
                    if last:
                        held = here
                    else:
                        yield here[0], *_part(*here[1:], ends=False)
                first = False
            if held:
                yield held[0], *_part(*held[1:], ends=False)

        yield from _tables(found(), schema)

    return ordered.mapInArrow(search, ddl)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by number, null first; turns of the same number by a digest of role and text. A
    null role or text counts as one space, a null id as an id of its own. Returns one row for
    each conversation: conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated turns (a turn's first fault counts), illegal (neighbours whose roles can't
    follow each other), cost and audit (one letter for each edit). An empty table gives none.
    """
    ship_package(conversations.sparkSession)
    parts = _parts(_judged(_turns(conversations)))
    ddl, schema = _arrow_schema(conversations, REPORT)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                best, sums, distinct = {EL.START: (0, "")}, [0] * 4, 0
                lowest = highest = role = None
                for _, _, _, first, last, n_turns, first_role, last_role, *counts, repairs in rows:
                    sums = [a + b for a, b in zip(sums, counts)]
                    sums[3] += role is not None and role + first_role not in LEGAL
                    distinct += n_turns - (first is not None and first == highest)
                    lowest, highest, role = first if lowest is None else lowest, highest if last is None else last, last_role
                    best = EL.join_parts(best, {(r["before"], r["after"]): (r["cost"], r["edits"]) for r in repairs})
                gaps = 0 if lowest is None else highest - lowest + 1 - distinct
                yield conversation, gaps, *sums, *min(best[state] for state in EL.ENDS if state in best)

        yield from _tables(found(), schema)

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number").mapInArrow(join, ddl)


def apply_repairs(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 0), edit, role and text.

    Deleted turns are left out, inserted ones have an empty text. Each conversation
    lies in one partition, in order. Its turns stream past its edits, so none is held whole.
    """
    ship_package(conversations.sparkSession)
    none = F.lit(None)
    edits = reports.select("conv_id", F.lit(0).alias("kind"), none.cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), none.cast("binary").alias("digest"))
    turns = _turns(conversations).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "digest")
    ordered = edits.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "digest").select("conv_id", "role", "text")
    ddl, schema = _arrow_schema(conversations, TURN)

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        _, _, audit = next(rows)
        before = ""
        for edit in audit:
            _, role, text = (None, "", "") if edit == EL.INSERT else next(rows)
            if edit == EL.DELETE:
                continue
            if edit != EL.KEEP:
                role = ROLES["a" if before == "u" else "u"]
            before = role[0]
            yield edit, role, text

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = groupby(_rows(batches), key=lambda row: row[0])
        yield from _tables(((conversation, i, *turn) for conversation, rows in found for i, turn in enumerate(repaired(rows))), schema)

    return ordered.mapInArrow(edit, ddl)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``: conv_id, sha256.

    ``turns`` must come straight from ``apply_repairs``, whose order is used.
    """
    ddl, schema = _arrow_schema(turns, "sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                whole = hashlib.sha256()
                for _, position, role, text in rows:
                    whole.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conversation, whole.hexdigest()

        yield from _tables(found(), schema)

    return turns.select("conv_id", "position", "role", "text").mapInArrow(digest, ddl)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports of all conversations (see ``repair_reports``) and their repaired turns (see ``apply_repairs``)."""
    reports = materialise(repair_reports(conversations), "conversation-repairs")
    return reports, apply_repairs(conversations, reports)
