"""Repair conversations whose turns are blank, repeated, cut off, missing or out of turn.

A conversation may open with a system turn; user and assistant then take turns, ending
with the assistant::

    conversation -> nothing | rounds | system rounds
    rounds       -> user assistant | rounds user assistant

A generalised LR parser reads the turns and follows every repair at once. Its stacks form
a graph: stacks with the same top share it and keep only the cheapest way there, ties
going to the least edits in ASCII order. Edits are written as one letter for each turn:
K keep, R change the role, D delete, I insert an empty turn.

Turns are sorted across tasks, so one long conversation may span many. Each task parses
its part from every stack top with which the part may begin; the parts are then joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.session import ensure_checkpoint_dir

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
# Role initials that may follow a stack top: nothing, system, user, or whole rounds.
FOLLOWING = {"": "su", "s": "u", "u": "a", "rounds": "u"}
# The top once a role is shifted; an assistant turn reduces the round that it ends.
SHIFTED = {"s": "s", "u": "u", "a": "rounds"}
# Inserted turns that make a whole conversation of what is on the stack.
CLOSING = {"": "", "rounds": "", "u": "I", "s": "II"}
# A top that costs more than the cheapest one by over this can't win: at worst a deletion and two insertions lead from the one to the other.
HOPELESS = DELETE + 2 * INSERT
LEGAL_PAIRS = {"su", "ua", "au"}
BLANK_TEXT = r"\A[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"
# The edits that belong to one turn: insertions before it, or at the end.
TURN_EDITS = re.compile("I*([KRD])|I+")

Level = tuple[tuple[str, int], ...]


@cache
def advance(level: Level, initial: str, fault: str | None) -> tuple[int, Level, dict[str, tuple[str, str]]]:
    """The stack tops after one more turn.

    ``level`` lists the tops with their extra costs, in the order of their edits. Returns
    the cost that all new tops share, the new level, and for each new top the one before
    it and the edits in between.
    """
    best: dict[str, tuple[int, int, str, str]] = {}

    def offer(new: str, *way) -> None:
        best[new] = min(best.get(new, way), way)

    for rank, (top, cost) in enumerate(level):
        offer(top, cost + DELETE, rank, "D", top)
        if fault in ("blank", "duplicate"):
            continue
        cost += CUT_OFF if fault == "truncated" else 0
        before = top
        for inserted in ("", "I", "II"):
            for role in FOLLOWING[before]:
                if role == initial:
                    offer(SHIFTED[role], cost + KEEP, rank, inserted + "K", top)
                if role != "s":
                    offer(SHIFTED[role], cost + REROLE, rank, inserted + "R", top)
            before = SHIFTED[FOLLOWING[before][-1]]
            cost += INSERT
    least = min(best.values())[0]
    hopeful = sorted((rank, edits, top) for top, (cost, rank, edits, _) in best.items() if cost - least <= HOPELESS)
    return least, tuple((t, best[t][0] - least) for _, _, t in hopeful), {t: (best[t][3], e) for _, e, t in hopeful}


class Part:
    """The turns of one conversation that one task holds, parsed from each top in ``starts``."""

    def __init__(self, conv_id: int | None, place: int, turn: int | None, initial: str, starts: Iterable[str]):
        self.conv_id, self.place, self.first_turn, self.first_initial = conv_id, place, turn, initial
        self.low = self.turn = self.initial = None
        self.turns = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.levels: dict[str, Level] = {s: ((s, 0),) for s in starts}
        self.costs = dict.fromkeys(self.levels, 0)
        self.ways: dict[str, list] = {s: [] for s in starts}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        self.turns += turn is not None and turn != self.turn
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.low = turn if self.low is None else self.low
        self.turn, self.initial = turn, initial
        if fault:
            self.faults[fault] += 1
        for start, level in self.levels.items():
            cost, self.levels[start], way = advance(level, initial, fault)
            self.costs[start] += cost
            self.ways[start].append(way)

    def row(self) -> dict:
        paths = []
        for start, level in self.levels.items():
            for end, cost in level:
                top, edits = end, []
                for way in reversed(self.ways[start]):
                    top, letters = way[top]
                    edits.append(letters)
                paths.append({"start": start, "end": end, "cost": self.costs[start] + cost, "edits": "".join(reversed(edits))})
        return {"conv_id": self.conv_id, "place": self.place, "low": self.low, "first_turn": self.first_turn, "last_turn": self.turn, "turns": self.turns,
                "first_initial": self.first_initial, "last_initial": self.initial, "illegal": self.illegal, **self.faults, "paths": paths}


PART_SCHEMA = ("conv_id bigint, place bigint, low bigint, first_turn bigint, last_turn bigint, turns bigint, first_initial string, last_initial string, "
               "illegal bigint, blank bigint, duplicate bigint, truncated bigint, "
               "paths array<struct<start: string, end: string, cost: bigint, edits: string>>")
REPORT_SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                 "system_first boolean, parts array<struct<place: bigint, before: bigint, edits: string>>")
EDIT_SCHEMA = "place bigint, step int, conv_id bigint, edit string, new_role string"


def over_rows(frame: DataFrame, of: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``of`` to the rows of each partition, in order, without ever holding them all."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = of(row for batch in batches for row in batch.to_pylist())
        while held := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(held, arrow)

    return frame.mapInArrow(run, schema)


def parse_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for each conversation of a task's sorted turns.

    Only the first one may have begun in an earlier task.
    """
    starts = FOLLOWING if TaskContext.get().partitionId() else [""]
    for conv_id, turns in groupby(rows, itemgetter("conv_id")):
        part = None
        for r in turns:
            part = part or Part(conv_id, r["place"], r["turn"], r["initial"], starts)
            part.add(r["turn"], r["initial"], r["fault"])
        starts = [""]
        yield part.row()


def join_parts(rows: Iterator[dict]) -> Iterator[dict]:
    """One report for each conversation from its sorted parts."""
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        report = {"conv_id": conv_id, **dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)}
        tops: dict[str, tuple[int, list[str]]] = {"": (0, [])}
        places, turns, low, last = [], 0, None, None
        for part in parts:
            if last:
                report["illegal"] += last["last_initial"] + part["first_initial"] not in LEGAL_PAIRS
                turns -= part["first_turn"] is not None and last["last_turn"] == part["first_turn"]
            for count in ("blank", "duplicate", "truncated", "illegal"):
                report[count] += part[count]
            turns += part["turns"]
            low = part["low"] if low is None else low
            places.append(part["place"])
            reached: dict[str, tuple[int, list[str]]] = {}
            for path in part["paths"]:
                if path["start"] in tops:
                    cost, edits = tops[path["start"]]
                    way = (cost + path["cost"], [*edits, path["edits"]])
                    reached[path["end"]] = min(reached.get(path["end"], way), way)
            tops, last = reached, part
        cost, edits = min((cost + INSERT * len(CLOSING[top]), [*edits, CLOSING[top]]) for top, (cost, edits) in tops.items())
        closing = edits.pop()
        edits[-1] += closing
        held = [len(e) - e.count("D") for e in edits]
        yield {**report, "gaps": 0 if low is None else last["last_turn"] - low + 1 - turns, "cost": cost, "system_first": sum(held) % 2 == 1,
               "parts": [{"place": p, "before": b, "edits": e} for p, b, e in zip(places, accumulate(held, initial=0), edits)]}


def turns_left(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for each turn that is kept, changed or inserted: its place, and its role if that is new."""
    for r in rows:
        shift = r["before"] - r["system_first"]
        for i, match in enumerate(TURN_EDITS.finditer(r["edits"])):
            steps = match[0].rstrip("D")
            # The turn itself has step 0; those inserted before it have negative ones.
            for step, edit in enumerate(steps, (match[1] in ("K", "R")) - len(steps)):
                role = None if edit == "K" else ("user", "assistant")[shift % 2]
                yield {"place": r["place"] + i, "step": step, "conv_id": r["conv_id"], "edit": edit, "new_role": role}
                shift += 1


class Repair(NamedTuple):
    reports: DataFrame
    turns: DataFrame


def repair(conversations: DataFrame) -> Repair:
    """The cheapest repair of each conversation, and the turns that it leaves.

    ``reports`` has one row for each ``conv_id``: ``gaps`` (numbers missing between its
    first and last turn), rows by first fault (``blank``, ``duplicate`` of an earlier row,
    ``truncated``: no final ``.``, ``!`` or ``?``), ``illegal`` pairs of neighbouring roles,
    ``cost`` and ``audit``, the edits in order. ``turns`` has ``conv_id, place, step, turn,
    role, text, edit``; ``place`` and ``step`` order it.

    Rows come by turn, nulls first, and ties by role and text. A null role or text counts as
    empty; a role is known by its first letter, and one without it is changed or deleted.
    Rows without ``conv_id`` form one conversation; other columns are dropped. An empty
    table gives no rows.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    given = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Equal rows are counted, then numbered, so that no task meets them all.
    rows = given.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    # A null turn comes before all others; a struct's nulls do so too.
    first = (rows.groupBy(F.col("conv_id").alias("_conv_id"), F.col("role").alias("_role"), F.col("digest").alias("_digest"))
             .agg(F.min(F.struct("turn")).alias("earliest")))
    fault = (F.when(F.col("text").rlike(BLANK_TEXT), "blank")
             .when((F.col("copy") > 1) | (F.struct("turn") > F.col("earliest")), "duplicate")
             .when(~F.col("text").rlike(FINISHED), "truncated"))
    order = ["conv_id", "turn", "role", "text", "copy"]
    placed = (rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")))
              .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
              .select(*order, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select(F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text", "initial", "fault").checkpoint())
    parts = over_rows(placed.select("conv_id", "place", "turn", "initial", "fault"), parse_parts, PART_SCHEMA)
    reports = over_rows(parts.repartition("conv_id").sortWithinPartitions("conv_id", "place"), join_parts, REPORT_SCHEMA).checkpoint()
    edits = over_rows(reports.select("conv_id", "system_first", F.inline("parts")), turns_left, EDIT_SCHEMA)
    turns = (edits.join(placed.select(F.col("place").alias("_place"), "turn", "role", "text"), (F.col("place") == F.col("_place")) & (F.col("step") == 0), "left")
             .select("conv_id", "place", "step", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"))
    audit = F.array_join(F.transform("parts", lambda p: p["edits"]), "")
    return Repair(reports.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit")), turns)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the SHA-256 of each conversation's ``role:text`` lines, joined by newlines.

    A digest needs its text in order, so one task reads each conversation, line by line.
    """

    def of(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, lines in groupby(rows, itemgetter("conv_id")):
            digest = hashlib.sha256(next(lines)["line"].encode("utf-8", "surrogatepass"))
            for r in lines:
                digest.update(b"\n" + r["line"].encode("utf-8", "surrogatepass"))
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    lines = (turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step"))
    return over_rows(lines.select("conv_id", "line"), of, "conv_id bigint, repaired_sha256 string")
