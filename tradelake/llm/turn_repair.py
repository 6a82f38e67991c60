"""Repair of damaged conversations by the cheapest sequence of edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Turns are
kept, given another role or deleted, and empty turns inserted, at the lowest total cost. The steps:

1. Turns are put in order over the whole cluster and cut into pieces, so that a conversation of any length is
   shared between tasks. A piece holds one letter a turn, no text.
2. Bidirectional Dijkstra searches the lattice of (turns used, role last seen) of each piece: one heap runs
   forward, one backward, and all crossings of equal cost are finished before the script that is
   least in ASCII order is taken.
3. Conversations cut into several pieces take the best chain of pieces.
4. The scripts are applied to the texts, which stream through in order and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import staged

RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
PIECE_TURNS = 1024
TIE_CHARS = 64

WHITE_SPACE = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT_AS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT_TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
ENDINGS = {START: (0, ""), ASSISTANT: (0, ""), USER: (INSERT_COST, "I"), SYSTEM: (2 * INSERT_COST, "II")}
"""Cost and edits that complete a conversation after its last turn."""


@lru_cache(maxsize=None)
def _moves(turn: str) -> tuple[tuple[int, int, int, int, str], ...]:
    """Edits at a turn: (state before, state after, turns used, cost, letter). Upper case marks a truncated turn."""
    extra = TRUNCATED_COST if turn.isupper() else 0
    moves = []
    for state, after in NEXT_TURN.items():
        moves += [(state, state, 1, DELETE_COST, "D"), (state, after, 1, RETYPE_COST + extra, "R"),
                  (state, after, 0, INSERT_COST, "I")]
        if (state, turn.lower()) in KEPT_AS:
            moves.append((state, KEPT_AS[state, turn.lower()], 1, extra, "K"))
    return tuple(moves)


def cheapest_script(turns: str, start: int, ends: dict[int, tuple[int, str]]) -> tuple[float, str]:
    """Cost and edits that lead from state ``start`` over all turns to one of ``ends``; ties go to the least text.

    ``ends`` maps the states allowed at the end to the cost and edits that follow them. Scripts of equal cost up to the same node never
    have one as the beginning of the other, so the least script is made of least parts on either side.
    """
    last = len(turns)
    ahead = [(0, 0, "", start)]
    # Free edits use up a turn, so equal costs are settled in the order of turns, from either side.
    back = [(cost, -last, script, state) for state, (cost, script) in sorted(ends.items())]
    back.sort()
    reached: dict[tuple[int, int], tuple[float, str]] = {}
    leaves: dict[tuple[int, int], tuple[float, str]] = {}
    best: tuple[float, str] = (inf, "")
    while ahead or back:
        if (ahead[0][0] if ahead else 0) + (back[0][0] if back else 0) > best[0]:
            break
        if back and (not ahead or back[0][0] <= ahead[0][0]):
            cost, at, script, state = heappop(back)
            at = -at
            if (at, state) in leaves:
                continue
            leaves[at, state] = cost, script
            if (at, state) in reached:
                best = min(best, (reached[at, state][0] + cost, reached[at, state][1] + script))
            for used in (1, 0):
                if at - used < 0 or at - used >= last:
                    continue
                for before, after, n, price, letter in _moves(turns[at - used]):
                    if n == used and after == state and (at - n, before) not in leaves:
                        heappush(back, (cost + price, n - at, letter + script, before))
                        if (at - n, before) in reached:
                            known = reached[at - n, before]
                            best = min(best, (known[0] + price + cost, known[1] + letter + script))
        else:
            cost, at, script, state = heappop(ahead)
            if (at, state) in reached:
                continue
            reached[at, state] = cost, script
            if (at, state) in leaves:
                best = min(best, (cost + leaves[at, state][0], script + leaves[at, state][1]))
            for before, after, n, price, letter in _moves(turns[at]) if at < last else ():
                if before == state and (at + n, after) not in reached:
                    heappush(ahead, (cost + price, at + n, script + letter, after))
                    if (at + n, after) in leaves:
                        known = leaves[at + n, after]
                        best = min(best, (cost + price + known[0], script + letter + known[1]))
    return best


@lru_cache(maxsize=20_000)
def _whole_script(turns: str) -> str:
    return cheapest_script(turns, START, ENDINGS)[1]


def _with_deletions(script: str, dead: list[int]) -> str:
    """Put an x for each turn that must go, ``dead[i]`` of them before the i-th other turn and before inserts there."""
    out, i = ["x" * dead[0]], 0
    for letter in script:
        out.append(letter)
        if letter != "I":
            i += 1
            out.append("x" * dead[i])
    return "".join(out)


_PIECE = "conv_id long, piece long, whole boolean, start int, finish int, cost long, rank int, script string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scripts of the sorted turns of one task, cut where a conversation ends or grows long.

    The first and last conversation of a task may go on in other tasks, so their pieces hold the best script for
    every pair of states.
    """
    names = [part.split()[0] for part in _PIECE.split(", ")]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string()]
    number = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []

    def close(conv, turns: list[str], dead: list[int], whole: bool) -> None:
        nonlocal number
        number += 1
        text = "".join(turns)
        if whole:
            rows.append((conv, number, True, START, START, 0, 0, _with_deletions(_whole_script(text), dead)))
            return
        for start in NEXT_TURN:
            found = [(*cheapest_script(text, start, {finish: (0, "")}), finish) for finish in NEXT_TURN]
            ranks = {script: i for i, script in enumerate(sorted(script for cost, script, _ in found if cost < inf))}
            rows.extend((conv, number, False, start, finish, int(cost), ranks[script], _with_deletions(script, dead))
                        for cost, script, finish in found if cost < inf)

    def ready() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        rows.clear()
        return batch

    now, turns, dead, cut = None, [], [0], True
    begun = False
    for batch in batches:
        for conv, turn, gone in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "letter", "dead")), strict=True):
            if begun and (conv != now or len(turns) >= PIECE_TURNS):
                close(now, turns, dead, conv != now and not cut)
                cut = conv == now
                turns, dead = [], [0]
            now, begun = conv, True
            if turn:
                turns.append(turn)
                dead.append(0)
            dead[-1] += gone
        yield ready()
    if begun:
        close(now, turns, dead, False)
        yield ready()


def _chain(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
    """The best way through the pieces of one conversation; at most sixteen short rows for each piece."""
    steps = [list(rows.itertuples(index=False)) for _, rows in pieces.sort_values("piece").groupby("piece")]
    rest = [{state: cost for state, (cost, _) in ENDINGS.items()}]
    for rows in reversed(steps):
        rest.append({})
        for row in rows:
            rest[-1][row.start] = min(rest[-1].get(row.start, inf), row.cost + rest[-2][row.finish])
    rest.reverse()
    state, chosen = START, []
    for rows, after in zip(steps, rest[1:], strict=True):
        row = min((r for r in rows if r.start == state), key=lambda r: (r.cost + after[r.finish], r.rank))
        chosen.append((row.piece, row.start, row.finish, ""))
        state = row.finish
    chosen[-1] = (*chosen[-1][:3], ENDINGS[state][1])
    return pd.DataFrame(chosen, columns=["piece", "start", "finish", "ending"])


_EDIT = "conv_id long, turn long, role string, text string, edit string, fault string, new_role string"


def _apply_scripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk through each conversation's script, which comes before its turns, and write one row for every edit."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *((n, pa.string()) for n in (
        "role", "text", "edit", "fault", "new_role"))])
    script, at, state, conv = "", 0, START, None
    rows: list[tuple] = []

    def insert() -> None:
        nonlocal at, state
        while at < len(script) and script[at] == "I":
            state = NEXT_TURN[state]
            rows.append((conv, None, None, "", "I", None, ROLE[state]))
            at += 1

    for batch in batches:
        for known, turn, role, text, fault, edits in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "turn", "role", "text", "fault", "script")), strict=True):
            if edits is not None:
                insert()
                script, at, state, conv = edits, 0, START, known
                continue
            insert()
            edit, new_role = script[at], None
            at += 1
            if edit == "x":
                edit, fault = "D", fault if fault == "blank" else "duplicate"
            elif edit == "K":
                state, new_role = KEPT_AS[state, role[:1]], role
            elif edit == "R":
                state = NEXT_TURN[state]
                new_role = ROLE[state]
            rows.append((known, turn, role, text, edit, fault, new_role))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 7, schema, strict=True)], schema=schema)
        rows.clear()
    insert()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _same(left: str, right: str, *columns: str) -> Column:
    """Equality of columns of two aliased tables, where NULL equals NULL."""
    both = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    condition = both[0]
    for one in both[1:]:
        condition &= one
    return condition


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for every turn and every inserted one, in order, with the edit that repairs its conversation.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns these four with ``edit``
    (K keep, R give another role, D delete, I insert), ``fault`` (the turn's first of blank, duplicate and truncated, or NULL)
    and ``new_role`` (NULL for deleted turns). Inserted turns have no turn number and an empty text. The rows of a conversation
    lie together in one partition, in the order of the repaired conversation.

    Blank turns and repeated ones (same role and text as an earlier turn) are always deleted. A turn is
    truncated when its last character other than white space is none of . ! ?; keeping it costs extra. NULL roles and texts count as one
    space. Turns are ordered by number, NULL first, then by role and text (its first 64 characters, then its SHA-256).
    NULL ``conv_id`` is a conversation of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(" "))
    ending = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated")
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("head"), F.col("digest")]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), fault.alias("fault"),
        F.left(text, F.lit(TIE_CHARS)).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"))
    # Equal turns of one number are counted here, so that a turn repeated millions of times is one row.
    runs = staged(rows.groupBy("conv_id", "turn", "role", "head", "digest", "fault").agg(F.count("*").alias("copies")), "turns")
    first = runs.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    lives = (F.coalesce("fault", F.lit("")) != "blank") & F.col("first.turn").eqNullSafe(F.col("turn"))
    symbols = staged(
        runs.alias("r").join(first.alias("f"), _same("r", "f", "conv_id", "role", "digest")).select("r.*", "f.first").select(
            "conv_id", "turn", "role", "head", "digest",
            F.when(lives, F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)).alias("letter"),
            (F.col("copies") - lives.cast("int")).alias("dead")), "turn-letters")
    pieces = staged(symbols.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "letter", "dead").mapInArrow(_pieces, _PIECE), "edit-scripts")
    cut = pieces.where("NOT whole")
    chosen = cut.drop("script").groupBy("conv_id").applyInPandas(_chain, "piece long, start int, finish int, ending string")
    joined = (cut.join(chosen, ["piece", "start", "finish"])
              .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", F.concat("script", "ending").alias("part")))).alias("parts"))
              .select("conv_id", F.array_join("parts.part", "").alias("script")))
    scripts = pieces.where("whole").select("conv_id", "script").unionAll(joined)
    none = F.lit(None)
    stream = rows.withColumn("script", none.cast("string")).unionByName(scripts.select(
        "conv_id", "script", *(none.cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c != "conv_id")))
    return (stream.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("script").isNull(), *order[1:])
            .select("conv_id", "turn", "role", "text", "fault", "script").mapInArrow(_apply_scripts, _EDIT))


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
_LEGAL = {"su", "ua", "au"}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _REPORT.split(", ")]
    prices = {"K": 0, "R": RETYPE_COST, "D": DELETE_COST, "I": INSERT_COST}

    def edits() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(part.split()[0]).to_pylist() for part in _EDIT.split(", ")), strict=True)

    done: list[tuple] = []
    for conv, rows in groupby(edits(), key=lambda row: row[0]):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        low = high = before = None
        numbers = illegal = cost = 0
        audit, digest, written = [], hashlib.sha256(), False
        for _, turn, role, text, edit, fault, new_role in rows:
            audit.append(edit)
            cost += prices[edit]
            if edit != "I":
                if fault:
                    faults[fault] += 1
                    cost += TRUNCATED_COST * (fault == "truncated" and edit != "D")
                illegal += before is not None and before + role[:1] not in _LEGAL
                before = role[:1]
                if turn is not None and turn != high:
                    low, high, numbers = turn if low is None else low, turn, numbers + 1
            if new_role is not None:
                digest.update(f"{chr(10) * written}{new_role}:{text}".encode())
                written = True
        gaps = high - low + 1 - numbers if numbers else 0
        done.append((conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()))
        if len(done) == 5000:
            yield _report_batch(done, names)
            done = []
    yield _report_batch(done, names)


def _report_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if n in ("audit", "repaired_sha256") else pa.int64())
         for c, n in zip(columns, names, strict=True)], names)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults, cost and edits of the repair, and a digest of its result.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles can't follow each other. ``audit`` has one letter for each edit,
    and ``repaired_sha256`` covers the repaired turns as ``role:text`` lines. Turns are read one after the
    other and not kept.
    """
    return edits.mapInArrow(_reports, _REPORT)
