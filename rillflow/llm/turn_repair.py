"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn and then has a user and an assistant in
turns, the assistant last. Turns can be kept, given to another speaker or deleted, and empty
ones can be inserted. How much the rest of a conversation costs depends only on who spoke
last, so it is computed backwards, turn by turn. Only every so many turns the costs are
stored; the way forward computes those in between anew, a block at a time. So the costs take
memory for the square root of a conversation's turns.

The turns are sorted by conversation and place and dealt to tasks by both, so that a very long
conversation is spread over many. What has to be in one task for a conversation are a few
bytes a turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rillflow.session import materialize

DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1  # costs; the last one is for keeping or giving away a truncated turn
OPEN, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last, at first nobody
FOLLOWS = (USER, USER, ASSISTANT, USER)  # whose turn may be inserted after each
KEPT = {(OPEN, SYSTEM): SYSTEM, (OPEN, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
NEVER = 1 << 40
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
EMPTY_HASH = hashlib.sha256(b"").hexdigest()
Costs = tuple[int, int, int, int]


def _with_inserts(cost: list[int]) -> Costs:
    """The costs when turns may be inserted first."""
    user, assistant = min(cost[USER], cost[ASSISTANT] + INSERT), min(cost[ASSISTANT], cost[USER] + INSERT)
    return min(cost[OPEN], user + INSERT), min(cost[SYSTEM], user + INSERT), user, assistant


END = _with_inserts([0, NEVER, NEVER, 0])


def _edits(turn: int, last: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in the order of their letters, with their cost and who spoke last then."""
    fault, role = divmod(turn, 4)
    yield "D", DELETE, last
    if fault in (SOUND, TRUNCATED):
        cut = CUT_SHORT * (fault == TRUNCATED)
        if (last, role) in KEPT:
            yield "K", cut, KEPT[last, role]
        yield "R", REROLE + cut, FOLLOWS[last]


@cache
def _step(turn: int, after: Costs) -> Costs:
    """Costs from a turn on, from those after it."""
    return _with_inserts([min(cost + after[then] for _, cost, then in _edits(turn, last)) for last in range(4)])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the first in the alphabet among equals: D deletes,
    I inserts, K keeps and R gives a turn to another speaker.

    A turn is 4 times its fault plus its role.
    """
    block = isqrt(len(turns)) + 1
    stored, cost = {}, END
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % block == 0 or at == len(turns) - 1:
            stored[at // block] = cost
        cost = _step(turns[at], cost)
    total, last, letters = cost[OPEN], OPEN, []
    for number in range((len(turns) + block - 1) // block):
        part = turns[number * block:(number + 1) * block]
        costs = [stored.pop(number)]
        for turn in reversed(part):
            costs.append(_step(turn, costs[-1]))
        costs.reverse()
        for turn, here, after in zip(part, costs, costs[1:]):
            done = False
            while not done:
                tight = {letter: then for letter, price, then in _edits(turn, last) if price + after[then] == here[last]}
                if "D" not in tight and here[FOLLOWS[last]] + INSERT == here[last]:
                    letters.append("I")
                    last = FOLLOWS[last]
                else:
                    letter = min(tight)
                    letters.append(letter)
                    last, done = tight[letter], True
    return total, "".join(letters) + "I" * (END[last] // INSERT)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, initial, fault, content``: all turns, numbered in order.

    Turns are sorted by number, those without one first, then by role and text. ``fault`` is
    blank or truncated where the text alone shows it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spoken = F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     "))
    fault = (F.when(spoken == "", BLANK).when(F.right(spoken, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    turns = conversations.select(
        F.col("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20)).alias("copy"))  # parts equal rows
    order = ["conv_id", "turn", "role", "text"]
    return materialize(
        turns.repartitionByRange(*order, "copy").sortWithinPartitions(*order)
        .select("conv_id", F.monotonically_increasing_id().alias("place"), "turn", "role", "text",
                F.substring("role", 1, 1).alias("initial"), fault.cast("int").alias("fault"),
                F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))).alias("content")),
        "turns")


def _streamed(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield from batch.slice(at, rows).to_pylist()


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audited(turns: Iterator[dict]) -> dict:
    """Faults and edits of one conversation from its turns in order."""
    numbers, codes, roles, contents = bytearray(), bytearray(), bytearray(), bytearray()
    while some := list(islice(turns, 4096)):
        numbers += np.array([t["turn"] for t in some if t["turn"] is not None], np.int64).tobytes()
        codes += bytes(t["fault"] for t in some)
        roles += bytes(INITIALS.get(t["initial"], OPEN) for t in some)
        contents += b"".join(t["content"] for t in some)
    fault, role = np.frombuffer(codes, np.uint8).copy(), np.frombuffer(roles, np.uint8)
    first = np.zeros(len(fault), bool)
    first[np.unique(np.frombuffer(contents, "V16"), return_index=True)[1]] = True
    fault[~first & (fault != BLANK)] = DUPLICATE
    number = np.unique(np.frombuffer(numbers, np.int64))
    sound = np.array([[(a, b) in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for b in range(4)] for a in range(4)])
    cost, audit = cheapest_edits((fault * 4 + role).astype(np.uint8).tobytes())
    return {"gaps": int(number[-1]) - int(number[0]) + 1 - len(number) if len(number) else 0,
            "blank": int((fault == BLANK).sum()), "duplicate": int((fault == DUPLICATE).sum()),
            "truncated": int((fault == TRUNCATED).sum()), "illegal": int((~sound[role[:-1], role[1:]]).sum()),
            "cost": cost, "audit": audit}


def _by_conversation(rows: DataFrame, schema: str, run, size: int = 10_000) -> DataFrame:
    """``run`` on the rows of each conversation, which pass through a task in order of ``place``.
    ``schema`` tells what it yields, with ``conv_id`` first."""
    out = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(schema)])
    kinds = to_arrow_schema(out)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"conv_id": conv_id} | row for conv_id, turns in groupby(_streamed(batches), lambda t: t["conv_id"])
                 for row in run(turns))
        while some := list(islice(found, size)):
            yield pa.RecordBatch.from_pylist(some, kinds)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(stream, out)


def _repaired(rows: Iterator[dict]) -> Iterator[dict]:
    """The turns after the edits, from the conversation's audit, which comes first, and its turns."""
    audit, last, at = next(rows)["audit"], OPEN, 0

    def inserted() -> Iterator[dict]:
        nonlocal last, at
        while at < len(audit) and audit[at] == "I":
            last, at = FOLLOWS[last], at + 1
            yield {"edit": "I", "role": ROLES[last], "text": ""}

    for row in rows:
        yield from inserted()
        edit, role, at = audit[at], row["role"], at + 1
        if edit != "D":
            last = KEPT[last, INITIALS[role[0]]] if edit == "K" else FOLLOWS[last]
            yield {"edit": edit, "role": role if edit == "K" else ROLES[last], "text": row["text"]}
    yield from inserted()


def audit_turns(turns: DataFrame) -> DataFrame:
    """Faults, cost and cheapest edits of every conversation of ``ordered_turns``."""
    return materialize(_by_conversation(
        turns.select("conv_id", "place", "turn", "initial", "fault", "content"), AUDIT, lambda rows: [_audited(rows)]), "audits")


def _with_audit(turns: DataFrame, audits: DataFrame) -> DataFrame:
    return (turns.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit"))
            .unionByName(audits.select("conv_id", F.lit(-1).cast("long").alias("place"), "audit"), allowMissingColumns=True))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text``: the conversations after their cheapest edits."""
    def numbered(rows: Iterator[dict]) -> Iterator[dict]:
        return ({"position": i} | turn for i, turn in enumerate(_repaired(rows)))

    return _by_conversation(_with_audit(turns, audits), "position long, edit string, role string, text string", numbered)


def repair_conversations(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit, repaired_sha256``.

    ``conversations`` has ``conv_id, turn, role, text``. A turn is blank without anything but
    ASCII white space, a duplicate if its role and text came before, or truncated if it doesn't
    end a sentence; the first of these counts. ``gaps`` are missing numbers, ``illegal``
    neighbours who shouldn't follow each other. ``audit`` has the letters of the cheapest
    edits (see ``cheapest_edits``), and the digest is that of the repaired turns as lines
    ``role:text``; ``repaired_turns`` gives the turns themselves.

    Turns without a number come first. Null texts are blank, and a null role is no role.
    Repeated rows are duplicates. Rows without ``conv_id`` make one conversation. Conversations
    of ``known(conv_id)`` without turns get zeros and an empty audit. An empty table gives no
    rows, and other columns are not read.
    """
    turns = ordered_turns(conversations)
    audits = audit_turns(turns)

    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        found, mark = hashlib.sha256(), ""
        for turn in _repaired(rows):
            found.update(f"{mark}{turn['role']}:{turn['text']}".encode())
            mark = "\n"
        yield {"repaired_sha256": found.hexdigest()}

    digests = _by_conversation(_with_audit(turns, audits), "repaired_sha256 string", digest)
    found = audits.join(digests.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    if known is None:
        return found
    missing = known.select("conv_id").distinct().join(
        audits.select(F.col("conv_id").alias("id")), F.col("conv_id").eqNullSafe(F.col("id")), "left_anti")
    numbers = {name: F.lit(0).cast("long") for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return found.unionByName(missing.withColumns(numbers | {"audit": F.lit(""), "repaired_sha256": F.lit(EMPTY_HASH)}))
