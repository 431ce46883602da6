"""Repair of conversations whose messages are blank, repeated, cut off or out of turn.

A well-formed conversation is an optional system message and then pairs of
user and assistant messages.  For every conversation the cheapest edits that
give this form are found by depth-first branch and bound.  Its messages
stream through one task in order: a long conversation is solved in blocks,
and edits that every continuation shares are written at once, so memory
doesn't grow with its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitkit.llm.shared import WHITE_SPACE
from orbitkit.session import ship_package

#: Edits, and what each of them costs; a message that was cut off costs more if it stays.
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5
#: States between messages, and the state that the initial of the next role leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
}
COMPLETE = (START, AFTER_ASSISTANT)
#: Pairs of neighbouring roles, by initials, that are in turn.
IN_TURN = ("su", "ua", "au")
#: Two insertions lead from any state to either turn, and a system message can be deleted:
#: a way that is dearer than another by more than this never wins.
MOST_LEAD = 2 * COSTS[INSERT] + COSTS[DELETE]
#: Messages that are solved at a time, and rows of one batch of results.
BLOCK = 10
BATCH_ROWS = 4096

Row = dict[str, Any]
Ways = dict[int, tuple[int, str]]


def wanted_role(state: int) -> str:
    """The role of a message that is inserted or gets another role: users and assistants take turns."""
    return "assistant" if state == AFTER_USER else "user"


def cheapest_edits(entries: Ways, messages: list[tuple[str, str | None]], last: bool) -> Ways:
    """Least (cost, edits) over all ``messages``, each a role's initial and a fault, from the entry states to every state.

    Among edits of one cost the ASCII-least wins.  With ``last``, messages
    may also be inserted at the end, and only complete conversations count.

    Nodes wait on a stack.  One is given up if its cost and the least that
    the messages after it can cost pass the best solution so far, or if a
    better way to its place is known.  Of two equally dear ways to one place
    the lesser stays the lesser whatever follows: neither begins with the
    other, as more insertions would make it dearer.
    """
    n = len(messages)
    rest = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + (COSTS[DELETE] if messages[i][1] else 0)
    best: Ways = {}
    seen: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(cost, edits, 0, state) for state, (cost, edits) in entries.items()]
    while stack:
        cost, edits, i, state = stack.pop()
        known = seen.get((i, state))
        if known is not None and known <= (cost, edits):
            continue
        if best:
            least = min(best.values())
            if (cost + rest[i], edits) > least if last else cost + rest[i] > least[0] + MOST_LEAD:
                continue
        seen[i, state] = cost, edits
        turn = NEXT[state, wanted_role(state)[0]]
        if i < n or last:
            stack.append((cost + COSTS[INSERT], edits + INSERT, i, turn))
        if i == n:
            if not last or state in COMPLETE:
                best[state] = cost, edits
            continue
        initial, fault = messages[i]
        stack.append((cost + COSTS[DELETE], edits + DELETE, i + 1, state))
        if fault in (None, "truncated"):
            cost += CUT_OFF_COST if fault else 0
            stack.append((cost + COSTS[REROLE], edits + REROLE, i + 1, turn))
            if (state, initial) in NEXT:
                stack.append((cost + COSTS[KEEP], edits + KEEP, i + 1, NEXT[state, initial]))
    return best


def repaired(conv_id: Any, messages: Iterator[Row]) -> Iterator[Row]:
    """The messages of one conversation, in order and with their edits; inserted ones are added.

    Ways through the conversation that end in different states mostly share
    all but their last edits.  Shared ones are settled, and only messages
    after them are held.
    """
    held: list[Row] = []
    state, ways = START, {START: (0, "")}
    while True:
        block = list(islice(messages, BLOCK))
        held += block
        last = len(block) < BLOCK
        ways = cheapest_edits(ways, [(m["role"][:1], m["fault"]) for m in block], last)
        if last:
            ways = {START: min(ways.values())}
        settled = commonprefix([edits for _, edits in ways.values()])
        taken = iter(held)
        for edit in settled:
            row = {"conv_id": conv_id, "text": ""} if edit == INSERT else next(taken)
            role = None if edit == DELETE else row["role"] if edit == KEEP else wanted_role(state)
            cost = COSTS[edit]
            if role is not None:
                state = NEXT[state, role[0]]
                cost += CUT_OFF_COST if row.get("fault") == "truncated" else 0
            yield row | {"edit": edit, "new_role": role, "cost": cost}
        if last:
            return
        held = list(taken)
        ways = {end: (cost, edits[len(settled) :]) for end, (cost, edits) in ways.items()}


def summary(conv_id: Any, messages: Iterator[Row]) -> Iterator[Row]:
    """One row that describes the faults and edits of a repaired conversation."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    digest, between, audit = hashlib.sha256(), b"", []
    before = first = turn = None
    turns = 0
    for m in messages:
        audit.append(m["edit"])
        counts["cost"] += m["cost"]
        if m["edit"] != DELETE:
            digest.update(between + f"{m['new_role']}:{m['text']}".encode())
            between = b"\n"
        if m["edit"] == INSERT:
            continue
        if m["fault"]:
            counts[m["fault"]] += 1
        counts["illegal"] += before is not None and before + m["role"][:1] not in IN_TURN
        before = m["role"][:1]
        if m["turn"] is not None and m["turn"] != turn:
            turn, turns = m["turn"], turns + 1
            first = turn if first is None else first
    gaps = turn - first + 1 - turns if turns else 0
    yield {"conv_id": conv_id, "gaps": gaps, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def by_conversation(step: Callable[[Any, Iterator[Row]], Iterator[Row]], fields: list[tuple[str, pa.DataType]]):
    """A function over Arrow batches that applies ``step`` to the rows of each conversation, one row at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *fields])
        rows = chain.from_iterable(batch.to_pylist() for batch in chain([first], batches))
        done = chain.from_iterable(step(conv_id, group) for conv_id, group in groupby(rows, itemgetter("conv_id")))
        while out := list(islice(done, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def messages_with_faults(messages: DataFrame) -> DataFrame:
    """Messages with their first ``fault``: blank, duplicate (role and text seen earlier) or truncated (no final stop).

    All rows of a conversation come together, by turn (nulls first), then
    role and text.  A null role or text counts as one space.
    """
    known = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    final = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    marked = known.repartition("conv_id").withColumn("copy", F.row_number().over(copies))
    fault = F.when(final == "", "blank").when(F.col("copy") > 1, "duplicate").when(~final.isin(".", "!", "?"), "truncated")
    return marked.withColumn("fault", fault).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy").drop("copy")


def repair_messages(messages: DataFrame) -> DataFrame:
    """Every message of the conversations (conv_id, turn, role, text) with the edit that repairs it.

    ``edit`` is K (keep), R (other role), D (delete) or I (an inserted,
    empty message); ``new_role`` is null for deleted ones.  Blank and
    repeated messages are always deleted.  Of equally cheap repairs the one
    whose edits come first in ASCII order is taken.  Other columns are
    dropped.  Rows stay together by conversation and in order.
    """
    ship_package(messages.sparkSession)
    marked = messages_with_faults(messages)
    long, text = pa.int64(), pa.string()
    fields = [("turn", long), ("role", text), ("text", text), ("fault", text), ("edit", text), ("new_role", text), ("cost", long)]
    kind = marked.schema["conv_id"].dataType.simpleString()
    return marked.mapInArrow(
        by_conversation(repaired, fields),
        f"conv_id {kind}, turn long, role string, text string, fault string, edit string, new_role string, cost long",
    )


def repair_summaries(messages: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turns, counts of faults, and the cost, edits and digest of its repair.

    ``illegal`` counts neighbours whose roles are out of turn before the
    repair.  An empty table gives no rows.
    """
    edited = repair_messages(messages)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    fields = [*[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    kind = edited.schema["conv_id"].dataType.simpleString()
    return edited.mapInArrow(by_conversation(summary, fields), f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
