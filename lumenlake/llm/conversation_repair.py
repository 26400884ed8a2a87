"""Repair conversations at least cost, with an audit string of the edits made.

A sound conversation is empty, or has an optional system message followed by
pairs of a user's and an assistant's message.  Faulty messages are kept (K),
given another role (R), deleted (D) or preceded by an inserted empty one (I).
Of all cheapest ways, the one whose initials come first in ASCII order is taken.

1. **Faults** are found from small rows without texts, sorted over all tasks
   and cut into pieces of bounded length, so that a conversation may be of any size.
2. **Costs.** For each piece and each pair of roles before and after it, a
   dynamic program gives the least cost from every place on.
3. **Ranks.** The edits that keep the least cost form a graph.  Its nodes are
   ranked by the next 1, 2, 4, ... letters of their audits: a rank of twice the
   length is a pair of ranks, the second found by following a pointer whose reach
   doubles too.  The same pointers then spell out each audit.
4. **Choice.** Along each conversation the costs of its pieces are added up, and
   ranks settle ties between roles at which two pieces may meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenlake.llm.common import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5  # costs; keeping a message is free
PIECE_BITS = 13  # a piece has up to 2**13 messages
BATCH_CELLS = 1 << 15  # messages ranked at once
SPACES = " \t\n\x0b\f\r"
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
#: What came last: nothing, the system, the user, the assistant.  Whoever speaks next unless it is the system:
NEXT = np.array([2, 2, 3, 2])
#: Messages to insert where a conversation ends, by what came last.
CLOSING = ("", "II", "I", "")
NEVER = 1 << 28


def _edits() -> tuple[np.ndarray, np.ndarray]:
    """Cost and outcome of D, K and R by kind of message (3 * role + fault) and by what came last."""
    cost, after = np.full((3, 12, 4), NEVER), np.zeros((3, 12, 4), np.int64)
    for kind in range(12):
        role, fault = divmod(kind, 3)
        for last in range(4):
            cost[0, kind, last], after[0, kind, last] = DELETE, last
            if fault < 2:
                cost[2, kind, last], after[2, kind, last] = REROLE + TRUNCATED * fault, NEXT[last]
                if role == NEXT[last] or (role == 1 and last == 0):
                    cost[1, kind, last], after[1, kind, last] = TRUNCATED * fault, role
    return cost, after


def least_costs(kinds: np.ndarray) -> np.ndarray:
    """Cost of the cheapest edits from each place on: [final role, piece, place, role before].

    ``kinds`` holds one piece per row, aligned right and padded with -1.
    """
    pieces, length = kinds.shape
    price, after = _edits()
    costs = np.full((4, pieces, length + 1, 4), NEVER)
    costs[np.arange(4), :, length, np.arange(4)] = 0
    for place in range(length - 1, -1, -1):
        kind, later = kinds[:, place], costs[:, :, place + 1]
        best = np.min([price[e][kind] + np.take_along_axis(later, np.broadcast_to(after[e][kind], later.shape), 2) for e in range(3)], axis=0)
        for _ in range(2):
            best = np.minimum(best, INSERT + best[:, :, NEXT])
        costs[:, :, place] = np.where(kind[:, None] < 0, NEVER, np.minimum(best, NEVER))
    return costs


def rank_audits(kinds: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """First letter, rank of the whole audit and doubled pointers of each node of ``costs``, flattened."""
    price, after = _edits()
    nodes = np.arange(costs.size).reshape(costs.shape)
    letters, target = np.zeros(costs.shape, np.uint8), nodes.copy()
    here, there, ahead = costs[:, :, :-1], costs[:, :, 1:], nodes[:, :, 1:, :1]
    free = (here < NEVER) & (kinds >= 0)[None, :, :, None]
    for letter, edit in ((1, 0), (2, None), (3, 1), (4, 2)):  # in ASCII order: D, I, K, R
        if edit is None:
            cost, goal = INSERT + here[..., NEXT], nodes[:, :, :-1][..., NEXT]
        else:
            turned = np.broadcast_to(after[edit][kinds], here.shape)
            cost, goal = price[edit][kinds] + np.take_along_axis(there, turned, 3), ahead + turned
        taken = free & (cost == here)
        letters[:, :, :-1][taken], target[:, :, :-1][taken] = letter, goal[taken]
        free &= ~taken
    letters, pointers = letters.ravel(), [target.ravel()]
    ranks = letters.astype(np.int64)
    while letters[pointers[-1]].any():
        pairs = ranks * (ranks.max() + 1) + ranks[pointers[-1]]
        ranks = np.unique(pairs, return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    return letters, ranks, pointers


def spell(starts: np.ndarray, letters: np.ndarray, pointers: list[np.ndarray]) -> list[str]:
    """The audit from each start node to the end of its piece."""
    path = starts[:, None]
    for pointer in reversed(pointers):
        path = np.stack([path, pointer[path]], axis=2).reshape(len(starts), -1)
    return [row.tobytes().rstrip(b"\0").decode() for row in LETTERS[letters[path]]]


def piece_ways(pieces: list[np.ndarray]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Cost, rank and audit of each piece for 4 * role before + final role."""
    longest = max(map(len, pieces))
    kinds = np.full((len(pieces), longest), -1)
    for row, piece in zip(kinds, pieces):
        row[longest - len(piece):] = piece
    costs = least_costs(kinds)
    letters, ranks, pointers = rank_audits(kinds, costs)
    first = longest - np.array([len(p) for p in pieces])
    final, number, before = np.meshgrid(np.arange(4), np.arange(len(pieces)), np.arange(4), indexing="ij")
    starts = np.ravel_multi_index((final, number, first[number], before), costs.shape).transpose(1, 2, 0).reshape(len(pieces), 16)
    audits = spell(starts.ravel(), letters, pointers)
    for i, row in enumerate(starts):
        yield costs.ravel()[row].tolist(), ranks[row].tolist(), audits[16 * i:16 * i + 16]


def choose_ways(costs: list[list[int]], ranks: list[list[int]]) -> tuple[int, list[int], str]:
    """Least cost of a conversation, the way taken through each piece, and the letters that close it."""
    ahead, choices = [INSERT * len(c) for c in CLOSING], []
    for cost, rank in zip(reversed(costs), reversed(ranks)):
        best = [min((cost[4 * b + f] + ahead[f], rank[4 * b + f], f) for f in range(4)) for b in range(4)]
        choices.append([4 * b + way[2] for b, way in enumerate(best)])
        ahead = [way[0] for way in best]
    ways, last = [], 0
    for choice in reversed(choices):
        ways.append(choice[last])
        last = ways[-1] % 4
    return ahead[0], ways, CLOSING[last]


def _ordered(messages: DataFrame) -> DataFrame:
    """The columns that order and judge messages, nulls in role and text as one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("content"))


def message_kinds(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, place, initial, fault) per message; places rise with turn within a conversation.

    fault is blank, duplicate or truncated, else null; the first that applies
    counts.  A conversation may spread over many partitions.
    """
    end = F.rtrim("text", F.lit(SPACES))
    small = _ordered(messages).select("conv_id", "turn", "role", "content", (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"), F.monotonically_increasing_id().alias("number"))
    order = ["conv_id", "turn", "role", "content", "number"]
    placed = stored(small.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).drop("number"), "placed")
    firsts = stored(placed.groupBy("conv_id", "role", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first")), "first_messages")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return placed.join(firsts, "place", "left").select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def _with_ways(pieces: DataFrame) -> DataFrame:
    """Add costs, ranks, audits and the number of illegal neighbours to (conv_id, piece, kinds)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pa.compute.list_value_length(batch.column("kinds")))
            order = np.argsort(lengths, kind="stable")
            first = 0
            while first < len(order):
                end = first + 1
                while end < len(order) and (end + 1 - first) * lengths[order[end]] <= BATCH_CELLS:
                    end += 1
                part = batch.take(pa.array(order[first:end]))
                ways = piece_ways([np.asarray(k.values) for k in part.column("kinds")])
                columns = [pa.array(c, pa.list_(t)) for c, t in zip(zip(*ways), (pa.int32(), pa.int32(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("piece"), *columns], ["conv_id", "piece", "costs", "ranks", "audits"])
                first = end

    return pieces.select("conv_id", "piece", "kinds").mapInArrow(run, "conv_id long, piece long, costs array<int>, ranks array<int>, audits array<string>")


def _with_choice(joined: DataFrame) -> DataFrame:
    """(conv_id, cost, choices: piece, way and closing letters) from the sorted ``ways`` of each conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, choices = [], []
            for ways in batch.column("ways").to_pylist():
                cost, chosen, closing = choose_ways([w["costs"] for w in ways], [w["ranks"] for w in ways])
                costs.append(cost)
                choices.append([{"piece": w["piece"], "way": c, "closing": ""} for w, c in zip(ways, chosen)])
                choices[-1][-1]["closing"] = closing
            kind = pa.list_(pa.struct([("piece", pa.int64()), ("way", pa.int32()), ("closing", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(choices, kind)], ["conv_id", "cost", "choices"])

    return joined.mapInArrow(run, "conv_id long, cost long, choices array<struct<piece: long, way: int, closing: string>>")


def _illegal(before: str, after: str) -> Column:
    """How often a role in one array may not be followed by the one at the same place in another."""
    return F.expr(f"size(filter(zip_with({before}, {after}, (a, b) -> 4 * a + b), pair -> pair not in (6, 11, 14)))").cast("long")


def plan_repairs(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and least cost per conversation, and the audits of its pieces.

    The first table has one row per conv_id: gaps (turns missing between the
    first and the last), blank, duplicate, truncated (messages by their first
    fault), illegal (neighbours whose roles may not follow each other) and cost.
    The second has conv_id, piece and audit; joined by piece, the audits give
    the whole one.
    """
    seen = stored(message_kinds(messages), "message_kinds")
    role = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for x in ("s", 1, "u", 2, "a", 3)]), F.col("initial")), F.lit(0))
    fault = F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0)
    entries = F.sort_array(F.collect_list(F.struct("place", (3 * role + fault).alias("kind"))))
    pieces = seen.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(entries.alias("entries"))
    pieces = stored(pieces.select("conv_id", "piece", F.col("entries.kind").alias("kinds")), "pieces")
    ways = stored(_with_ways(pieces), "ways")

    joined = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "costs", "ranks"))).alias("ways"))
    chosen = stored(_with_choice(joined), "choices")
    taken = chosen.select("conv_id", F.explode("choices").alias("c")).select("conv_id", "c.*").alias("c")
    audits = ways.alias("w").join(taken, F.expr("w.conv_id <=> c.conv_id and w.piece = c.piece"))
    audits = stored(audits.select("w.conv_id", "w.piece", F.expr("concat(audits[way], closing)").alias("audit")), "audits")

    roles = pieces.withColumn("roles", F.expr("transform(kinds, k -> int(k div 3))"))
    edges = roles.groupBy("conv_id").agg(
        F.sum(_illegal("slice(roles, 1, size(roles) - 1)", "slice(roles, 2, size(roles))")).alias("inside"),
        F.sort_array(F.collect_list(F.struct("piece", F.col("roles")[0].alias("head"), F.element_at("roles", -1).alias("tail")))).alias("e"))
    between = _illegal("slice(e.tail, 1, size(e) - 1)", "slice(e.head, 2, size(e))")
    edges = edges.select(F.col("conv_id").alias("id"), (F.col("inside") + between).alias("illegal"))
    turns = seen.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    turns = turns.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("blank", "duplicate", "truncated")})
    found = turns.join(edges, turns.conv_id.eqNullSafe(edges.id)).drop("id").alias("f").join(chosen.select(F.col("conv_id").alias("id"), "cost"), F.expr("f.conv_id <=> id"))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"), audits


class Editor:
    """Applies the letters of an audit to the messages of one conversation."""

    def __init__(self, audit: str):
        self.letters, self.next, self.last = audit, 0, 0

    def _speaker(self) -> str:
        self.last = int(NEXT[self.last])
        return "user" if self.last == 2 else "assistant"

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """Messages to insert before the next one."""
        while self.letters[self.next:self.next + 1] == "I":
            self.next += 1
            yield "I", self._speaker(), ""

    def edited(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the next message and those inserted before it, deleted ones left out."""
        yield from self.inserted()
        letter = self.letters[self.next]
        self.next += 1
        if letter == "K":
            self.last = {"s": 1, "u": 2, "a": 3}[role[0]]
            yield letter, role, text
        elif letter == "R":
            yield letter, self._speaker(), text


def repaired_messages(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position from 0, edit (K, R or I), role and text.

    All messages of a conversation lie in one partition, in order, and pass
    through it as a stream; only its audit, a letter per message, is held.
    """
    order = ["conv_id", "piece", "turn", "role", "content"]
    texts = _ordered(messages).withColumns({"piece": F.lit(1 << 62), "audit": F.lit(None).cast("string")})
    both = audits.unionByName(texts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        current, audit, editor, position = None, [], None, 0
        for batch in batches:
            rows = []
            for conv, letters, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if letters is not None:
                    if editor:  # the next conversation begins
                        for row in editor.inserted():
                            rows.append((current, position, *row))
                            position += 1
                        audit, editor = [], None
                    audit.append(letters)
                    continue
                if editor is None:
                    current, editor, position = conv, Editor("".join(audit)), 0
                for row in editor.edited(role, text):
                    rows.append((conv, position, *row))
                    position += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else pa.RecordBatch.from_pylist([], schema)
        if editor:
            rows = [(current, position + i, *row) for i, row in enumerate(editor.inserted())]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    return both.mapInArrow(run, "conv_id long, position long, edit string, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of ``repaired_messages``: the hash of their ``role:text`` lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(messages: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the repaired text of each conversation.

    Columns: those of ``plan_repairs``, audit, and repaired_sha256 (that of an
    empty text where nothing is left).  Messages are taken by turn, nulls first,
    then by role and content.  A null role or text counts as one space; rows
    with a null conv_id form one conversation; other columns are ignored.
    """
    found, audits = plan_repairs(messages)
    whole = audits.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "audit"))).alias("a"))
    whole = whole.select(F.col("conv_id").alias("id"), F.array_join("a.audit", "").alias("audit"))
    digests = transcript_digests(repaired_messages(messages, audits)).withColumnRenamed("conv_id", "repaired_id")
    joined = found.join(whole, F.expr("conv_id <=> id")).join(digests, F.expr("conv_id <=> repaired_id"), "left").drop("id", "repaired_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
