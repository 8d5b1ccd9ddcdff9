"""Prefix trie of conversations: which openings are shared, and by how many.

Every distinct sequence of first turns is a node. Computing or storing shared
prefixes once saves what ``saved_tokens`` says.

1. A conversation becomes the digests of its turns. All conversations are
   sorted by them, so those with a common opening are neighbours; the number
   of turns that neighbours share (LCP) is noted with each.
2. Tasks take sorted rows in batches. Within a batch, a union-find merges
   neighbours in descending order of their LCP; every merge is a branching
   node, and the chain above it holds nodes with the same members.
3. Nodes that reach beyond a batch are few: prefixes of its first or last
   row. Only these are contracted to sums and merged across batches.

No group of conversations, however common, meets in one task; only the ids
behind one ``ends_sha256`` do, as that digest reads them in order, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.staging import materialize

DIGEST = 32  # hexadecimal digits of a turn's digest

NODE_SCHEMA = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, ends string, first_end long, "
               "part string, is_shared boolean, parent_is_shared boolean")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (digests of its turns in order) and ``sizes`` (UTF-8
    bytes of each text) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digested = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("numbered"), "turn",
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"),
        F.octet_length(text).cast("long").alias("size"))
    paths = (digested.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("numbered", "turn", "digest", "size"))).alias("t"))
             .select("conv_id", F.array_join("t.digest", "").alias("path"), F.col("t.size").alias("sizes")))
    if conversations is None:
        return paths
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return (ids.join(paths, "conv_id", "full")
            .select("conv_id", F.coalesce("path", F.lit("")).alias("path"),
                    F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")))


def shared_turns(a: str, b: str) -> int:
    """Number of first turns that two paths have in common."""
    if a == b:
        return len(a) // DIGEST
    k = 0
    while a[k:k + DIGEST] == b[k:k + DIGEST]:
        k += DIGEST
    return k // DIGEST


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to sorted rows their place and what they share with the rows before
    and after; null at both ends of the partition."""
    held, place = None, 0

    def completed(after):
        batch, before, following = held
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(range(place - len(before), place), pa.int64()), pa.array(before, pa.int32()),
             pa.array([*following, after], pa.int32())], [*batch.schema.names, "place", "before", "after"])

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column("path").to_pylist()
        shared = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        first = None if last is None else shared_turns(last, paths[0])
        if held is not None:
            yield completed(first)
        held, last = (batch, [first, *shared], shared), paths[-1]
        place += len(paths)
    if held is not None:
        yield completed(None)


def sorted_with_neighbours(paths: DataFrame) -> DataFrame:
    """Rows of all conversations in order of path and id, in blocks that
    follow each other, with turns shared with the row ``before`` and ``after``
    (-1 at both ends of the table)."""
    in_blocks = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                 .withColumn("block", F.spark_partition_id()))
    fields = "conv_id long, path string, sizes array<long>, block int, place long, before int, after int"
    rows = materialize(in_blocks.mapInArrow(_neighbours, fields), "sorted-conversations")
    # The first and last row of every block, in one task: two rows a block.
    ends = (rows.where("before is null or after is null").select("path", "block", "place")
            .repartition(1).sortWithinPartitions("block", "place"))

    def across(batches):
        for batch in _neighbours(b.select(["path", "block"]) for b in batches):
            yield batch.select(["block", "place", "before", "after"])

    gaps = ends.mapInArrow(across, "block int, place long, before int, after int")
    gaps = gaps.groupBy("block").agg(F.min_by("before", "place").alias("gap_before"),
                                     F.max_by("after", "place").alias("gap_after"))
    # One row of two numbers a block, so its size is bounded by the partitions.
    return (rows.join(F.broadcast(gaps), "block")
            .select("conv_id", "path", "sizes", "block", "place",
                    F.coalesce("before", "gap_before", F.lit(-1)).alias("before"),
                    F.coalesce("after", "gap_after", F.lit(-1)).alias("after")))


class Branch:
    """A branching node or an end of conversations, with all below it merged."""

    __slots__ = ("depth", "low", "high", "ids", "below")

    def __init__(self, depth: int, low: int, high: int, ids: list[int], below: list):
        self.depth, self.low, self.high, self.ids, self.below = depth, low, high, ids, below


def merge_neighbours(lengths: list[int], before: list[int], ids: list[int]) -> Branch:
    """One tree over sorted rows that follow each other."""
    branches: list[Branch] = []
    for row, length in enumerate(lengths):
        if branches and before[row] == length == branches[-1].depth:
            branches[-1].high = row
            branches[-1].ids.append(ids[row])
        else:
            branches.append(Branch(length, row, row, [ids[row]], []))
    shared = [before[b.low] for b in branches]
    leader = list(range(len(branches)))

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = leader[leader[k]]
            k = leader[k]
        return k

    for k in sorted(range(1, len(branches)), key=lambda k: -shared[k]):
        depth, a, b = shared[k], find(k - 1), find(k)
        left, right = branches[a], branches[b]
        leader[b] = a
        if left.depth == depth:
            left.below += right.below if right.depth == depth else [right]
            left.high = right.high
        elif right.depth == depth:
            right.below.insert(0, left)
            right.low, branches[a] = left.low, right
        else:
            branches[a] = Branch(depth, left.low, right.high, [], [left, right])
    return branches[find(0)]


def _listed(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_nodes(rows: list[dict]) -> Iterator[tuple]:
    """Every prefix of some sorted rows that follow each other, as in
    ``NODE_SCHEMA``. Counts of a prefix that other rows share too are this
    part's share of the whole."""
    lengths = [len(r["sizes"]) for r in rows]
    before, ids = [r["before"] for r in rows], [r["conv_id"] for r in rows]
    part, outside = f"{rows[0]['block']}:{rows[0]['place']}", max(before[0], rows[-1]["after"])
    top = merge_neighbours(lengths, before, ids)

    # From the leaves up: members, smallest id, childless nodes and what
    # sharing saves below each branch.
    order, waiting = [], [top]
    while waiting:
        branch = waiting.pop()
        order.append(branch)
        waiting += branch.below
    above = {id(child): branch.depth for branch in order for child in branch.below}
    sums, saved_at = {}, {}
    for branch in reversed(order):
        below = [sums[id(child)] for child in branch.below]
        last_end = branch.low + len(branch.ids) - 1
        members = len(branch.ids) + sum(s[0] for s in below)
        least = min([*branch.ids[:1], *(s[1] for s in below)])
        leaves = int(bool(branch.ids) and rows[last_end]["after"] < branch.depth) + sum(s[2] for s in below)
        saved, sizes = sum(s[3] for s in below), rows[branch.low]["sizes"]
        levels = []
        for depth in range(branch.depth, above.get(id(branch), -1), -1):
            # The first row creates the node if the row before it lacks it.
            again = members - (before[branch.low] < depth)
            saved += again * (sizes[depth - 1] if depth else 0)
            levels.append(saved)
        saved_at[id(branch)] = levels
        sums[id(branch)] = (members, least, leaves, saved)

    # From the root down: names of the nodes, by a running digest of the path.
    waiting = [(top, hashlib.md5(), None, None)]
    while waiting:
        branch, running, parent, parent_id = waiting.pop()
        members, least, leaves, _ = sums[id(branch)]
        levels, path = saved_at[id(branch)], rows[branch.low]["path"]
        on_the_left = before[branch.low] if branch.low == 0 else -1
        on_the_right = rows[-1]["after"] if branch.high == len(rows) - 1 else -1
        for depth in range(above.get(id(branch), -1) + 1, branch.depth + 1):
            if depth:
                running.update(path[(depth - 1) * DIGEST:depth * DIGEST].encode())
            node = running.hexdigest()
            ids_here = branch.ids if depth == branch.depth else []
            children = (sum(before[c.low] <= depth for c in branch.below) if depth == branch.depth
                        else int(before[branch.low] <= depth))
            shared = max(on_the_left, on_the_right) >= depth
            ends = _listed(ids_here) if shared else _digest(_listed(ids_here))
            yield (node, parent, depth, least, parent_id, members, children, leaves, levels[branch.depth - depth],
                   ends, ids_here[0] if ids_here else None, part, shared, depth > 0 and outside >= depth - 1)
            parent, parent_id = node, least
        waiting += [(child, running.copy(), parent, parent_id) for child in branch.below]


def _node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, flags = ("node", "parent", "ends", "part"), ("is_shared", "parent_is_shared")
    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.string() if n in texts else pa.bool_() if n in flags else pa.int64()) for n in names])
    for batch in batches:
        rows, start = batch.to_pylist(), 0
        for i in range(1, len(rows) + 1):
            follows = i < len(rows) and (rows[i]["block"], rows[i]["place"]) == (rows[i - 1]["block"], rows[i - 1]["place"] + 1)
            if not follows:
                nodes = list(tree_nodes(rows[start:i]))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes), schema)], schema=schema)
                start = i


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, read in order as one stream."""
    node, running = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = name, hashlib.sha256()
            else:
                running.update(b",")
            running.update(ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``,
    null first, and equal ones by their content. ``conversations`` (``conv_id``)
    adds conversations that have no turn. Null roles and texts count as empty,
    rows without ``conv_id`` are left out, repeated rows are turns of their own,
    and empty tables give no rows.

    Returns ``conv_id`` (smallest of the conversations that start so),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes at or below it), ``saved_tokens`` (UTF-8 bytes of turns at
    or below it that repeat an earlier conversation's) and ``ends_sha256`` (of
    the ids of conversations that end there). A conversation's digests, 40
    bytes a turn, must fit a task's memory.
    """
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    nodes = materialize(sorted_with_neighbours(paths).mapInArrow(_node_batches, NODE_SCHEMA), "trie-nodes")
    shared = nodes.where("is_shared")
    merged = shared.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    digests = (shared.where("first_end is not null").select("node", "first_end", "ends")
               .repartition("node").sortWithinPartitions("node", "first_end")
               .mapInArrow(_end_digests, "node string, ends_sha256 string"))
    merged = materialize(merged.join(digests, "node", "left")
                         .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_digest("")))), "shared-nodes")
    result = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Nodes below a shared one look it up within their part, so that a common
    # opening's many continuations don't meet in one task.
    in_part = (shared.select("part", F.col("node").alias("parent")).join(parents, "parent")
               .withColumnRenamed("parent_conv_id", "merged_id"))
    own = nodes.where("not is_shared").withColumnRenamed("ends", "ends_sha256")
    below_shared = (own.where("parent_is_shared").join(in_part, ["part", "parent"], "left")
                    .withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id")))
    return (merged.join(parents, "parent", "left").select(*result)
            .unionByName(own.where("not parent_is_shared").select(*result))
            .unionByName(below_shared.select(*result)))
