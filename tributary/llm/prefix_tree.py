"""The tree of shared openings of conversations, from vertical bitmaps.

Conversations that begin with the same turns share a path from the root, so
each node stands for one distinct run of first turns. The tree shows how much
text a prefix cache saves, where dialogues part, and which of them are equal.

Conversations are dealt into shards by ranges of their id. A shard numbers its
conversations and keeps one bitset of them for every (position, turn). Going down from
the root, the bitset of a node intersected with those of the next turns gives its
children, their number of members and the conversations that end there. Nodes of
several shards are then added up by the digest of their path. Totals over subtrees
come from ancestors at distances 1, 2, 4 and so on, so a conversation of a thousand
turns takes ten rounds and no node is sent to all its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.columns import saved, shuffle_partitions

# A shard is closed once it holds this many conversations or turns.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 18

NODE = ("node binary, above array<binary>, depth long, chars long, first long, members long, "
        "ends binary")
_ROOT = bytes(16)
_NO_IDS = hashlib.sha256().hexdigest()


def _positions(bits: int) -> Iterator[int]:
    """Numbers of the set bits, in ascending order."""
    text = bin(bits)[:1:-1]
    at = text.find("1")
    while at >= 0:
        yield at
        at = text.find("1", at + 1)


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard, as rows of ``NODE``.

    ``turns`` has each conversation's turns as (digest, characters); ids ascend.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for number, own in enumerate(turns):
        bit = 1 << number
        ended[len(own)] = ended.get(len(own), 0) | bit
        for place in ((at, turn[0]) for at, turn in enumerate(own)):
            postings[place] = postings.get(place, 0) | bit
    path: list[bytes] = []
    waiting = [(0, (1 << len(ids)) - 1, _ROOT, 0)]
    while waiting:
        depth, members, node, chars = waiting.pop()
        del path[depth:]
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        path.append(node)
        ends = members & ended.get(depth, 0)
        listed = ",".join(str(ids[i]) for i in _positions(ends)).encode() if ends else None
        yield node, above, depth, chars, ids[(members & -members).bit_length() - 1], members.bit_count(), listed
        rest = members ^ ends
        while rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, digest]
            rest ^= child
            waiting.append((depth + 1, child, hashlib.blake2b(node + digest, digest_size=16).digest(), size))


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all shards of a partition sorted by conversation and turn."""
    schema = pa.schema([("node", pa.binary()), ("above", pa.list_(pa.binary())),
                        *((name, pa.int64()) for name in ("depth", "chars", "first", "members")),
                        ("ends", pa.binary())])
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []

    def nodes() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard_nodes(ids, turns):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    held = 0
    for batch in batches:
        for conv, digest, chars in zip(*(column.to_pylist() for column in batch.columns[:3]), strict=True):
            if not ids or ids[-1] != conv:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield from nodes()
                    ids, turns, held = [], [], 0
                ids.append(conv)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, chars))
                held += 1
    if ids:
        yield from nodes()


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists of each node joined by commas; rows come sorted by node."""
    names = ["node", "ends_sha256"]
    node, state = None, None
    for batch in batches:
        done = []
        for at, ends in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if at == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256()
            state.update(ends.as_buffer())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=names)
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=names)


def _subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over what lies below each node: ``node`` and the sums.

    In round k every node hands on what it holds to the ancestor 2^k above, so it then
    holds all that lies less than 2^(k+1) below it.
    """
    rounds = nodes.agg(F.max(F.size("above"))).first()[0] or 0
    active = nodes.select("node", "above", *values)
    handed = []
    for k in range(rounds):
        active = active.where(F.size("above") > k)
        handed.append(saved(active.groupBy(F.col("above")[k].alias("node"))
                            .agg(*(F.sum(v).alias(v) for v in values)), "prefix-totals"))
        if k + 1 < rounds:
            more = handed[-1].select("node", *(F.col(v).alias(f"more_{v}") for v in values))
            active = saved(active.where(F.size("above") > k + 1).join(more, "node", "left")
                           .select("node", "above", *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v)
                                                      for v in values)), "prefix-totals")
    below = nodes.select("node", *(F.lit(0).cast("long").alias(v) for v in values)).limit(0)
    for part in handed:
        below = below.union(part)
    return below.groupBy("node").agg(*(F.sum(v).alias(v) for v in values))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct run of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more
    ``conv_id``, whose conversations have no turns. Turns are ordered by number, null
    first; turns with one number follow a fixed order of their contents, repeated ones
    are kept. Null role or text counts as empty, and rows without a ``conv_id``
    belong to none and are left out. Other columns are ignored. Empty tables give no rows.
    The digests of one conversation, some 100 bytes a turn, must fit in a task.

    Returns ``conv_id`` (smallest member), ``depth, parent_conv_id, n_convs, n_children``,
    ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (characters that
    members after the first repeat, over the subtree) and ``ends_sha256`` (of the
    comma-joined ids of members that end here).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    spoken = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                          F.unhex(F.md5(F.concat(F.length(role), F.lit(" "), role, text))).alias("digest"),
                          F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        spoken = spoken.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(),
                                    allowMissingColumns=True)
    ordered = (spoken.where("conv_id IS NOT NULL")
               .repartitionByRange(shuffle_partitions(turns.sparkSession), "conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
               .select("conv_id", "digest", "chars"))
    parts = saved(ordered.mapInArrow(_shards, NODE), "prefix-shards")

    merged = parts.groupBy("node", "above", "depth", "chars").agg(
        F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"))
    parent = F.get("above", F.lit(0))
    children = (parts.where("depth > 0").select("node", parent.alias("parent")).distinct()
                .groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node"))
    nodes = saved(merged.join(children, "node", "left")
                  .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                  .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                  .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")), "prefix-nodes")

    below = _subtree_totals(nodes, ["n_leaves", "saved_tokens"]).select(
        "node", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("tokens"))
    ends = (parts.where("ends IS NOT NULL").select("node", "ends", "first")
            .repartition(F.col("node")).sortWithinPartitions("node", "first").select("node", "ends")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("parent", parent).join(parents, "parent", "left")
            .join(below, "node", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved_tokens") + F.coalesce("tokens", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")))
