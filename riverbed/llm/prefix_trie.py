"""The trie of all conversation openings, for sharing work between conversations that begin alike.

A node stands for a sequence of first turns, its members are the
conversations that begin with it. Conversations are dealt into shards by id.
A shard keeps a bitset of conversations for each turn at each position.
Walking down depth first, a node's bitset is intersected with those postings:
each intersection is a child, its bits are counted, and members whose last
turn has passed form the node's end list.

The same node may occur in many shards, so its counts are added up by a digest
of its turns. What must count once in a whole subtree (its leaves, its texts)
is counted in the one shard that has the node's smallest member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.parts import map_batches, map_groups, written

SHARD_CONVERSATIONS = 4_096
SHARD_TURNS = 1 << 16

_ROOT = bytes(16)
_LOCAL = (
    "shard bigint, place int, parent int, last int, node binary, depth bigint, "
    "first_id bigint, n_convs bigint, n_ends bigint, chars bigint, read_chars bigint, ends binary"
)


class _Shard:
    """Conversations in ascending order of id, with their turns as (digest, characters)."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.size = 0

    def add(self, conv_id: int, turn: bytes | None, chars: int) -> None:
        if not self.ids or self.ids[-1] != conv_id:
            self.ids.append(conv_id)
            self.turns.append([])
        if turn is not None:
            self.turns[-1].append((turn, chars))
            self.size += 1

    def _index(self) -> tuple[dict[tuple[int, bytes], int], dict[int, int]]:
        """Bitsets of conversations by position and turn, and by number of turns."""
        postings: dict[tuple[int, bytes], int] = {}
        lengths: dict[int, int] = {}
        for at, turns in enumerate(self.turns):
            bit = 1 << at
            lengths[len(turns)] = lengths.get(len(turns), 0) | bit
            for position, (turn, _) in enumerate(turns):
                postings[position, turn] = postings.get((position, turn), 0) | bit
        return postings, lengths

    def nodes(self) -> pa.RecordBatch:
        """All nodes of the shard, parents before their children."""
        postings, lengths = self._index()
        rows = []
        parents, texts, counts = [], [], []
        waiting = [((1 << len(self.ids)) - 1, 0, -1, _ROOT, 0)]
        while waiting:
            members, depth, parent, node, chars = waiting.pop()
            place = len(rows)
            ended = members & lengths.get(depth, 0)
            rows.append((node, depth, self.ids[_lowest(members)], members.bit_count(), ended.bit_count(), self._ids(ended)))
            parents.append(parent)
            texts.append(chars)
            rest = members & ~ended
            while rest:
                turn, chars = self.turns[_lowest(rest)][depth]
                child = rest & postings[depth, turn]
                rest ^= child
                waiting.append((child, depth + 1, place, hashlib.blake2b(node + turn, digest_size=16).digest(), chars))
        node, depth, first_id, n_convs, n_ends, ends = zip(*rows)
        sizes, read = np.ones(len(rows), np.int64), np.array(texts, np.int64) * n_convs
        for place in range(len(rows) - 1, 0, -1):
            sizes[parents[place]] += sizes[place]
            read[parents[place]] += read[place]
        place = np.arange(len(rows))
        columns = {
            "shard": np.full(len(rows), self.ids[0]), "place": place, "parent": parents, "last": place + sizes,
            "node": node, "depth": depth, "first_id": first_id, "n_convs": n_convs, "n_ends": n_ends,
            "chars": texts, "read_chars": read, "ends": ends,
        }
        kinds = {"place": pa.int32(), "parent": pa.int32(), "last": pa.int32(), "node": pa.binary(), "ends": pa.binary()}
        return pa.RecordBatch.from_pydict({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()})

    def _ids(self, members: int) -> bytes:
        """The ids of a bitset's members as packed 64-bit numbers, ascending."""
        ids = []
        while members:
            ids.append(self.ids[_lowest(members)])
            members &= members - 1
        return np.array(ids, np.int64).tobytes()


def _lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        for conv_id, turn, chars in zip(*(batch[name].to_pylist() for name in ("conv_id", "digest", "chars"))):
            full = len(shard.ids) >= SHARD_CONVERSATIONS or shard.size >= SHARD_TURNS
            if full and conv_id != shard.ids[-1]:
                yield shard.nodes()
                shard = _Shard()
            shard.add(conv_id, turn, chars)
    if shard.ids:
        yield shard.nodes()


def _once_in_subtrees(nodes: pa.Table) -> pa.Table:
    """What a shard adds to its nodes' children, leaves and texts: each node counts in one shard alone."""
    nodes = nodes.sort_by("place")
    parent, last, chars, first_id = (nodes[name].to_numpy() for name in ("parent", "last", "chars", "conv_id"))
    mine, leaf = (nodes[name].to_numpy().astype(bool) for name in ("mine", "leaf"))
    place = np.arange(len(parent))
    below = lambda values: (sums := np.concatenate([[0], np.cumsum(values)]))[last] - sums[place]
    return pa.table({
        "node": nodes["node"],
        "n_children": np.bincount(parent[mine & (parent >= 0)], minlength=len(parent)),
        "n_leaves": below(mine & leaf),
        "own_chars": below(np.where(mine, chars, 0)),
        "parent_conv_id": pa.array(first_id[parent], mask=~mine | (parent < 0)),
    })


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined end list, read piece by piece in the order of its ids."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            ids = ",".join(map(str, np.frombuffer(ends, np.int64).tolist())).encode()
            if node == current:
                digest.update(b"," + ids)
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ids)
        yield _digest_rows(done)
    if current is not None:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, a null first; turns with the
    same number by role and then by a digest of their text. A null role or text
    is an empty one. ``conversations`` lists every ``conv_id`` if some have no
    turns at all. Rows without a ``conv_id`` are left out, repeated rows are
    repeated turns, and without conversations there is no root either.

    Returns ``conv_id`` (the smallest member), ``depth`` (the number of turns),
    ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree, the node
    included), ``saved_tokens`` (characters that needn't be read again if every
    node of the subtree is read once, not once for each member) and
    ``ends_sha256`` (the digest of the comma-joined ids of members that end
    here). ``conv_id`` and ``depth`` identify a node.

    Texts are replaced by digests at once, so a conversation of any ordinary
    length fits a task. Long end lists are stored in pieces, one for each shard.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, "turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        bare = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in rows.columns[1:]]
        rows = rows.union(conversations.select(conv_id, *bare))
    rows = rows.where("conv_id is not null").repartitionByRange("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
    local = written(map_batches(rows.select("conv_id", "digest", "chars"), _shard_nodes, _LOCAL), "shard-nodes")

    total = lambda name: F.sum(name).alias(name)
    nodes = local.groupBy("node").agg(
        F.min("first_id").alias("conv_id"), F.first("depth").alias("depth"), total("n_convs"), total("n_ends"), total("read_chars")
    )
    nodes = written(nodes, "nodes")
    known = nodes.select("node", "conv_id", (F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    placed = local.select("shard", "place", "parent", "last", "node", "chars", "first_id").join(known, "node")
    placed = placed.withColumn("mine", F.col("first_id") == F.col("conv_id")).drop("first_id")
    once = map_groups(
        placed, ["shard"], _once_in_subtrees, "node binary, n_children bigint, n_leaves bigint, own_chars bigint, parent_conv_id bigint"
    )
    once = once.groupBy("node").agg(total("n_children"), total("n_leaves"), total("own_chars"), F.max("parent_conv_id").alias("parent_conv_id"))
    ended = local.where("n_ends > 0").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ended = map_batches(ended.select("node", "ends"), _end_digests, "node binary, ends_sha256 string")
    return nodes.join(once, "node").join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("read_chars") - F.col("own_chars")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
