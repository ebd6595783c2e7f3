"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are indexed in shards, ranges of neighbouring ids. A shard keeps one bitset per position and turn:
the conversations that have that turn there. From the root down, a node's bitset is intersected with the postings
of its members' next turns; each result is a child. Shards list their nodes under a digest of the path, and the
lists are merged in order of ids, so no task holds more than one shard, however common an opening is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.llm.skew import join_groups

# A shard ends at this many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 100_000
ROOT = b""

PARTS = "path binary, parent binary, depth long, weight long, n_convs long, conv_id long, ends string"
NODES = "path binary, parent binary, depth long, weight long, n_convs long, conv_id long, ends_sha256 string"


def walk(conversations: list[list[bytes]]) -> list[tuple[int, int, int, int, list[int], bytes]]:
    """The trie of a shard, parents first: index of the parent, depth, members, first member, those that end here, path."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for number, turns in enumerate(conversations):
        bit = 1 << number
        ending[len(turns)] = ending.get(len(turns), 0) | bit
        for position in enumerate(turns):
            postings[position] = postings.get(position, 0) | bit
    nodes = []
    stack = [((1 << len(conversations)) - 1, 0, -1, ROOT)]
    while stack:
        members, depth, parent, path = stack.pop()
        ends, left = [], members & ending.get(depth, 0)
        rest = members ^ left
        while left:
            ends.append((left & -left).bit_length() - 1)
            left &= left - 1
        here, first = len(nodes), (members & -members).bit_length() - 1
        nodes.append((parent, depth, members.bit_count(), first, ends, path))
        while rest:
            turn = conversations[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            stack.append((child, depth + 1, here, blake2b(path + turn, digest_size=16).digest()))
    return nodes


def _per_shard(of_shard: Callable[[list[tuple]], Iterator[tuple]], schema: pa.Schema) -> Callable:
    """Runs a function on every shard of rows (conv_id, turns, ...) that come sorted by conv_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shards() -> Iterator[list[tuple]]:
            shard, turns = [], 0
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    shard.append(row)
                    turns += len(row[1])
                    if len(shard) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                        yield shard
                        shard, turns = [], 0
            if shard:
                yield shard

        for shard in shards():
            columns = zip(*of_shard(shard), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def _shard_nodes(shard: list[tuple]) -> Iterator[tuple]:
    """Every node of a shard's trie, with its members' smallest id and the ids that end there."""
    nodes = walk([turns for _, turns, _ in shard])
    for parent, depth, members, first, ends, path in nodes:
        weight = shard[first][2][depth - 1] if depth else 0
        ids = ",".join(str(shard[k][0]) for k in ends) if ends else None
        yield path, nodes[parent][5] if depth else None, depth, weight, members, shard[first][0], ids


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from the shards' rows, which come sorted by path and smallest id."""
    schema = pa.schema([("path", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in ("depth", "weight", "n_convs", "conv_id")), ("ends_sha256", pa.string())])
    last, digest, some = None, sha256(), False

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    for batch in batches:
        done = []
        for *row, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if last and row[0] == last[0]:
                last[4] += row[4]
            else:
                if last:
                    done.append([*last, digest.hexdigest()])
                last, digest, some = row, sha256(), False
            if ends is not None:
                digest.update(("," * some + ends).encode())
                some = True
        if done:
            yield batch_of(done)
    if last:
        yield batch_of([[*last, digest.hexdigest()]])


def _shard_sums(shard: list[tuple]) -> Iterator[tuple]:
    """A shard's share in the leaves and savings below each of its nodes.

    Of all shards that know a node, the one with its smallest member counts it: as a leaf, and as the one copy of
    its text that has to stay. `own` is the depth from which on a conversation is the smallest member.
    """
    nodes = walk([turns for _, turns, *_ in shard])
    leaves, saved = [0] * len(nodes), [0] * len(nodes)
    for k in range(len(nodes) - 1, -1, -1):
        parent, depth, members, first, _, _ = nodes[k]
        _, turns, weights, own, leaf = shard[first]
        owned = own is not None and depth >= own
        leaves[k] += owned and leaf and depth == len(turns)
        saved[k] += (members - owned) * weights[depth - 1] if depth else 0
        if parent >= 0:
            leaves[parent] += leaves[k]
            saved[parent] += saved[k]
    return ((node[5], leaves[k], saved[k]) for k, node in enumerate(nodes))


def _by_id(index: DataFrame) -> DataFrame:
    return index.repartitionByRange("conv_id").sortWithinPartitions("conv_id")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    weight: Column | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one at depth 0.

    An opening is a sequence of turns with equal role and text. Columns: conv_id, the smallest conversation that
    starts with it; depth; parent_conv_id, the same of the opening without its last turn; n_convs; n_children;
    n_leaves, openings from here on that nothing continues; saved_tokens, what storing each opening from here on
    once saves, in units of `weight` (UTF-8 bytes of a turn's text if not given); ends_sha256, over the ascending
    ids of the conversations that end here, joined by commas.

    Turns are ordered by `turn_col`, null first, ties by a digest of role and text; repeated rows are turns of
    their own. Null role or text counts as empty. `conversations` may name further ids, which then count as
    conversations without turns unless they have some. Rows with a null id are left out. Without conversations
    there are no rows. A conversation's index, about 30 bytes a turn, has to fit one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    weight = F.octet_length(text) if weight is None else weight
    entry = F.struct(F.col(turn_col).alias("at"), digest.alias("turn"), weight.cast("long").alias("weight"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    index = listed.select("conv_id", F.col("entries.turn").alias("turns"), F.col("entries.weight").alias("weights")).checkpoint()

    part_schema = pa.schema([("path", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in ("depth", "weight", "n_convs", "conv_id")), ("ends", pa.string())])
    parts = _by_id(index).mapInArrow(_per_shard(_shard_nodes, part_schema), PARTS)
    merged = parts.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_merge_parts, NODES).checkpoint()
    children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = merged.join(children, "path", "left").fillna(0, ["n_children"]).checkpoint()

    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own"), F.bool_or(F.col("n_children") == 0).alias("leaf"))
    sum_schema = pa.schema([("path", pa.binary()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])
    sums = _by_id(index.join(own, "conv_id", "left")).mapInArrow(_per_shard(_shard_sums, sum_schema), "path binary, n_leaves long, saved_tokens long")
    sums = sums.groupBy("path").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    parents = nodes.where("n_children > 0").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    below = join_groups(nodes.where("depth > 0"), parents, "parent", "siblings", nodes.count())
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    known = below.drop("siblings").unionByName(root)
    return known.join(sums, "path").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
