"""A Merkle manifest: one digest for a whole dataset, and a proof for every row that it is in there.

Rows are the leaves of one binary tree per value of a column; the roots of these trees are the
leaves of a last one. The digests travel by time-forward processing. Every node has a label, larger
than those of the nodes below it, and an external priority queue hands over messages by the label of
their receiver: first the digests of the children to each parent, then, in a reversed sweep, the
proof of each parent to its children.

The queue has two parts. Spark's shuffle brings the messages of 4,096 neighbouring nodes together,
and a heap in the task orders what the nodes among them send to each other. The roots of these
blocks form the next, 4,096 times smaller round. So no task holds more than one block, however many
rows a tree has.

Defined cases: null values have a digest of their own; rows without an order value come first; rows
with equal order values are ordered by their digests, so repeated rows get equal digests and
neighbouring places; an empty table gives an empty result; columns named ``subroot``, ``root`` or
``proof`` are replaced.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lockstep.operators.sequence import number_within
from lockstep.workspace import materialize

# A block is a subtree of this many levels.
LEVELS = 12
RESULTS = ("subroot", "root", "proof")
# How a proof names the sibling at one level: left of the path, right of it, or none.
LEFT, RIGHT, ALONE = "<", ">", ""


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values of a row. Each is written with its length, so that no two rows look alike."""

    def text(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value.cast("string")).cast("string"), F.lit(":"), value.cast("string")), F.lit("-"))

    return F.sha2(F.concat(*map(text, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; the true one if neither was changed."""

    def up(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        pair = F.when(F.startswith(step, F.lit(LEFT)), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling))
        return F.sha2(pair, 256)

    return F.aggregate(proof, leaf, up)


def siblings(proof: Column) -> Column:
    """The digests in a proof, from the leaf up, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def _combined(children: Sequence[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _height(block: int, nodes: int, levels: int) -> int:
    """Levels above the nodes of a block. Only the first block can be a whole tree."""
    return levels if block else (nodes - 1).bit_length()


def forward(digests: Sequence[str], height: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The digest at the top, and each inner node as ``label, digests of its children`` in label order.

    A node's label is ``last leaf below it, level``, so every node comes after its children.
    """
    if not height:
        return digests[0], []
    queue = [((i | 1, 1), i, digest) for i, digest in enumerate(digests)]
    visited = []
    while True:
        label = last, level = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        visited.append((label, children))
        digest = _combined(children)
        if level == height:
            return digest, visited
        place = last >> level
        heapq.heappush(queue, ((((place | 1) + 1 << level) - 1, level + 1), place, digest))


def backward(visited: list[tuple[tuple[int, int], list[str]]], above: list[str]) -> list[list[str]]:
    """The proof of each leaf of a block, given the proof of the block's top."""
    if not visited:
        return [above]
    top, level = visited[-1][0]
    queue = [(-top, -level, (None, above))]
    proofs = []
    for (last, level), children in reversed(visited):
        received = heapq.heappop(queue)[2]
        steps = [ALONE] if len(children) == 1 else [RIGHT + children[1], LEFT + children[0]]
        middle = last - (1 << level - 1)
        for place, step in zip((middle, last), steps):
            heapq.heappush(queue, (-place, 1 - level, (step, received)))
        while queue and not queue[0][1]:
            step, rest = heapq.heappop(queue)[2]
            proof = [step]
            while rest[0] is not None:
                proof.append(rest[0])
                rest = rest[1]
            proofs.append(proof + rest[1])
    return proofs[::-1]


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", levels))


def _block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, place, digest`` of the top of each block of ``nodes``."""

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        number = block["block"][0].as_py()
        digest, _ = forward(block["digest"].to_pylist(), _height(number, len(block), levels))
        return pa.table({"tree": [block["tree"][0].as_py()], "place": [number], "digest": [digest]})

    blocks = _in_blocks(nodes.select("tree", "place", "digest"), levels).groupBy("tree", "block")
    return materialize(blocks.applyInArrow(climb, "tree string, place bigint, digest string"))


def _proofs(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with what ``above(tree, place, subroot, root, proof)`` says about their blocks, and their own proofs."""
    given = nodes.columns
    schema = StructType(nodes.schema.fields + [above.schema[name] for name in RESULTS])
    rows = _in_blocks(nodes, levels).unionByName(above.withColumnRenamed("place", "block"), allowMissingColumns=True)

    def descend(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")  # The message from above has no place and comes last.
        message, block = block.slice(len(block) - 1).to_pylist()[0], block.slice(0, len(block) - 1)
        digests = block["digest"].to_pylist()
        _, visited = forward(digests, _height(message["block"], len(digests), levels))
        found = {
            "subroot": pa.array([message["subroot"]] * len(digests), pa.string()),
            "root": pa.array([message["root"]] * len(digests), pa.string()),
            "proof": pa.array(backward(visited, message["proof"]), pa.list_(pa.string())),
        }
        return pa.table([*(block[c] for c in given), *found.values()], names=[*given, *found])

    return rows.groupBy("tree", "block").applyInArrow(descend, schema)


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of the blocks of those, up to one per tree."""
    rounds = [nodes, _block_tops(nodes, levels)]
    while not rounds[-1].where("place > 0").isEmpty():
        rounds.append(_block_tops(rounds[-1], levels))
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Proofs for the first of the rounds, from what is known about the last one."""
    for nodes in reversed(rounds[:-1]):
        above = _proofs(nodes, above.select("tree", "place", *RESULTS), levels)
    return above


def manifest(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to each row of ``leaves(leaf, ...)``.

    Column ``tree`` tells the trees apart and ``order`` orders the leaves of each. A task works on
    ``2 ** levels`` neighbouring nodes at a time. ``folded_root``
    turns a row's ``leaf`` and ``proof`` into ``root`` again.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = materialize(leaves.select(key.alias("tree"), F.col("leaf").alias("digest"), F.struct("*").alias("row")))
    placed = number_within(rows, ["tree"], [F.col(f"row.`{order}`"), F.col("digest")], "place")
    own = _climb(placed.withColumn("place", F.col("place") - 1), levels)
    subroots = own[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    named = number_within(subroots, ["tree"], [F.col("name")], "place")
    last = _climb(named.withColumn("place", F.col("place") - 1), levels)
    top = last[-1].select(
        "tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof")
    )
    trees = _descend(last, top, levels).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof"
    )
    found = _descend(own, trees, levels)
    return found.select(*[F.col(f"row.`{c}`") for c in leaves.columns if c not in RESULTS], *RESULTS)
