"""A manifest of a dataset as a hash tree, and the check of rows against it.

Each row is a leaf.  The leaves of a group, in the order of their ids, are hashed in runs of
``arity`` until one node remains, and the nodes of all groups give the root in the same way.

A parent keeps a copy of its hash state from just before each child.  To see what the root
would be with another leaf, folding resumes that state with the new value and the siblings to
its right; those to its left are not hashed again.

The tree is cut into blocks of a few levels, so no task holds more than one block, however large
a group is.  Blocks are hashed upwards; then the siblings above each block are handed down.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tradelens.operators.ordering import global_index

BLOCK_LEVELS = 10
_PATH = "array<struct<left: array<string>, right: array<string>>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over the values of a row: the length in bytes, a colon and the value for each, or a dash for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _resume(before, node: str, right: list[str]) -> str:
    """Finish a parent's hash from its state just before a child."""
    state = before.copy()
    state.update("".join([node, *right]).encode())
    return state.hexdigest()


class HashTree:
    """The nodes of one block, bottom level first, with their parents' states before each of them."""

    def __init__(self, nodes: list[str], arity: int, levels: int | None) -> None:
        """Hash ``nodes`` up ``levels`` times, or until one is left."""
        self.arity = arity
        self.levels: list[tuple[list[str], list]] = []
        while len(nodes) > 1 if levels is None else len(self.levels) < levels:
            parents, before = [], []
            for start in range(0, len(nodes), arity):
                state = sha256()
                for node in nodes[start:start + arity]:
                    before.append(state.copy())
                    state.update(node.encode())
                parents.append(state.hexdigest())
            self.levels.append((nodes, before))
            nodes = parents
        self.root = nodes[0]

    def siblings(self, at: int) -> list[dict[str, list[str]]]:
        """What stands to the left and right of a node and of those above it, in their runs."""
        found = []
        for nodes, _ in self.levels:
            first = at - at % self.arity
            found.append({"left": nodes[first:at], "right": nodes[at + 1:first + self.arity]})
            at //= self.arity
        return found

    def fold(self, at: int, node: str) -> str:
        """The block's root if this node stood at a place."""
        for nodes, before in self.levels:
            node = _resume(before[at], node, nodes[at + 1:at - at % self.arity + self.arity])
            at //= self.arity
        return node


@dataclass(frozen=True)
class _Shape:
    """How many children a node has, and how many levels a block."""

    arity: int
    levels: int

    def tree(self, nodes: pa.Table, block: int) -> HashTree:
        # Only a group's first block can be its only one, and then it ends at the group's own root.
        return HashTree(nodes.column("hash").to_pylist(), self.arity, self.levels if block else None)

    def block(self) -> Column:
        return F.expr(f"at div {self.arity ** self.levels}").alias("block")


def _climb(nodes: DataFrame, shape: _Shape) -> list[DataFrame]:
    """The nodes (``grp``, ``at``, ``hash``) of the lowest level of each block, up to one node for each group."""
    def hash_block(key: tuple, block: pa.Table) -> pa.Table:
        root = shape.tree(block.sort_by("at"), key[1].as_py()).root
        return pa.table({"grp": pa.array([key[0].as_py()], block.schema.field("grp").type), "at": [key[1].as_py()], "hash": [root]})

    levels = [nodes]
    while (nodes.agg(F.max("at")).first()[0] or 0) > 0:
        blocks = nodes.groupBy("grp", shape.block())
        nodes = blocks.applyInArrow(hash_block, nodes.schema).checkpoint()
        levels.append(nodes)
    return levels


def _by_block(nodes: DataFrame, above: DataFrame, shape: _Shape):
    """Each block of nodes with the row of its parent."""
    return nodes.groupBy("grp", shape.block()).cogroup(
        above.groupBy("grp", F.col("at").alias("block")))


def _hand_down(levels: list[DataFrame], above: DataFrame, shape: _Shape) -> DataFrame:
    """Add the siblings on the way up (``path``) to the nodes of the lowest level.

    ``above`` has one row for each group: ``grp``, ``at`` (0), the ``path`` from there, and the roots.
    """
    def hand(key: tuple, nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree, up = shape.tree(nodes, key[1].as_py()), parent.slice(0, 1).to_pylist()[0]
        rows = [up | {"at": at, "path": tree.siblings(i) + up["path"]} for i, at in enumerate(nodes.column("at").to_pylist())]
        return pa.Table.from_pylist(rows, parent.schema)

    for nodes in reversed(levels[:-1]):
        above = _by_block(nodes, above, shape).applyInArrow(hand, above.schema).checkpoint()
    return above


def check_rows(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", arity: int = 2,
               received: dict[str, str] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and fold every row, as received, up to the root.

    ``columns`` are hashed in this order.  ``received`` names, for columns that were sent on, those
    that hold what arrived.  Returns one row per input row: the id, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof`` (its siblings on the way up), ``folded_root`` (the root with the row as received) and ``verified``.

    Nulls are values of their own, unlike empty texts; null ids and groups come first.  Rows that
    repeat an id are ordered by their digests.  ``block_levels`` bounds what a task holds.  A single row is its own root.  Other columns are ignored.
    """
    now = {c: (received or {}).get(c, c) for c in columns}
    leaf = row_digest([F.col(c) for c in columns])
    changed = [~F.col(c).eqNullSafe(F.col(n)) for c, n in now.items() if c != n]
    arrived = F.when(F.array_contains(F.array(*changed), True), row_digest([F.col(n) for n in now.values()])) if changed else F.lit(None)
    rows = docs.select(F.col(group_col).alias("grp"), F.col(id_col).alias("id"), leaf.alias("hash"), arrived.cast("string").alias("arrived"))
    rows = global_index(rows, ["id", "hash"], "at", partition_by=["grp"])

    shape = _Shape(arity, block_levels)
    levels = _climb(rows.select("grp", "at", "hash"), shape)
    subroots = levels[-1].select("grp", F.col("hash").alias("subroot"))
    # The groups' own nodes are the leaves of one more tree.
    ranked = global_index(subroots, ["grp"], "at").checkpoint()
    top = _climb(ranked.select(F.lit(0).alias("grp"), "at", F.col("subroot").alias("hash")), shape)
    root = top[-1].select("grp", "at", F.array().cast(_PATH).alias("path"), F.col("hash").alias("root"))
    paths = _hand_down(top, root, shape).select("at", "path", "root")
    above = ranked.join(paths, "at").select("grp", F.lit(0).cast("long").alias("at"), "path", "subroot", "root")
    return _fold(rows, _hand_down(levels[1:], above, shape), shape).withColumnRenamed("id", id_col)


def _fold(rows: DataFrame, above: DataFrame, shape: _Shape) -> DataFrame:
    """Fold each row through its block, then through what is above it."""
    def fold(key: tuple, rows: pa.Table, parent: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        tree, up = shape.tree(rows, key[1].as_py()), parent.to_pylist()[0]
        beyond = [(sha256("".join(step["left"]).encode()), step["right"]) for step in up["path"]]
        proofs, roots = [], []
        for at, (leaf, arrived) in enumerate(zip(rows.column("hash").to_pylist(), rows.column("arrived").to_pylist())):
            node = tree.fold(at, arrived or leaf)
            for before, right in beyond:
                node = _resume(before, node, right)
            roots.append(node)
            proofs.append([node for step in tree.siblings(at) + up["path"] for side in ("left", "right") for node in step[side]])
        n = len(roots)
        return pa.table({
            "id": rows.column("id"), "leaf": rows.column("hash"), "subroot": [up["subroot"]] * n, "root": [up["root"]] * n,
            "proof": pa.array(proofs, pa.list_(pa.string())), "folded_root": roots, "verified": [r == up["root"] for r in roots]})

    id_type = rows.schema["id"].dataType.simpleString()
    return _by_block(rows, above, shape).applyInArrow(fold, (
        f"id {id_type}, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"))
