"""Merkle manifest of a dataset, with a persistent version of the tree for every changed row.

Every row is a leaf.  In each group the leaves stand in order, and every 16
neighbours become a node, until one is left.  The groups' roots, in the order of
the groups, are joined to the root of the dataset in the same way.

A changed leaf makes a new version of the tree.  The version copies only the
nodes above the leaf and shares all others.  Leaves lie in aligned blocks of
16^3.  The task that holds a block copies the nodes inside it.  The nodes above
a block form a tree of the same kind, 16^3 times smaller, whose siblings are
handed down to the block; they continue each of its versions up to the root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examrank.llm.ordered import in_order
from examrank.session import stored

RUN = 16
LEVELS = 3
BLOCK = RUN ** LEVELS

# The nodes left and right of one on a level, joined; one entry per level, from the leaves up.
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values: each ``-`` if NULL, else its UTF-8 length, ``:`` and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes: list[str], size: int) -> list[list[str]]:
    """Levels of a block of a tree with ``size`` leaves in all: the nodes given, then those above them."""
    levels = [nodes]
    while len(levels) <= LEVELS and (size > BLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    """The path of leaf ``at`` up through its block."""
    path = []
    for nodes in levels[:-1]:
        first = at - at % RUN
        path.append({"left": "".join(nodes[first:at]), "right": "".join(nodes[at + 1:first + RUN])})
        at //= RUN
    return path


def copies(leaf: str, path: list[dict[str, str]]) -> list[str]:
    """The nodes that a version with this leaf copies, up to its root."""
    made = []
    for level in path:
        leaf = _hash(level["left"] + leaf + level["right"])
        made.append(leaf)
    return made


def _block() -> Column:
    return F.floor(F.col("at") / BLOCK).alias("block")


def _in_order(rows: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    rows = rows.sort_by("at")
    return rows, grow(rows["leaf"].to_pylist(), rows["size"][0].as_py())


def _top(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows, levels = _in_order(rows)
    return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "leaf": levels[-1], "size": [-(-rows["size"][0].as_py() // BLOCK)]})


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, at, leaf, size), the roots of their blocks, those of these nodes' blocks, and so on to one per tree."""
    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        grouped = tiers[-1].select("tree", "at", "leaf", "size").groupBy("tree", _block())
        tiers.append(stored(grouped.applyInArrow(_top, "tree long, at long, leaf string, size long")))
    return tiers


def _hand_down(key: tuple[pa.Scalar, ...], rows: pa.Table, above: pa.Table) -> pa.Table:
    """The path of every node of a block up to the dataset's root."""
    rows, levels = _in_order(rows)
    path = above["path"][0].as_py()
    return pa.table({"tree": rows["tree"], "at": rows["at"],
                     "path": pa.array([siblings(levels, i) + path for i in range(rows.num_rows)], _ARROW_PATH)})


_ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def _with(rows: DataFrame, above: DataFrame):
    """Blocks of ``rows`` beside the path above each."""
    return rows.groupBy("tree", _block()).cogroup(above.groupBy("tree", F.col("at").alias("block")))


def _paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, at, path) of the nodes of the lowest of ``tiers``; ``above`` has the paths of the trees' roots."""
    for nodes in reversed(tiers[:-1]):
        above = _with(nodes.select("tree", "at", "leaf", "size"), above).applyInArrow(_hand_down, f"tree long, at long, path {_PATH}")
    return above


def _versions(key: tuple[pa.Scalar, ...], rows: pa.Table, above: pa.Table) -> pa.Table:
    rows, levels = _in_order(rows)
    path = above["path"][0].as_py()
    shared = "".join(level["left"] + level["right"] for level in path)
    proofs, made, folded = [], [], []
    for i, (leaf, changed) in enumerate(zip(rows["leaf"].to_pylist(), rows["changed"].to_pylist())):
        own = siblings(levels, i)
        proofs.append(_hash("".join(level["left"] + level["right"] for level in own) + shared))
        made.append(copies(changed or leaf, own + path))
        folded.append([changed or leaf, *made[-1]][-1])
    return pa.table([rows["id"], rows["leaf"], rows["subroot"], pa.array(proofs), pa.array(made, pa.list_(pa.string())), pa.array(folded)],
                    ["id", "leaf", "subroot", "proof", "copies", "folded"])


def manifest(rows: DataFrame, leaf: Column, changed: Column, id_col: str = "doc_id", group: str = "source") -> DataFrame:
    """One row per row of ``rows``: its place in the tree, and the version that its change makes.

    ``leaf`` is the digest of a row, ``changed`` that of the changed row, NULL
    where nothing changed.  Columns: ``id_col``, ``leaf``, ``subroot`` (of the
    group), ``root`` (of the dataset), ``proof_sha256`` (digest of all siblings on
    the way to the root, from the leaf up, left to right), ``copies`` (the nodes
    that the version copies, from the leaf up), ``folded_root`` (the version's
    root) and ``verified`` (is it the dataset's?).

    Leaves are ordered by id, then digest.  NULL ids come first; a NULL group is
    one of its own and comes first.  Repeated rows are leaves of their own.
    Other columns are left out, and an empty table gives no rows."""
    leaves = stored(rows.select(F.col(group).cast("string").alias("group"), F.col(id_col).alias("id"), leaf.alias("leaf"), changed.alias("changed")))
    leaves = in_order(leaves, "group", "id", "leaf")
    # A group's first row number serves as its key; it rises in the order of the groups.
    groups = leaves.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    groups = stored(groups.withColumnRenamed("group", "_group"))
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("_group"))).withColumn("at", F.col("at") - F.col("tree")).drop("group", "_group")
    tiers = _tiers(leaves)
    tops = in_order(tiers[-1].select(F.col("tree").alias("name"), "leaf"), "name")
    tops = stored(tops.select(F.lit(0).cast("long").alias("tree"), "at", "leaf", F.lit(groups.count()).cast("long").alias("size"), "name"))
    upper = _tiers(tops)
    root = F.lit(next((r.leaf for r in upper[-1].collect()), None))  # one row, or none
    start = upper[-1].select("tree", "at", F.expr(f"cast(array() as {_PATH})").alias("path"))
    of_groups = _paths(upper, start).select("at", "path").join(tops.select("at", "name"), "at")
    above = _paths(tiers[1:], of_groups.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path"))
    leaves = leaves.join(tiers[-1].select("tree", F.col("leaf").alias("subroot")), "tree")
    id_type = leaves.schema["id"].dataType.simpleString()
    found = _with(leaves, above).applyInArrow(
        _versions, f"id {id_type}, leaf string, subroot string, proof string, copies array<string>, folded string")
    return found.select(F.col("id").alias(id_col), "leaf", "subroot", root.alias("root"), F.col("proof").alias("proof_sha256"), "copies",
                        F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))
