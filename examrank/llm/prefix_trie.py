"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns.  It is named after its smallest
member, the conversation that starts with it, and its depth.

Sums over subtrees come from an Euler tour.  Every node has an arc that enters
it and one that leaves it.  Written as a table with one row per child and one
closing row per node, sorted by parent, the arcs get numbers that link them: after
entering a node comes the first row of its own list; after leaving it, the row
after its entry in its parent's list.  The tour is ranked by contraction: again
and again, arcs that drew a smaller number than both neighbours are taken out,
about a third of them, until few are left; then all are put back in turn.  A
subtree's sum is the difference of the running sums at its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examrank.llm.ordered import in_order
from examrank.session import stored

FEW = 1 << 16    # arcs ranked in one task
CHUNK = 1 << 12  # ids joined to one text before a digest


def running_sums(arcs: DataFrame, values: tuple[str, ...], few: int = FEW) -> DataFrame:
    """(arc, values): for each row of a linked list, the sums from it to the list's end.

    ``arcs`` has ``arc``, ``next`` (NULL for the last) and the values."""
    before = arcs.where("next is not null").select(F.col("next").alias("arc"), F.col("arc").alias("prev"))
    arcs = stored(arcs.join(before, "arc", "left").select("arc", "prev", "next", *values))
    removed = []
    while arcs.count() > few:
        draw = lambda c: F.xxhash64(c, F.lit(len(removed)))
        out = F.coalesce((draw("arc") < draw("prev")) & (draw("arc") < draw("next")) & F.col("prev").isNotNull() & F.col("next").isNotNull(), F.lit(False))
        drawn = stored(arcs.withColumn("out", out))
        gone = drawn.where("out").drop("out")
        removed.append(gone)
        none = F.lit(None).cast("long")
        rows = drawn.where("not out").select("arc", "prev", "next", none.alias("new_prev"), none.alias("new_next"), *values)
        rows = rows.unionByName(gone.select(F.col("prev").alias("arc"), none.alias("prev"), none.alias("next"), none.alias("new_prev"), F.col("next").alias("new_next"), *values))
        rows = rows.unionByName(gone.select(F.col("next").alias("arc"), none.alias("prev"), none.alias("next"), F.col("prev").alias("new_prev"), none.alias("new_next"),
                                            *[F.lit(0).cast("long").alias(v) for v in values]))
        rows = rows.groupBy("arc").agg(*[F.max(c).alias(c) for c in ("prev", "next", "new_prev", "new_next")], *[F.sum(v).alias(v) for v in values])
        arcs = stored(rows.select("arc", F.coalesce("new_prev", "prev").alias("prev"), F.coalesce("new_next", "next").alias("next"), *values))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {r["arc"]: r for b in batches for r in b.to_pylist()}
        at = next((a for a, r in rows.items() if r["next"] is None), None)
        total = dict.fromkeys(values, 0)
        while at is not None:
            row = rows[at]
            for v in values:
                row[v] = total[v] = total[v] + row[v]
            at = row["prev"]
        yield pa.RecordBatch.from_pylist([{c: r[c] for c in ("arc", *values)} for r in rows.values()], schema)
    schema = pa.schema([(c, pa.int64()) for c in ("arc", *values)])
    sums = stored(arcs.repartition(1).mapInArrow(walk, ", ".join(f"{c} long" for c in ("arc", *values))))
    for gone in reversed(removed):
        after = sums.select(F.col("arc").alias("next"), *[F.col(v).alias(f"after_{v}") for v in values])
        back = gone.join(after, "next").select("arc", *[(F.col(v) + F.col(f"after_{v}")).alias(v) for v in values])
        sums = stored(sums.unionByName(back))
    return sums


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each key's texts, joined by commas; the rows come sorted by key."""
    key, state = None, None
    for batch in batches:
        done = []
        for *new, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if new != key:
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = new, hashlib.sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, state.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["depth", "a", "b", "ends"])


def members_digest(ends: DataFrame) -> DataFrame:
    """``ends`` (depth, a, b, conv_id) with one row per (depth, a, b): the digest of its ids in ascending order.

    Sorted ids are joined to texts in many tasks; only these texts meet in one, row by row."""
    ends = in_order(ends, "depth", "a", "b", "conv_id")
    texts = ends.groupBy("depth", "a", "b", F.floor(F.col("at") / CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    texts = texts.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "chunk").select("depth", "a", "b", "ids")
    return texts.mapInArrow(_digests, "depth int, a long, b long, ends string")


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "depth", "role", "text")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, bytes, ends) of every conversation's prefixes, the empty one included.

    Two 64-bit hashes a and b name a prefix, up_a and up_b the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.withColumn("depth", F.row_number().over(order)).withColumn("ends", F.lead("conv_id").over(order).isNull())
    rows = rows.select("conv_id", "turn", "role", "text", "depth", "ends", _turn_hash(1).alias("own_a"), _turn_hash(2).alias("own_b"),
                       F.octet_length("text").cast("long").alias("bytes"))
    rows = rows.withColumns({"a": F.bit_xor("own_a").over(upto), "b": F.bit_xor("own_b").over(upto)})
    zero = F.lit(0).cast("long")
    rows = rows.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                       F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "bytes", "ends")
    some = turns.select("conv_id").distinct().withColumn("ends", F.lit(False))
    roots = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct().join(some, "conv_id", "left")
    return rows.unionByName(roots.select("conv_id", F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), F.lit(None).cast("long").alias("up_a"),
                                         F.lit(None).cast("long").alias("up_b"), zero.alias("bytes"), F.col("ends").isNull().alias("ends")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, few: int = FEW) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Columns, counts as long: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included),
    ``saved_tokens`` (over its subtree, the UTF-8 bytes of each node's last text
    that need not be repeated for its other members), ``ends_sha256`` (digest of
    the ids of the conversations that end here, ascending, with commas between),
    and ``first`` and ``last``, the node's places in the tour.

    Turns are ordered by turn (NULL first), then role and text.  NULL roles and
    texts count as empty; repeated rows are turns of their own.  Rows without a
    conv_id belong to no conversation.  ``conversations`` may name more of them,
    without turns.  Other columns are ignored; without conversations there are no rows."""
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    named = "conv_id is not null"
    turns = turns.where(named).select(F.col("conv_id").cast("long"), "turn", blank("role"), blank("text"))
    conversations = turns if conversations is None else conversations.where(named).select(F.col("conv_id").cast("long"))
    rows = stored(prefixes(turns, conversations))
    key = ["depth", "a", "b"]
    nodes = stored(rows.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("up_a").alias("up_a"),
                                          F.max("up_b").alias("up_b"), F.max("bytes").alias("bytes")))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "up_a", "up_b"], "left").join(members_digest(rows.where("ends").select(*key, "conv_id")), key, "left")
    nodes = stored(nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saves"), "ends"))

    # Lists of children, each closed by a row without a child; a list is named after its parent.
    child = nodes.select((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("parent"), F.col("conv_id").alias("child"))
    rows = in_order(child.unionByName(nodes.select("depth", F.col("conv_id").alias("parent"), F.lit(None).cast("long").alias("child"))),
                    "depth", "parent", F.asc_nulls_last("child"), to="arc")
    entries = rows.where("child is not null").select((F.col("depth") + 1).alias("depth"), F.col("child").alias("conv_id"), F.col("arc").alias("enter"))
    lists = rows.where("depth >= 0").groupBy("depth", F.col("parent").alias("conv_id")).agg(F.min("arc").alias("first"), F.max("arc").alias("leave"))
    nodes = stored(nodes.join(entries, ["depth", "conv_id"]).join(lists, ["depth", "conv_id"]))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    arcs = nodes.select(F.col("enter").alias("arc"), F.col("first").alias("next"), one.alias("steps"),
                        (F.col("first") == F.col("leave")).cast("long").alias("leaves"), F.col("saves").alias("saved"))
    arcs = arcs.unionByName(nodes.select(F.col("leave").alias("arc"), F.when(F.col("depth") > 0, F.col("enter") + 1).alias("next"), one.alias("steps"),
                                         zero.alias("leaves"), zero.alias("saved")))
    sums = running_sums(arcs, ("steps", "leaves", "saved"), few)
    at = lambda end: sums.select(F.col("arc").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("steps", "leaves", "saved")])
    length = F.lit(2 * nodes.count())
    found = nodes.join(at("enter"), "enter").join(at("leave"), "leave")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", (F.col("leave") - F.col("first")).alias("n_children"),
        (F.col("enter_leaves") - F.col("leave_leaves")).alias("n_leaves"), (F.col("enter_saved") - F.col("leave_saved")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        (length - F.col("enter_steps")).alias("first"), (length - F.col("leave_steps")).alias("last"))
