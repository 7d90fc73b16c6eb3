"""SimHash near-duplicates, found with a Gray-order hierarchical index.

A text's fingerprint has a bit set if more than half of its shingles' hashes
have it set.  Fingerprints that differ in at most ``max_bits`` bits are linked,
and linked texts form a group.

Of ``max_bits + 1`` bands of bits, two linked fingerprints share at least one.
So each distinct fingerprint goes once per band to the task that holds its
band's value.  There the fingerprints are sorted by Gray rank, which puts
similar ones side by side, and every `FAN` neighbours become a node with the
bits they all share.  Two nodes whose shared bits already differ too much are
dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from examrank.llm.components import components
from examrank.session import stored

FAN = 8
PAIRS = 1 << 19  # node pairs compared at once
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower(text: Column) -> Column:
    """Text with A-Z in lower case; other letters stay."""
    return F.translate(text, _UPPER, _LOWER)


def text_words(text: Column) -> Column:
    """Words ``[^\\x20\\x09-\\x0D]+`` with A-Z in lower case; none for NULL."""
    words = F.split(lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.filter(words, lambda w: w != "")


def shingle_hashes(words: Column, size: int = 3) -> Column:
    """XXH64 (seed 42) of all runs of ``size`` words, joined by spaces.

    Fewer words are one shingle; no words have none."""
    return (F.when(F.size(words) == 0, F.expr("cast(array() as array<bigint>)"))
            .when(F.size(words) < size, F.array(F.xxhash64(F.array_join(words, " "))))
            .otherwise(F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(
                F.concat_ws(" ", *[F.get(words, i + k) for k in range(size)])))))


@F.arrow_udf(LongType())
def majority(hashes: pa.Array) -> pa.Array:
    """Per row, the bits that more than half of its hashes have; 0 without hashes."""
    ends = np.asarray(hashes.offsets).astype(np.int64)
    bits = np.asarray(hashes.values).view(np.uint64)
    sizes = np.diff(ends)
    full = sizes > 0
    out = np.zeros(len(sizes), np.uint64)
    for first in range(0, len(sizes), 512):  # rows at once, to keep the unpacked bits small
        rows = np.flatnonzero(full[first:first + 512]) + first
        if len(rows):
            low, high = ends[rows[0]], ends[rows[-1] + 1]
            part, starts = bits[low:high], ends[rows] - low
            for bit in range(64):
                ones = np.add.reduceat((part >> np.uint64(bit)) & np.uint64(1), starts)
                out[rows] |= (2 * ones > sizes[rows].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return pa.array(out.view(np.int64))


def gray_rank(code: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code ^ (code >> np.uint64(shift))
    return code


def _join_labels(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the groups of a[i] and b[i]; ``parent`` names each group's smallest member."""
    while True:
        x, y = parent[a], parent[b]
        if not (apart := x != y).any():
            return parent
        x, y = x[apart], y[apart]
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def groups_within(codes: np.ndarray, max_bits: int, same: np.uint64) -> np.ndarray:
    """For sorted ``codes``: the smallest position in each one's group.

    Linked are codes that agree in the bits of ``same`` and differ in at most
    ``max_bits`` others."""
    n = len(codes)
    parent = np.arange(n)
    if n < 2:
        return parent
    far = lambda d: (np.bitwise_count(d) > max_bits) | ((d & same) != 0)
    near = np.flatnonzero(~far(codes[1:] ^ codes[:-1]))
    parent = _join_labels(parent, near, near + 1)
    levels = [(codes, np.full(n, ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        bits, shared = (np.append(x, np.repeat(x[-1], -len(x) % FAN)).reshape(-1, FAN) for x in levels[-1])
        common = np.bitwise_and.reduce(shared, 1) & ~np.bitwise_or.reduce(bits ^ bits[:, :1], 1)
        levels.append((bits[:, 0] & common, common))
    step = np.arange(FAN)
    work = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS // FAN ** 2:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        level -= 1
        bits, shared = levels[level]
        x = np.repeat((a[:, None] * FAN + step), FAN, 1).ravel()
        y = np.tile((b[:, None] * FAN + step), (1, FAN)).ravel()
        ok = (x <= y) & (y < len(bits))
        x, y = x[ok], y[ok]
        ok = ~far((bits[x] ^ bits[y]) & shared[x] & shared[y])
        # Leave out pairs of nodes that lie in one and the same group.
        width = FAN ** level
        last = np.minimum((np.stack([x, y]) + 1) * width, n) - 1
        if level == 0:
            ok &= parent[x] != parent[y]
            parent = _join_labels(parent, x[ok], y[ok])
        else:
            steady = np.append(0, np.cumsum(parent[1:] != parent[:-1]))
            one = (steady[x * width] == steady[last[0]]) & (steady[y * width] == steady[last[1]])
            ok &= ~(one & (parent[x * width] == parent[y * width]))
            if ok.any():
                work.append((level, x[ok], y[ok]))
    return parent


def _link(max_bits: int):
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.asarray(b["band"]), np.asarray(b["code"]).view(np.uint64)) for b in batches if b.num_rows]
        if not parts:
            return
        bands, codes = (np.concatenate(x) for x in zip(*parts))
        for band in np.unique(bands):
            low, high = edges[band], edges[band + 1]
            turn = lambda x, by: x if by % 64 == 0 else (x << np.uint64(by % 64)) | (x >> np.uint64(64 - by % 64))
            mine = turn(codes[bands == band], 64 - high)  # the band's bits come first
            mine = mine[np.argsort(gray_rank(mine), kind="stable")]
            same = ~np.uint64(0) << np.uint64(64 - (high - low)) if high - low < 64 else ~np.uint64(0)
            root = groups_within(mine, max_bits, same)
            linked = np.flatnonzero(root != np.arange(len(root)))
            a, b = turn(mine[linked], high), turn(mine[root[linked]], high)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
    return link


def fingerprint_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct ``code`` values within ``max_bits`` bits into groups.

    Each group found in a band is given as links to one of its members, not as
    all pairs; groups of different bands meet where they share a member."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    part = [F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("code", edges[i]).bitwiseAND(
        F.lit((1 << (edges[i + 1] - edges[i])) - 1 if max_bits else -1)).alias("value")) for i in range(max_bits + 1)]
    rows = codes.select("code", F.inline(F.array(*part))).repartition("band", "value").select("band", "code")
    return rows.mapInArrow(_link(max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) for every row; other columns are left out.

    ``component_id`` is the smallest id of the row's group.  Texts without
    words share the fingerprint 0 and are linked like any other.  Rows without
    an id get the component of their group, which is NULL if no row has one."""
    rows = docs.select(F.col(id_col), text_words(F.col(text)).alias("words"))
    rows = rows.select(id_col, shingle_hashes(F.col("words"), size).alias("hashes"))
    rows = stored(rows.select(id_col, majority("hashes").alias("fingerprint")))
    codes = stored(rows.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("first")))
    roots = components(fingerprint_links(codes, max_bits))
    groups = codes.join(roots, codes.code == roots.node, "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    first = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(first, "root").select(F.col("code").alias("fingerprint"), "component_id")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id.

    Of rows that share that id one stays.  Rows without an id can't be named
    as members of a group, so they all stay."""
    near = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text, size, max_bits)
    keep = stored(near.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_keep")).distinct())
    # A merge join at every size: the ids may be too many to broadcast, and texts move once.
    kept = docs.join(keep.hint("merge"), docs[id_col] == keep["_keep"], "left_semi")
    one = Window.partitionBy(id_col).orderBy(id_col)
    kept = kept.withColumn("_copy", F.row_number().over(one)).where("_copy = 1").drop("_copy")
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
