"""Document fingerprints: a Merkle tree over pieces, paragraphs and sections.

A paragraph is a line.  Its leaves are pieces of at most `PIECE` code points,
so an edit inside a long paragraph is located too.  A section ends after a
paragraph whose own hash says so (one in four on average); an inserted
paragraph therefore changes one section and leaves the later ones alone.  Each
node is the SHA-256 of its children's hashes, so equal roots mean equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 64


def _node(level: str, children: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), children), 256)


def leaves(text: Column) -> Column:
    """array<array<string>>: per paragraph the hashes of its pieces."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.transform(
        F.regexp_extract_all(p, F.lit(f"(?s).{{1,{PIECE}}}"), 0), lambda x: F.sha2(x, 256)))


def paragraphs(pieces: Column) -> Column:
    return F.transform(pieces, lambda x: _node("paragraph", F.array_join(x, "")))


def sections(hashes: Column) -> Column:
    ended = F.array_join(F.transform(hashes, lambda h: F.concat(
        h, F.when(F.substring(h, -1, 1) < "4", F.lit(" ")).otherwise(F.lit("")))), "")
    return F.transform(F.split(F.rtrim(ended), " "), lambda s: _node("section", s))


def add_tree(df, text: str, to: str):
    """``df`` with a column ``to``: struct<root, sections, paragraphs, pieces>.

    NULL text counts as empty, and an empty text has one empty paragraph.  A
    column already named ``to`` is replaced; rows and other columns stay."""
    step = f"_{to}_"
    return (df.withColumn(f"{step}l", leaves(F.col(text)))
              .withColumn(f"{step}p", paragraphs(F.col(f"{step}l")))
              .withColumn(f"{step}s", sections(F.col(f"{step}p")))
              .withColumn(to, F.struct(
                  _node("root", F.array_join(f"{step}s", "")).alias("root"), F.col(f"{step}s").alias("sections"),
                  F.col(f"{step}p").alias("paragraphs"), F.flatten(f"{step}l").alias("pieces")))
              .drop(f"{step}l", f"{step}p", f"{step}s"))


def nodes(tree: Column) -> Column:
    """All distinct nodes of a tree, each hash shortened to 8 bytes."""
    every = F.concat(F.array(tree["root"]), tree["sections"], tree["paragraphs"], tree["pieces"])
    return F.array_distinct(F.transform(every, lambda h: F.xxhash64(h)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two trees' `nodes`, 0 to 1; it is 1 only if the texts are equal."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 1) of the new tree's paragraphs that the old tree lacks."""
    known = F.transform(new["paragraphs"], lambda h, i: F.when(~F.array_contains(old["paragraphs"], h), i + 1))
    return F.when(old["root"] == new["root"], F.expr("cast(array() as array<int>)")).otherwise(F.array_compact(known))
