"""Packing, dataset manifests and prefix tries against plain Python."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from examrank.llm import manifest, packing, prefix_trie
from examrank.llm.ordered import in_order


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_in_order_numbers_the_whole_table(spark):
    rows = spark.range(1000).selectExpr("(id * 7919) % 1000 as x", "id % 3 as g").repartition(7)
    got = [(r.g, r.x) for r in in_order(rows, "g", "x").orderBy("at").collect()]
    assert got == sorted(got)
    assert sorted(r.at for r in in_order(rows, "g", "x").collect()) == list(range(1000))


# --- packing ---

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(texts):
    t = Tokenizer.from_file(TOKENIZER)
    t.encode_special_tokens = True
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)]


def test_word_ids_are_those_of_the_library():
    rng = random.Random(3)
    bits = ["a", "'s", "'", " ", "\n", "\t", "É", "Σ", "ΣΑΣ", "İ", "\x1c", "\x85", " ", "23", "<|endoftext|>", "</w>", "!?", "世界", "😀", "ﬁ", "\x00",
            "́", "क्षि", "_", "word" * 30]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    found = packing.read_encoder(TOKENIZER).encode([None, *texts])
    assert found[0] == b""
    assert [np.frombuffer(x, "<u4").tolist() for x in found[1:]] == library_ids(texts)


@pytest.mark.parametrize("size", [16, 4096])
def test_packing_keeps_every_token_without_padding(spark, size):
    rng = random.Random(5)
    texts = [" ".join("ab" for _ in range(int(rng.lognormvariate(3, 1.5)))) for _ in range(400)] + ["x " * 9000, "", None, "x", "x"]
    rows = [(i % 390, t, "other") for i, t in enumerate(texts)]  # some ids are repeated
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").coalesce(3)
    pieces = packing.pack(docs, packing.read_encoder(TOKENIZER), end=2, size=size).collect()
    sequences, by_doc = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_doc.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == size or end < size and end & (end - 1) == 0
    want = {}
    for (doc, _, _), ids in zip(rows, library_ids([t or "" for t in texts])):
        want.setdefault((doc, len(ids) + 1), []).append([*ids, 2])
    assert {k: sum(map(len, v)) for k, v in want.items()} == {k: sum(len(x) // 4 for _, x in v) for k, v in by_doc.items()}
    for key, all_ids in want.items():
        if len(all_ids) == 1:
            assert np.frombuffer(b"".join(x for _, x in sorted(by_doc[key])), "<u4").tolist() == all_ids[0]


def test_sequences_cost_about_the_same():
    rng = random.Random(1)
    parts = [(i, 0, 1 + int(rng.lognormvariate(5, 1))) for i in range(3000)]
    pieces, left, n = packing.pack_block(parts, 4096, 1024, last=False)
    cost = np.zeros(n)
    for _, _, length, at, _ in pieces:
        cost[at] += length + length ** 2 / 6144
    assert sum(p[2] for p in left) < 4096
    long = {at for _, _, length, at, _ in pieces if length > 1024}  # one long piece costs more than many short ones
    short = np.delete(cost, list(long))
    assert short.max() < 1.05 * short.min()
    assert len(pieces) < 1.2 * len(parts)


# --- manifest ---

def plain_manifest(rows):
    """(id, leaf, subroot, root, proof, folded root) of rows (id, source, leaf, changed leaf)."""
    def up(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
        return levels

    def climb(levels, at, leaf):
        beside = ""
        for nodes in levels[:-1]:
            first = at // 16 * 16
            run = nodes[first:first + 16]
            beside += "".join(run[:at - first] + run[at - first + 1:])
            run[at - first] = leaf
            leaf, at = sha("".join(run)), at // 16
        return beside, leaf
    low = lambda v: (v is not None, v if isinstance(v, int) or v is None else v.encode())
    groups = {}
    for r in sorted(rows, key=lambda r: (low(r[1]), low(r[0]), r[2])):
        groups.setdefault(r[1], []).append(r)
    trees = [up([r[2] for r in g]) for g in groups.values()]
    top = up([t[-1][0] for t in trees])
    for g, (tree, members) in enumerate(zip(trees, groups.values())):
        for i, (name, _, leaf, changed) in enumerate(members):
            beside, sub = climb(tree, i, changed or leaf)
            above, folded = climb(top, g, sub)
            yield name, leaf, tree[-1][0], top[-1][0], sha(beside + above), folded


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5000, "b": 17, None: 1, "é": 16, "z": 0}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_is_that_of_plain_python(spark, monkeypatch, sizes):
    rows = [(i, s, sha(f"{s}{i}"), sha(f"x{i}") if i % 3 == 0 else None) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("n"), None), (0, "a", sha("twice"), None), (0, "a", sha("twice"), None)] if len(sizes) > 1 else []
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, source string, l string, c string, leaf string").repartition(5)
    got = manifest.manifest(docs, docs.l, docs.c).collect()
    assert sorted(map(str, ((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got))) == sorted(map(str, plain_manifest(rows)))
    changed = {r[2] for r in rows if r[3]}
    assert all(r.verified == (r.leaf not in changed) for r in got)


def test_row_digest_tells_null_from_text(spark):
    row = spark.sql("select 12L as a, cast(null as string) as b, 'é-' as c")
    assert row.select(manifest.row_digest("a", "b", "c")).first()[0] == sha("2:12-3:é-")


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.manifest(docs, manifest.row_digest("text"), manifest.row_digest("text")).count() == 0


# --- prefix trie ---

def plain_trie(convs):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def sums(node):
        below = [sums(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        return sum(x for x, _ in below) or 1, own + sum(y for _, y in below)
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        yield (min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children.get(node, [])), *sums(node), sha(ends))


@pytest.mark.parametrize("few", [4, 1 << 16])
def test_trie_is_that_of_plain_python(spark, few):
    rng = random.Random(8)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["é", "", "hello"])) for _ in range(rng.randint(0, 6))] for c in range(3, 160)}
    convs |= {c: [("user", "same"), ("assistant", "same")] for c in range(1000, 1100)}
    rows = [(c, i or None, r or None, t or None, 1) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", 1)], "conv_id long, turn int, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, few).collect()
    assert sorted(map(str, (tuple(r)[:8] for r in got))) == sorted(map(str, plain_trie(convs)))
    # The tour passes every node twice, and a subtree lies between its root's two places.
    assert sorted(x for r in got for x in (r.first, r.last)) == list(range(2 * len(got)))
    assert all(r.last - r.first == 1 for r in got if r.n_children == 0)


def test_trie_without_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
