"""Fitted and hashed operators against plain statements of their rules.  All texts are made up."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from examrank.llm import language_id, merkle, mixing, quality


def test_phrases_are_the_longest_matches():
    rnd = random.Random(5)
    words = {"x": ["kala", "kalas", "la", "sika", "aaa"], "y": ["tor", "rotor", "to", "orto", "ééé"]}
    samples = {lang: [" ".join(rnd.choices(w, k=40)) for _ in range(3)] for lang, w in words.items()}
    model = language_id.CrossParser(samples, 500)
    texts = ["", "a", "?", "жж kalas жtor", "kala" * 700, *(" ".join(rnd.choices(words["x"] + words["y"], k=n)) for n in (1, 9, 400))]

    def coded(text):
        return "".join(map(chr, model.symbol[language_id.letters(text)]))

    found, _ = model.phrases(texts)
    for lang, counts in zip(model.languages, found):
        known = "".join(map(chr, model.symbol[np.concatenate([language_id.letters(t) for t in samples[lang]])[:500]]))
        for text, count in zip(texts, counts):
            symbols, want = coded(text), 0
            for piece in (symbols[i:i + language_id.PIECE] for i in range(0, len(symbols), language_id.PIECE)):
                phrase, want = "", want + 1
                for c in piece:
                    if phrase + c in known:
                        phrase += c
                    else:
                        phrase, want = c if c in known else "", want + 1
            assert count == want, (lang, text[:20])


def test_votes_are_those_of_the_nearest_vectors():
    rng = np.random.default_rng(2)
    terms = rng.random((60, 30)).astype(np.float32)
    labels = np.arange(60) % 3 == 0
    model = quality.NeighbourVote(terms[:50], labels[:50], 8, 5)
    for row, score in zip(terms[50:], model.scores(terms[50:])):
        own = row @ model.axes
        near = sorted(((own @ v / np.linalg.norm(own), label) for v, label in zip(model.vectors, labels)), reverse=True)[:5]
        votes = [(max(0.0, float(s)) ** 8, label) for s, label in near]
        assert math.isclose(score, sum(w for w, label in votes if label) / sum(w for w, _ in votes), rel_tol=1e-3)


def test_trees_and_likeness_follow_from_plain_hashes(spark):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    def tree(text):
        pieces = [[digest(p[i:i + merkle.PIECE]) for i in range(0, len(p), merkle.PIECE)] for p in (text or "").split("\n")]
        paragraphs = [digest("paragraph" + "".join(p)) for p in pieces]
        sections, own = [], ""
        for h in paragraphs:
            own += h
            if h[-1] < "4":
                sections, own = [*sections, own], ""
        sections = [digest("section" + s) for s in [*sections, own] if s]
        root = digest("root" + "".join(sections))
        return root, {root, *sections, *paragraphs, *(h for p in pieces for h in p)}

    rnd = random.Random(3)
    lines = ["é" * 64, "", "a" * 65, *(f"line {i} " * rnd.randint(1, 20) for i in range(30))]
    texts = [None, "", "\n", *("\n".join(rnd.choices(lines, k=n)) for n in (1, 5, 40, 40))]
    pairs = [(a, b) for a in texts for b in texts]
    rows = merkle.add_tree(merkle.add_tree(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    rows = rows.select("a", "b", "x.root", merkle.likeness(merkle.nodes(F.col("x")), merkle.nodes(F.col("y"))).alias("likeness"))
    for r in rows.collect():
        (root, one), (_, other) = tree(r.a), tree(r.b)
        assert r.root == root and math.isclose(r.likeness, len(one & other) / len(one | other))


@pytest.mark.parametrize("entropy", [0.7, 0.95])
def test_the_exponent_is_the_highest_that_meets_the_entropy(spark, entropy):
    tokens = {"a": 90_000, "b": 9_000, "c": 100, "d": 100}
    got = {r.source: r for r in mixing.source_weights(spark.createDataFrame([*tokens.items(), ("none", 0)], "source string, tokens long"),
                                                      max_repeats=None, entropy=entropy).collect()}

    def weights(t):
        parts = {s: n ** t for s, n in tokens.items()}
        return {s: x / sum(parts.values()) for s, x in parts.items()}
    best = max(t / 10_000 for t in range(10_001) if -sum(w * math.log(w) for w in weights(t / 10_000).values()) >= entropy * math.log(4))
    assert got["none"].weight == 0 and abs(got["a"].exponent - best) <= 1e-4
    assert all(math.isclose(got[s].weight, w, abs_tol=1e-3) for s, w in weights(best).items())
