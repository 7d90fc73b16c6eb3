"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text is built.  A text is
parsed from left to right into the longest phrases that occur in that text;
the language that needs the fewest phrases, weighted by the bits a phrase
costs, explains the text best.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examrank.llm.words import text_bytes

LETTERS = 64       # symbols of an automaton: the most frequent letters, one for all others, one for the gaps between words
PIECE = 1024       # symbols parsed in one go; a phrase ends where a piece does
TEXTS = 1 << 22    # bytes of text parsed side by side
UNKNOWN = "und"

# Letters are 2 and marks 1; no letter lies beyond the end of the table.
_KIND = np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(i))[0], 0) for i in range(0x34000)], np.uint8)


def letters(text: str) -> np.ndarray:
    """Code points of the letters and marks of the lower-cased text, with 0 for each gap between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < len(_KIND), codes, 0)
    codes = np.where(_KIND[codes] > 0, codes, 0)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return codes[keep]


def suffix_automaton(symbols: np.ndarray, size: int) -> np.ndarray:
    """Transitions (state, symbol) -> state of the automaton of all substrings; 0 is the start and "none"."""
    follow, link, longest = [{}], [-1], [0]
    last = 0
    for c in symbols.tolist():
        new = len(follow)
        follow.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                link.append(link[q])
                longest.append(longest[p] + 1)
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(follow), size), np.int32)
    for state, row in enumerate(follow):
        if row:
            table[state, list(row)] = list(row.values())
    return table


class CrossParser:
    """Fitted languages: an alphabet and one automaton per language."""

    def __init__(self, samples: dict[str, list[str]], max_symbols: int):
        self.languages = sorted(samples)
        texts = {lang: np.concatenate([letters(t) for t in samples[lang]])[:max_symbols] for lang in self.languages}
        counts = Counter()
        for x in texts.values():
            counts.update(dict(zip(*(y.tolist() for y in np.unique(x[x > 0], return_counts=True)))))
        common = sorted(counts, key=lambda c: (-counts[c], c))[:LETTERS - 2]
        self.symbol = np.minimum(_KIND, 1)
        self.symbol[common] = np.arange(len(common)) + 2
        # All automata in one table; each language's states follow those of the one before.
        starts, tables = [], []
        for lang in self.languages:
            starts.append(sum(map(len, tables)))
            tables.append(suffix_automaton(self.symbol[texts[lang]], LETTERS))
            tables[-1][tables[-1] == 0] = -1 - starts[-1]
            tables[-1] += np.int32(starts[-1])
        self.start = np.array(starts, np.int32)[:, None]
        self.table = np.concatenate(tables).ravel() if tables else None
        self.cost = np.array([np.log(max(2, len(texts[lang]))) for lang in self.languages])

    def phrases(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases (language, text) and letters per text."""
        points = [letters(t or "") for t in texts]
        coded = [self.symbol[x] for x in points]
        sizes = np.array([len(c) for c in coded])
        n_letters = np.array([np.count_nonzero(_KIND[x] == 2) for x in points])
        data = np.concatenate([*coded, np.zeros(1, np.uint8)])
        pieces = -(-sizes // PIECE)
        row = np.repeat(np.arange(len(texts)), pieces)
        within = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(np.cumsum(sizes) - sizes, pieces) + within * PIECE
        size = np.minimum(PIECE, sizes[row] - within * PIECE)
        order = np.argsort(-size, kind="stable")
        row, at, size = row[order], at[order], size[order]
        open_at = len(size) - np.searchsorted(size[::-1], np.arange(PIECE), "right")  # pieces longer than t
        state = np.repeat(self.start, len(row), 1)
        found = np.zeros((len(self.languages), len(row)), np.int32)
        for t in range(int(size[0]) if len(size) else 0):
            m = open_at[t]
            c = data[at[:m] + t].astype(np.int32)
            to = self.table[state[:, :m] * LETTERS + c]
            ended = to < 0
            found[:, :m] += ended
            again = self.table[self.start * LETTERS + c]
            state[:, :m] = np.where(ended, np.where(again < 0, self.start, again), to)
        total = np.zeros((len(self.languages), len(texts)))
        for lang in range(len(self.languages)):
            total[lang] = np.bincount(row, found[lang] + 1, len(texts))
        return total, n_letters

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score per text; the score is the language's share of the likelihood."""
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        found, n_letters = self.phrases(texts)
        cost = found * self.cost[:, None]
        best = cost.argmin(0)
        score = 1 / np.exp(np.maximum(cost.min(0) - cost, -700)).sum(0)
        none = n_letters == 0
        return np.where(none, UNKNOWN, np.array(self.languages, object)[best]), np.where(none, 0.0, score)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 64,
                  max_symbols: int = 40_000) -> CrossParser:
    """Learns from ``max_texts`` pseudo-randomly chosen different texts of each language.

    Of each text 4,000 code points from a pseudo-random place, and of each language
    ``max_symbols`` letters and gaps, go into the automaton.  Rows with a NULL
    text or language teach nothing."""
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = rows.select(lang, text, F.xxhash64(text).alias("_hash"))
    order = Window.partitionBy(lang).orderBy("_hash")
    few = rows.select(lang, "_hash").distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= max_texts)
    start = F.pmod(F.xxhash64(F.lit(1), text), F.greatest(F.lit(1), F.length(text) - 3999)).cast("int") + 1
    few = rows.join(F.broadcast(few), [lang, "_hash"]).groupBy(lang, "_n").agg(F.min(F.substring(F.col(text), start, F.lit(4000))).alias(text))
    samples: dict[str, list[str]] = {}
    for row in few.orderBy(lang, "_n").select(lang, text).toLocalIterator():
        samples.setdefault(row[0], []).append(row[1])
    return CrossParser(samples, max_symbols)


def add_language(docs: DataFrame, model: CrossParser, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    NULL texts and texts without a letter get ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for first, _, starts in text_bytes(texts, TEXTS):
            some = shared.value.predict(texts[first:first + len(starts) - 1].to_pylist())
            langs.append(some[0])
            scores.append(some[1])
        return pa.StructArray.from_arrays([pa.array([x for y in langs for x in y], pa.string()),
                                           pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())], ["lang_pred", "score"])
    out = docs.withColumn("_language", predict(F.col(text)))
    return out.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
