"""Language-model scores from a log-frequency Bloom filter.

All words and word pairs of the training texts are counted.  A count is
quantised to a level on a logarithmic scale, and the filter gets one entry per
level up to it.  Workers read a count back by probing level after level until
one is missing.  Pair counts are smoothed with word counts.

The filter grows with the training texts, and every word and pair keeps its
entries.  It is broadcast in slices of at most `MAX_BITS`, one after the other.
A slice holds all that is needed for its share of the tokens, so the scores of
a text are the sums of what one pass per slice finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examrank.llm.words import mix, text_bytes, word_hashes
from examrank.session import stored

PROBES, BITS_PER_ENTRY = 4, 8
MAX_BITS = 1 << 30    # of the filter's part that is broadcast at a time: 128 MB
SHARD_TOKENS = 23     # log2 of the training tokens a shard of the filter is made from, at most
HOT = 4096            # words that make up more than this part of all tokens are spread over all shards
FREQUENT = 400_000    # words whose exact counts are broadcast: 6 MB; the others' are joined
TOGETHER = 1 << 22    # bytes of text scored at once; each distinct word in them is looked up once
PAIRS = 1 << 16       # word pairs looked up at once: a look-up needs some ten arrays of that length
HELD = 1 << 21        # keys gathered before equal ones are added up
END = np.uint64(0x5E7D0F7E47)  # the token that ends a text, and stands before its first word

LEVELS = np.unique(np.round(1.5 ** np.arange(1, 100))[:75]).astype(np.int64)  # smallest count of each level: 2, 3, 5, 8, ...
LEVELS = np.append(1, LEVELS)
_SHARD_BITS = np.uint64(0xFFFF << 48)  # of a key: they choose its shard
_LOW, _LOW_BITS = np.uint64(24), np.uint64((1 << 24) - 1)
_BIT = (128 >> np.arange(8)).astype(np.uint8)
_MEAN = np.append(0.0, np.sqrt(LEVELS * (np.append(LEVELS[1:], 2 * LEVELS[-1]) - 1.0)))


def tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each row, words then `END`; the token before each; tokens per row."""
    words, sizes = word_hashes(data, starts)
    words = np.insert(words, np.cumsum(sizes), END)
    return words, np.append(END, words[:-1]), sizes + 1


def _in(some: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands among some sorted ones, and whether it does."""
    at = np.minimum(np.searchsorted(some, words), max(0, len(some) - 1))
    return at, some[at] == words if len(some) else np.zeros(len(words), bool)


def word_keys(words: np.ndarray) -> np.ndarray:
    return words & _SHARD_BITS | mix(words) & ~_SHARD_BITS


def pair_keys(before: np.ndarray, words: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Keys of word pairs; a pair lies in the shard of its second word, unless that is a hot one."""
    keys = mix(before * np.uint64(0xD6E8FEB86659FD93) + words)
    return np.where(_in(hot, words)[1], keys, words & _SHARD_BITS | keys & ~_SHARD_BITS)


def _add(keys: np.ndarray, counts: np.ndarray, more: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds sorted distinct keys with their counts to others of the kind."""
    if not len(keys):
        return more, n
    at = np.searchsorted(keys, more)
    known = keys[np.minimum(at, len(keys) - 1)] == more
    counts[at[known]] += n[known]
    return np.insert(keys, at[~known], more[~known]), np.insert(counts, at[~known], n[~known])


def _tally(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys with their counts, in few large portions."""
    keys, counts, new, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for part in parts:
        new.append(part)
        size += len(part)
        if size >= HELD:
            keys, counts = _add(keys, counts, *np.unique(np.concatenate(new), return_counts=True))
            new, size = [], 0
            if len(keys) >= HELD:
                yield keys, counts
                keys, counts = keys[:0], counts[:0]
    if new or len(keys):
        yield _add(keys, counts, *np.unique(np.concatenate([keys[:0], *new]), return_counts=True))


def _chunks(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for _, data, starts in text_bytes(batch.column(0)):
            yield tokens(data, starts)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): exact counts of all tokens, words as 64-bit hashes."""
    def count(batches):
        for keys, counts in _tally(words for words, _, _ in _chunks(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])
    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))


def _position(hashes: np.ndarray, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """Where one of an entry's probes falls among ``bits`` bits (less than 2^32)."""
    at = (hashes + np.uint64(probe) * (hashes >> np.uint64(32) | np.uint64(1))) & np.uint64(0xFFFFFFFF)
    return (at * np.asarray(bits, np.uint64) >> np.uint64(32)).view(np.int64)


def _shard_filter(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    short = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint8).reshape(-1, 5)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").astype(np.uint64)
    # A key and the low bits of its count in one number: sorting plain numbers is the fastest way to bring equal keys together.
    keys = np.pad(short, ((0, 0), (0, 3))).view("<u8").ravel()
    both = np.sort(keys << _LOW | counts & _LOW_BITS)
    high = counts > _LOW_BITS
    first = np.flatnonzero(np.append(True, (both[1:] ^ both[:-1]) > _LOW_BITS)[:len(both)])
    high_keys, high_counts = keys[high], counts[high] & ~_LOW_BITS
    keys, counts = both[first] >> _LOW, np.add.reduceat(both & _LOW_BITS, first)
    np.add.at(counts, np.searchsorted(keys, high_keys), high_counts)
    levels = np.searchsorted(LEVELS, counts, "right")
    bits = np.zeros(max(64, -(-int(BITS_PER_ENTRY * levels.sum()) // 8) * 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        hashes = _hash(keys[levels >= level], level)
        for probe in range(PROBES):
            bits[_position(hashes, probe, len(bits))] = True
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


class LogCountFilter:
    """Quantised counts of the words and word pairs in the shards from ``first`` up to ``end``, out of 2^``depth``."""

    def __init__(self, shards: pa.Table, first: int, end: int, depth: int):
        parts = dict(zip(shards["shard"].to_pylist(), (np.frombuffer(b, np.uint8) for b in shards["bits"].to_pylist())))
        parts = [parts.get(i, np.zeros(8, np.uint8)) for i in range(first, end)]
        self.first, self.end, self.depth = first, end, depth
        self.sizes = np.array([8 * len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bits = np.concatenate(parts)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Where the keys are whose shards are here."""
        shard = _split(keys, self.depth)[0]
        return np.flatnonzero((shard >= self.first) & (shard < self.end))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts of keys held here: the mean of the level up to which all probes find their bits."""
        shard, short = _split(keys, self.depth)
        shard = shard - self.first
        found = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level in range(1, len(LEVELS) + 1):
            hashes = _hash(short[left], level)
            for probe in range(PROBES):  # keys that miss one probe need no other
                at = _position(hashes, probe, self.sizes[shard[left]]) + self.starts[shard[left]]
                hit = np.flatnonzero(self.bits[at >> 3] & _BIT[at & 7])
                left, hashes = left[hit], hashes[hit]
            if not len(left):
                break
            found[left] = level
        return _MEAN[found]


def _split(keys: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard of a key, out of 2^``depth``, and the 40 bits that stand for the key inside it."""
    return (keys >> np.uint64(64 - depth)).astype(np.int64), keys & np.uint64((1 << 40) - 1)


def _by_shard(keys: np.ndarray, counts: np.ndarray, depth: int) -> pa.RecordBatch:
    """Sorted keys and their counts, packed into one row per shard."""
    shard, short = _split(keys, depth)
    ends = np.searchsorted(shard, np.arange((1 << depth) + 1))
    short = short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    counts = np.minimum(counts, 2**32 - 1).astype("<u4")
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
    return pa.RecordBatch.from_arrays([
        pa.array([i for i, _, _ in spans], pa.int32()), pa.array([short[a:b].tobytes() for _, a, b in spans], pa.binary()),
        pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary())], ["shard", "keys", "counts"])


def count_filter(texts: DataFrame, words: DataFrame, hot: np.ndarray, depth: int) -> DataFrame:
    """(shard, bits): the filter of all word pairs of ``texts`` (one column) and of its `word_counts`, built one shard per task."""
    def pairs(batches):
        for keys, counts in _tally(pair_keys(before, words, hot) for words, before, _ in _chunks(batches)):
            yield _by_shard(keys, counts, depth)

    def singles(batches):
        rows = pa.Table.from_batches(batches, pa.schema([("word", pa.int64()), ("n", pa.int64())]))
        keys = word_keys(rows["word"].to_numpy().view(np.uint64))
        order = np.argsort(keys)
        yield _by_shard(keys[order], rows["n"].to_numpy()[order], depth)
    row = "shard int, keys binary, counts binary"
    parts = texts.mapInArrow(pairs, row).unionByName(words.select("word", "n").mapInArrow(singles, row))
    return stored(parts.groupBy("shard").applyInArrow(_shard_filter, "shard int, bits binary"))


def slices(shards: DataFrame, depth: int, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Ranges of shards that together hold all; each has at most ``max_bits``, or is a single shard."""
    firsts, held = [0], 0
    for shard, size in shards.select("shard", 8 * F.octet_length("bits").cast("long")).orderBy("shard").collect():
        if held and held + size > max_bits:
            firsts.append(shard)
            held = 0
        held += size
    return list(zip(firsts, [*firsts[1:], 1 << depth]))


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", weight: float = 50.0, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the text, with scores from the texts of ``training``.

    ``n_tokens``; ``n_known`` of them occur in training; ``train_tokens``;
    ``base_score``, the log10 probability from exact word counts plus one;
    ``score``, the same from the model: pair counts from the filter, smoothed by
    ``weight`` words' worth of the word probability.  The filter is broadcast in
    slices of ``max_bits``, which do not change the scores.  Columns of these names are
    replaced.  NULL counts as an empty text, which is one end token.  Without
    training texts all words are equally unlikely."""
    spark = docs.sparkSession
    words = stored(word_counts(training.select(text)))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least, held = 1, 0
    for row in words.groupBy(F.least("n", F.lit(1000)).alias("n")).count().orderBy(F.desc("n")).collect():
        if held + row["count"] > FREQUENT:
            least = row["n"] + 1
            break
        held += row["count"]
    top = words.where(F.col("n") >= least).orderBy(F.desc("n")).limit(FREQUENT).toArrow()
    keys, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    known, exact = keys[order], n[order]
    hot = known[exact > total // HOT]
    size = total + distinct + 1
    depth = min(16, max(8, (total >> SHARD_TOKENS).bit_length()))
    shards = count_filter(training.select(text), words, hot, depth)
    parts = slices(shards, depth, max_bits)

    def share(first: int, end: int):
        """Broadcasts one slice of the filter."""
        part = shards.where(F.col("shard").between(first, end - 1)).toArrow()
        return spark.sparkContext.broadcast((LogCountFilter(part, first, end, depth), known, exact, hot))

    def look_up(texts: pa.Array, shared):
        """Words, tokens per text, text of each token, exact counts where known, and the slice's share of the scores."""
        model, known, exact, hot = shared.value
        for _, data, starts in text_bytes(texts, TOGETHER):
            words, before, sizes = tokens(data, starts)
            row = np.repeat(np.arange(len(sizes)), sizes)
            each, place = np.unique(words, return_inverse=True)
            at, found = _in(known, each)
            counts = np.where(found, exact[at], 0).astype(float) if len(known) else np.zeros(len(each))
            own, rare = counts.copy(), np.flatnonzero(~found)
            rare = rare[model.holds(each[rare])]
            own[rare] = model.counts(word_keys(each[rare]))
            logs = np.zeros(len(words))
            for i in range(0, len(words), PAIRS):
                keys = pair_keys(before[i:i + PAIRS], words[i:i + PAIRS], hot)
                mine = model.holds(keys)
                once = own[place[i + mine]]
                both = np.minimum(model.counts(keys[mine]), once)
                # Every token of a text also stands before one (the end token before the first), so dividing by the
                # token's own count gives the same product as dividing by the count of the token before it.
                logs[i + mine] = np.log10((both + weight * (once + 1) / size) / (once + weight))
            yield words, sizes, row, found[place], np.log10(counts + 1.0)[place], np.bincount(row, logs, len(sizes))

    shared = share(*parts[0])

    @F.arrow_udf("n_tokens long, n_known long, logs double, score double, rare array<long>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for words, sizes, row, hit, logs, scores in look_up(texts, shared):
            out.append((sizes, np.bincount(row, hit, len(sizes)).astype(np.int64), np.bincount(row, logs, len(sizes)),
                        scores, np.bincount(row, ~hit, len(sizes)).astype(np.int64), words[~hit]))
        cols = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0)] * 5 + [np.zeros(0, np.uint64)]
        rare = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *cols[4]]), pa.int32()), pa.array(cols[5].view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.float64()),
                                           pa.array(cols[3], pa.float64()), rare], ["n_tokens", "n_known", "logs", "score", "rare"])

    def further(first: int, end: int) -> DataFrame:
        """(_row, more): what another slice adds to the scores."""
        shared = share(first, end)

        @F.arrow_udf("double")
        def more(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([np.zeros(0), *(x[-1] for x in look_up(texts, shared))]), pa.float64())
        out = stored(texts.select("_row", more("_text").alias("more")))
        shared.destroy()
        return out
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (text, *new)]
    texts = docs.select(*kept, F.col(text).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    if len(parts) > 1:
        texts = stored(texts)  # all passes must see the same row numbers
    rows = stored(texts.select(*kept, score("_text").alias("_of"), "_row"))
    shared.destroy()
    added = [further(*part) for part in parts[1:]]
    if added:
        added = reduce(DataFrame.unionAll, added).groupBy("_row").agg(F.sum("more").alias("_more"))
        rows = rows.join(added, "_row").withColumn("_of", F.col("_of").withField("score", F.col("_of.score") + F.col("_more"))).drop("_more")
    rare = rows.select("_row", F.explode("_of.rare").alias("word")).join(words, "word")
    rare = rare.groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("_logs"))
    rows = rows.withColumn("_of", F.col("_of").dropFields("rare")).join(rare, "_row", "left")
    logs = F.col("_of.logs") + F.coalesce("_logs", F.lit(0.0))
    return rows.withColumns({
        "n_tokens": F.col("_of.n_tokens"), "n_known": F.col("_of.n_known") + F.coalesce("_known", F.lit(0)),
        "train_tokens": F.lit(total).cast("long"), "base_score": logs - F.col("_of.n_tokens") * float(np.log10(size)),
        "score": F.col("_of.score")}).drop("_of", "_row", "_known", "_logs")
