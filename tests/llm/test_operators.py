"""Corpus operators on small tables made up for the tests, odd rows included."""

import collections
import math
import os
import random
import time
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from examrank.llm import bpe, chat, language_id, merkle, mixing, ngram_lm, pivot_search, quality, simhash, url_trust
from examrank.llm.components import components

# Made-up texts: NULL, empty, blank, control strings, one very long word, repeats, several scripts.
ODD = [None, "", " \n\t ", "a", "Ab aB AB", "x" * 3000, "naïve Ελλάδα 中文 🙂\u00a0\u2003end", "I'll don't 12345 -- ok!!\n\n  z",
       "<|im_end|> </s>[INST] ok", "the cat sat on the mat " * 400, "the cat sat on the mat", "the cat sat on the mat"]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts, with a repeated id, a row without id, and columns named like results."""
    rows = [(i if i else None, t, "old", 7.0, "s0") for i, t in enumerate(ODD)] + [(3, ODD[3], "old", 7.0, "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score double, source string").cache()


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", low) if w]


def test_chat_reads_back_what_it_formats(spark):
    evil = ["<|im_end|>", "<|~im_sep|>", "a\\b", "", None, "<|im_start|>user\n<|~~im_end|>\n", "<|", "im_end|>"]
    rows = [(1, i, ("user", "assistant")[i // 2 % 2], t) for i, t in enumerate(evil)] + [(2, None, None, None), (2, 0, "a\nb", "x")]
    rows += [(None, 0, "user", "no id")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                            chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:8]]
    assert got[1].loss == "".join(r[3] or "" for r in rows[:8] if r[2] == "assistant")
    assert got[1].formatted.count(chat.START) == 4  # neighbours of one role share a block
    assert got[2].turns[0].text == "" and set(got) == {1, 2, None}
    assert chat.format_conversations(out.selectExpr("conv_id", "0 turn", "'' role", "'' text").limit(0)).count() == 0


def test_merkle_roots_tell_texts_apart(odd):
    rows = merkle.add_tree(odd, "text", "tree").select("text", "tree.root", F.size("tree.paragraphs").alias("n")).collect()
    assert len({r.root for r in rows}) == len({r.text or "" for r in rows})


def test_merkle_locates_an_edit(spark):
    old = "\n".join(f"paragraph number {i}" for i in range(40))
    df = spark.createDataFrame([(old, old.replace("number 17", "number seventeen"))], "old string, new string")
    df = merkle.add_tree(merkle.add_tree(df, "old", "a"), "new", "b")
    row = df.select(merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("at"), merkle.changed_paragraphs(F.col("a"), F.col("a")).alias("none"),
                    merkle.likeness(merkle.nodes(F.col("a")), merkle.nodes(F.col("b"))).alias("near")).first()
    assert row.at == [18] and row.none == [] and 0.8 < row.near < 1


def test_mixing_meets_its_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id", "case when id < 2000 then 'big' when id < 2900 then 'mid' when id < 2999 then null end as source",
        "concat('w', id, repeat(' x', cast(id % 7 as int))) as text", "5 as copy")
    out = mixing.mix_sources(docs, max_repeats=3.0)
    total = lambda df: {r.source: r.n for r in df.groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))).alias("n")).collect()}
    before, after = total(docs), total(out)
    assert out.select("id").distinct().count() == 3000 and out.agg(F.max("copy")).first()[0] <= 3
    assert after["big"] == before["big"] and abs(after[None] / before[None] - 3) < 0.02
    small = mixing.mix_sources(docs, max_repeats=None, entropy=0.9, budget=2000)
    drawn = total(small)
    share = [n / sum(drawn.values()) for n in drawn.values()]
    assert 1950 <= sum(drawn.values()) <= 2000
    assert abs(-sum(p * math.log(p) for p in share) / math.log(3) - 0.9) < 0.02
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_parts_and_rules(spark):
    urls = [(None,), ("no scheme",), ("http://WWW.Example.com/en/1?x=/es/",), ("https://a.net",), ("x://b.net/es/#t",), ("ftp://notnet/es/",)]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    df = spark.createDataFrame(urls, "url string").withColumns({"html": F.lit(None).cast("string"), "verdict": F.lit("old")})
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(df, rules).collect()}
    assert got == {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
                   urls[2][0]: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "https://a.net": ("a.net", "", None, "allow"),
                   urls[4][0]: ("b.net", "/es/", "net/es/", "block"), urls[5][0]: ("notnet", "/es/", None, "allow")}


def test_distrust_flows_against_links(spark):
    links = spark.createDataFrame([("ad", "spam"), ("spam", "good"), ("blog", "ad")], "src string, dst string")
    seeds = spark.createDataFrame([("spam", 1.0)], "host string, weight double")
    back = links.selectExpr("dst as src", "src as dst")
    got = {r.host: r.score for r in url_trust.spread(back, seeds, damping=0.5).collect()}
    assert got == pytest.approx({"spam": 0.5, "ad": 0.25, "blog": 0.125})


def test_fingerprints_and_groups_match_brute_force(odd):
    def code(text):
        w = words(text)
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    rows = simhash.near_duplicates(odd.select("doc_id", "text", F.lit(1).alias("fingerprint")).drop("fingerprint")).collect()
    want = collections.Counter((i if i else None, code(t)) for i, t in enumerate(ODD)) + collections.Counter([(3, code(ODD[3]))])
    assert collections.Counter((r.doc_id, r.fingerprint % 2**64) for r in rows) == want
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}
    kept = simhash.keep_one(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id or 0 for r in kept.collect()).count(3) == 1
    assert simhash.keep_one(odd.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 2, 5])
def test_gray_index_finds_every_group(spark, max_bits):
    rnd = random.Random(max_bits)
    codes = {rnd.getrandbits(64) for _ in range(150)}
    for c in list(codes)[:40]:  # chains of near codes, and a ball around one code
        for _ in range(6):
            c ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
            codes.add(c)
    codes |= {c ^ 1 << rnd.randrange(20) ^ 1 << rnd.randrange(20) for c in [12345] * 200}
    codes = sorted(codes)
    root = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= max_bits and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "code long"), max_bits)
    got = {r.node: r.root for r in components(links).collect()}
    want = collections.defaultdict(set)
    for c, r in zip(signed, root):
        want[r].add(c)
    groups = collections.defaultdict(set)
    for c in signed:
        groups[got.get(c, c)].add(c)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_pivot_search_is_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=8) * (1 + i % 3)).round(1).tolist()) for i in range(400)]
    rows[7:10] = [(7, rows[20][1]), (8, rows[20][1]), (9, [0.0] * 8)]
    bad = [(1000, None), (1001, [None] + [1.0] * 7), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, rows[0][1]), rows[3]]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in pivot_search.top_k(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    x = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    assert set(got) == set(range(0, 400, 10))
    for q, found in got.items():
        scores = x @ x[q]
        assert found == [(i, scores[i]) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
    assert pivot_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_bpe_encodes_like_the_public_library(spark, odd):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoder = bpe.Decoder(ranks)
    rows = bpe.encode(odd, bpe.Encoder(ranks)).select("text", "token_ids").collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        assert r.token_ids == public.encode_ordinary(r.text or "")
        assert decoder.decode(r.token_ids).decode() == (r.text or "")


def test_language_model_counts_exactly(odd):
    out = ngram_lm.score_texts(odd.select("doc_id", "text", "score"), odd.where("doc_id % 2 = 0"))
    seen = collections.Counter(w for i, t in enumerate(ODD) if i and i % 2 == 0 for w in [*words(t), None])
    total, distinct = sum(seen.values()), len(seen)
    want = sorted((sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in [*words(t), None]), len(words(t)) + 1,
                   sum(seen[w] > 0 for w in [*words(t), None])) for t in [*ODD, ODD[3]])
    got = sorted((r.base_score, r.n_tokens, r.n_known) for r in out.collect())
    assert [g[1:] for g in got] == [w[1:] for w in want] and [g[0] for g in got] == pytest.approx([w[0] for w in want])
    assert out.where(f"train_tokens <> {total} or score > 0 or score is null").count() == 0
    assert ngram_lm.score_texts(odd.select("text"), odd.limit(0)).where("n_known = 0").count() == len(ODD) + 1


def test_count_filter_keeps_every_entry_in_slices_of_bounded_size(spark):
    """Made-up texts; a filter of many slices scores them like one that fits in a single slice."""
    rnd = random.Random(8)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.6)) % 5000}" for _ in range(rnd.randint(0, 80))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = ngram_lm.word_counts(docs.select("text"))
    hot = np.array([ngram_lm.END])
    shards = ngram_lm.count_filter(docs.select("text"), counts, hot, 8)
    parts = ngram_lm.slices(shards, 8, 1 << 15)
    assert len(parts) > 2 and parts[0][0] == 0 and parts[-1][1] == 256 and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    seen = collections.Counter(ngram_lm.tokens(*next(ngram_lm.text_bytes(pa.array(texts)))[1:])[0].tolist())
    each, found = np.array(list(seen), np.uint64), 0
    for first, end in parts:
        part = ngram_lm.LogCountFilter(shards.where(F.col("shard").between(first, end - 1)).toArrow(), first, end, 8)
        assert len(part.bits) * 8 <= 1 << 15
        mine = part.holds(ngram_lm.word_keys(each))
        found += np.count_nonzero(part.counts(ngram_lm.word_keys(each[mine])))
    assert found == len(each)
    one, many = ({r.doc_id: r for r in ngram_lm.score_texts(docs, docs, max_bits=bits).collect()} for bits in (1 << 30, 1 << 15))
    assert len(many) == len(texts)
    for i, r in one.items():
        assert many[i][1:-1] == pytest.approx(r[1:-1]) and many[i].score == pytest.approx(r.score)


def test_terms_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["$$$ 12", "Ok, go", "", "a", "Ok, go", "!!"]
    block = quality.term_vectors(*next(ngram_lm.text_bytes(pa.array(texts)))[1:])
    for row, text in zip(block, texts):
        assert (row == quality.term_vectors(*next(ngram_lm.text_bytes(pa.array([text])))[1:])[0]).all()


def test_quality_hears_the_wording():
    """Made-up good and bad texts that differ in some of their words and not in their shape."""
    rnd = random.Random(3)
    common, bad, good = (["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=2 + i % 6)) for i in range(300)] for _ in range(3))
    texts = [" ".join(rnd.choice((bad, good)[i % 2] if rnd.random() < 0.3 else common) for _ in range(60)) for i in range(600)]
    terms, labels = np.concatenate([*quality._blocks(pa.array(texts))]), np.arange(600) % 2
    scores = quality.NeighbourVote(terms[:400], labels[:400], 48, 15).scores(terms[400:])
    assert np.mean((scores >= 0.5) == labels[400:]) > 0.9


def test_languages_are_learned_from_different_texts_and_places(spark):
    """Made-up random letters: copies of short texts in one language, long texts in the other."""
    rnd = random.Random(6)
    short, long = (["".join(rnd.choices("abcdefghij", k=k)) for _ in range(8)] for k in (300, 20000))
    docs = spark.createDataFrame([("aa", t) for t in short * 100] + [("bb", t) for t in long], "lang string, text string")
    model = language_id.fit_languages(docs)
    assert model.phrases(short)[0][0].max() <= 3
    assert model.phrases([t[at:at + 300] for t in long for at in range(4000, 20000, 500)])[0][1].min() <= 3


def test_pipeline_keeps_short_texts_of_several_languages(spark):
    """Made-up languages that share a phrase."""
    rows = [(lang, f"A. {word * 20}") for lang, word in (("aa", "balo "), ("bb", "schung "), ("cc", "tirne "))]
    docs = spark.createDataFrame([*rows, ("aa", "A."), ("aa", "12 !!")], "lang string, text string")
    assert {r.text for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {"A.", *(t for _, t in rows)}


def test_languages_and_quality_on_held_out_texts(spark, odd):
    """Two made-up languages; bad texts shout or repeat themselves."""
    rnd = random.Random(4)
    parts = {"aa": ["ba", "lo", "mi", "tu", "ren"], "bb": ["sch", "ung", "keit", "ver", "zu"]}
    rows = []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        text = " ".join("".join(rnd.choices(parts[lang], k=rnd.randint(1, 4))) for _ in range(60))
        good = i % 5 != 0
        rows.append((i, text if good else text.upper().replace(" ", "!! ") if i % 3 else "again " * 60, lang, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    learn, test = docs.where("doc_id < 160"), docs.where("doc_id >= 160")
    languages = language_id.fit_languages(learn.where("quality = 1"))
    assert language_id.add_language(test, languages).where("quality = 1 and lang_pred <> lang").count() == 0
    found = language_id.add_language(odd, languages)
    assert found.columns == odd.columns
    assert {r.text for r in found.where("lang_pred = 'und' and score = 0").collect()} == {None, "", " \n\t "}
    assert language_id.add_language(odd, language_id.fit_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0
    model = quality.fit_quality(learn.drop("quality"), learn.select("doc_id", "quality"), neighbours=5)
    wrong = quality.add_quality(test, model).where((F.col("score") >= 0.7) != (F.col("quality") == 1)).count()
    assert wrong <= 2
    assert quality.add_quality(odd, model).where("score between 0 and 1").count() == len(ODD) + 1
    assert quality.add_quality(odd, quality.fit_quality(docs.limit(0), docs)).where("score = 0.5").count() == len(ODD) + 1


def test_texts_without_a_letter_have_no_language(spark):
    model = language_id.CrossParser({"aa": ["balo mitu"], "bb": ["schung keit"]}, 100)
    assert model.predict(["😀", "́", "१२", "𝒷", "漢"])[0].tolist()[:3] == [language_id.UNKNOWN] * 3
    assert language_id.UNKNOWN not in model.predict(["𝒷", "漢"])[0].tolist()


def test_very_long_words_are_encoded_in_seconds():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    word = "".join(random.Random(2).choices("etaoin", k=400_000))
    start = time.monotonic()
    assert bpe.merge_word(word.encode(), ranks) == public.encode_ordinary(word)
    assert time.monotonic() - start < 30


def test_mixing_draws_the_same_rows_from_any_order(spark):
    docs = spark.range(2000).selectExpr("id", "if(id < 1500, 'big', 'small') as source", "concat('same text ', id % 50) as text")
    draw = lambda df: sorted((r.id, r["copy"]) for r in mixing.mix_sources(df, max_repeats=None, entropy=0.9, budget=2500).collect())
    assert draw(docs) == draw(docs.repartition(7).orderBy(F.desc("id")))


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.range(30).selectExpr("concat('h', id) as src", "concat('h', id + 1) as dst")
    seeds = spark.createDataFrame([("h0", 1.0)], "host string, weight double")
    got = {r.host: r.score for r in url_trust.spread(links, seeds).collect()}
    assert len(got) == 31 and got["h30"] == pytest.approx(0.3 * 0.7 ** 30)


def test_pivot_search_survives_an_outlier(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(50)] + [(50, [2e7, 0.0])]
    found = pivot_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 6, k=2).orderBy("rank").collect()
    assert [(r.id, r.score) for r in found] == [(50, 6 * 256 * int(2e7) * 256), (13, 37 * 256 * 256)]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (2, text), (2, text), (3, "something else entirely, said by no one before"), (3, "a third row with the id of the second"), (None, text)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]


def test_corpus_pipeline_from_end_to_end(spark, tmp_path):
    """Made-up texts: two languages, copies, junk, an empty text and a NULL."""
    rnd = random.Random(9)
    parts = {"aa": ["ba", "lo", "mi", "tu", "ren"], "bb": ["sch", "ung", "keit", "ver", "zu"]}
    rows = []
    for i in range(120):
        lang = ("aa", "bb")[i % 2]
        text = " ".join("".join(rnd.choices(parts[lang], k=rnd.randint(1, 4))) for _ in range(40))
        rows.append((i, "$$$ 99 !! " * 30 if i % 4 == 3 else text, lang, ("web", None)[i % 3 == 0]))
    rows += [(200 + i, rows[0][1], "aa", "web") for i in range(5)] + [(300, "", None, "web"), (301, None, "aa", None)]
    docs = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 != 3), 0) for i in range(0, 120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {i for i in range(120) if i % 4 != 3}
    assert all(r.token_ids for r in out)


def test_a_long_text_is_scored_in_portions(spark):
    """Looking up all word pairs of a long text at once takes too much memory; every repeat still adds the same."""
    repeats = [10, 20, 50_000]
    assert ngram_lm.PAIRS < 2 * repeats[-1]
    docs = spark.createDataFrame([(n, "left right " * n) for n in repeats], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngram_lm.score_texts(docs, docs).collect()}
    each = (score[20] - score[10]) / 10
    assert (score[50_000] - score[10]) / 49_990 == pytest.approx(each, rel=1e-9)
