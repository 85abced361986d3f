"""Corpus operators against plain Python on small made-up tables with odd rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapstream.llm import (
    attention, byte_bpe, content_sort, divergence, fuzzy_lines, interleave, language_model, linking, mixture,
    near_duplicates, token_files, toxicity,
)
from lapstream.llm.columns import word_count
from lapstream.llm.components import connected_components
from lapstream.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, size long"
PROSE = " ".join(f"word{i % 97} of the {i}" for i in range(120))
TEXTS = [
    None, "", " \n\t", "one", "one two  three", PROSE, PROSE + " more", PROSE.replace(" ", "\n", 3), "x" * 40_000,
    "a\n\nb\na\nb \x0b c\x0cd\r", "é Ünï    x  y", "don't I'll 12 345 !!! ## $ <b>", PROSE.upper(), "\x1c a \x1cb",
    "A long line of made-up words that stands here only to be repeated\nother", "one",
    "W\u030a J\u030c H\u0331 w\u030a ABCJ\u030cx E\u0301te\u0301 \u00c9T\u00c9 Re\u0301el R\u00e9el", "ACGT" * 3_000 + " acgt",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s3"][i % 4], None, "r", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "").encode().split()


def test_exact_duplicates(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(content_sort, "FREQUENT", 2)  # so that repeated texts are salted
    many = docs.unionAll(spark.range(100, 160).select(F.col("id"), F.concat(F.lit("o ne"), F.repeat(F.lit(" "), (F.col("id") % 7).cast("int"))), *[F.lit(None)] * 4, F.col("id"), F.col("id")))
    rows = many.select("doc_id", "text").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    want = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = content_sort.duplicate_groups(many).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    left = content_sort.drop_duplicates(many)
    assert left.columns == many.columns
    assert {r.doc_id for r in left.collect()} == {w[0] for w in want.values()}
    assert content_sort.duplicate_groups(empty).count() == content_sort.drop_duplicates(empty).count() == 0


def test_mixture_comes_near_its_targets(spark, docs, empty):
    rows = spark.range(3000).selectExpr(
        "id doc_id", "case when id % 3 = 0 then 'a' when id % 7 = 0 then null else 'b' end source", "1 + id % 50 size"
    )
    mixed = mixture.with_copies(rows, F.col("size"))
    totals = mixed.groupBy("row.source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.expr("copies * size")).alias("taken"), F.max("copies").alias("most")
    ).collect()
    assert sum(t.target for t in totals) == pytest.approx(sum(t.size for t in totals))
    for t in totals:
        assert abs(t.taken - t.target) <= 100 and t.most <= 3 and t.target <= 3 * t.size + 1e-6
    again = mixture.with_copies(rows, F.col("size"))
    assert mixed.exceptAll(again).count() == 0
    counts = {r.doc_id: r.n for r in docs.select("doc_id", word_count(F.col("text")).alias("n")).collect()}
    assert counts == {i: len((t or "").encode().split()) for i, t in enumerate(TEXTS)}
    assert mixture.mix(docs).columns == docs.columns and mixture.mix(empty).count() == 0


def test_shards_hold_the_same_mixture(spark, docs, empty):
    rows = spark.range(1003).selectExpr("id doc_id", "if(id % 3 = 0, null, cast(id % 5 as string)) source", "7 shard_size")
    placed = interleave.interleaved(rows, 4).collect()
    shards = collections.defaultdict(list)
    for r in placed:
        shards[r.shard].append(r)
    assert sorted(len(s) for s in shards.values()) == [250, 251, 251, 251]
    for s in shards.values():
        assert sorted(r.slot for r in s) == list(range(len(s)))
    for source in {r.source for r in placed}:
        shares = [sum(r.source == source for r in s) for s in shards.values()]
        assert max(shares) - min(shares) <= 2
    assert interleave.interleaved(empty.select("doc_id", "source"), 4).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, empty):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    files = token_files.write_tokens(docs.repartition(5), new_run_dir(spark, "tokens"), tokenizer("word_bpe_49k.json"))
    got, start = token_files.read_tokens(spark, files).orderBy("doc_id").collect(), 0
    assert len(got) == len(TEXTS)
    for r in got:
        want = whole.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END]
        assert (r.start, np.frombuffer(r.tokens, "<u4").tolist()) == (start, want)
        start += len(want)
    files = token_files.write_tokens(empty, new_run_dir(spark, "tokens"), tokenizer("word_bpe_49k.json"))
    assert token_files.read_tokens(spark, files).count() == 0


def test_matrix_bpe_equals_the_library(docs, empty):
    import tiktoken

    file = tokenizer("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(file, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, file), file).collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode_ordinary(text)
        assert r.decoded == text.encode()
    assert byte_bpe.encode_documents(empty, file).count() == 0


def test_quality_counts_and_verdicts(docs, empty):
    for r in divergence.measure(docs).collect():
        text = TEXTS[r.doc_id] or ""
        own = text.encode().split()
        windows = collections.Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars) == (len(own), sum(len(w.decode()) for w in own))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(own) < 50 or 2 * len(repeated) > len(own))
        assert not (r.kept and r.base_failed)
    assert divergence.keep_good(docs).columns == docs.columns
    assert divergence.measure(empty).count() == divergence.keep_good(empty).count() == 0


def test_quality_keeps_prose_of_small_and_unnamed_languages(spark):
    # The languages are made up for the test: each has words of its own, some far more frequent than others.
    draw = np.random.default_rng(8)

    def prose(language, n=300):
        return " ".join(f"{language}{'abcdefghijklmnopqrst'[int(i) % 20] * 2}{'xyzuvw'[int(i) % 6]}" for i in draw.zipf(1.3, n) % 300)

    rows = [(i, prose("main"), "aa") for i in range(200)] + [(i, prose("other"), "bb") for i in range(200, 240)]
    rows += [(300, prose("other"), None), (301, prose("small"), "cc"), (302, prose("small"), None)]
    rows += [(303, prose("main"), None), (304, prose("main").upper(), None)]
    found = {r.doc_id: r for r in divergence.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"), divergence.Rules(max_repeated=1)).collect()}
    assert [i for i, r in found.items() if not r.kept] == [304]
    assert 0 < found[300].class_distance + found[300].word_distance and found[301].word_distance == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("(id * 37) % 201 a", "((id + 1) * 37) % 201 b")
    found = connected_components(links).collect()
    assert {r.node for r in found} == set(range(1, 201)) and {r.component for r in found} == {0}


def test_near_duplicates_against_all_pairs(spark, empty):
    draw = np.random.default_rng(3)
    texts = list(TEXTS)
    for base in range(12):
        own = [f"w{draw.integers(900)}" for _ in range(int(draw.integers(4, 300)))]
        for _ in range(6):
            own = list(own)
            own[draw.integers(len(own))] = f"new{draw.integers(900)}"
            texts.append("  ".join(own))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))} for w in map(words, texts)
    ]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    for r in near_duplicates.near_duplicates(rows).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(empty).count() == near_duplicates.keep_one_of_each(empty).count() == 0


def test_pipeline_drops_copies_at_four_fifths(spark):
    own = [f"word{i}" for i in range(54)]
    other = [*own[:20], "changed", *own[21:]]  # 45 of 55 shingles in common
    rows = spark.createDataFrame([(1, " ".join(own)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_copies(spark, rows, "").collect()] == [1]


def test_repeated_lines_go(spark, docs, empty):
    line = "A long line of made-up words that stands here only to be repeated across several documents, word for word"
    more = [(50, line + "\nfirst"), (51, "second\n" + line), (52, line + "."), (53, None)]
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    dropped = fuzzy_lines.repeated_lines(rows)
    found = {r.doc_id: r.dropped for r in dropped.collect()}
    assert (found[50], found[51], found[52], found[53]) == ([], [1], [0], [])
    assert found[9] == [3] and found[15] == [0]
    texts = {r.doc_id: r.text for r in fuzzy_lines.without_lines(rows, dropped).collect()}
    assert (texts[51], texts[52], texts[53]) == ("second", "", None)
    assert fuzzy_lines.repeated_lines(empty).count() == 0


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(linking, "FEW", 5)  # so that several levels of buckets are crowded
    draw = random.Random(3)
    letters = "abcdefghij klmnop"
    originals = ["".join(draw.choices(letters, k=size)) for size in (150, 90, 30)]
    edits = ["".join(draw.choices(letters, k=6)) for _ in range(4)]
    lines = ["abc", "abcd", "\u00e9\U0001f600", "ab" * 300, "ab" * 310]
    for i in range(240):
        line = originals[i % 7 // 3]
        for edit in draw.choices(edits, k=draw.randrange(3)) + ["".join(draw.choices(letters, k=draw.randrange(8)))]:
            at = draw.randrange(len(line))
            line = line[:at] + edit + line[at + draw.randrange(8) :]
        lines.append(line)
    sets = [{x[i : i + 5] for i in range(max(1, len(x) - 4))} for x in lines]
    first = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * 80:
                low, high = sorted((first[a], first[b]))
                first = [low if x == high else x for x in first]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r.doc_id for r in fuzzy_lines.repeated_lines(rows).filter("n_dropped = 0").collect()}
    assert kept == set(first) and 20 < len(kept) < 200


def test_lines_without_spaces_are_linked_after_an_insertion(spark):
    line = "".join(chr(0x4E00 + i * 37 % 997) for i in range(50))
    rows = spark.createDataFrame([(1, line), (2, "x" + line), (3, line[::-1])], "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in fuzzy_lines.repeated_lines(rows).collect()} == {1: [], 2: [0], 3: []}


def test_few_similar_lines_miss_all_bands():
    sets = np.random.default_rng(4).integers(0, 2**63, (20_000, 10)).astype(np.uint64)
    # 8 of 10 numbers in common.
    left, right = (fuzzy_lines._bands(np.ascontiguousarray(s).ravel(), np.arange(0, s.size, 9)) for s in (sets[:, :9], sets[:, [*range(8), 9]]))
    assert (left != right).all(1).mean() < 0.006


@pytest.mark.parametrize("crowded", [1 << 16, 3])
def test_only_lines_that_may_be_similar_share_a_bucket(spark, monkeypatch, crowded):
    monkeypatch.setattr(fuzzy_lines, "SIFTED_ROWS", crowded)
    draw = random.Random(6)
    lines = ["".join(draw.choices("abcdefgh", k=40 * 2 ** (i % 5))) for i in range(60)]
    lines += [line[:-2] + "xy" for line in lines[:10]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(70)), pa.array(lines)], ["id", "content"])
    signed = pa.Table.from_batches(fuzzy_lines._signed([batch])).to_pylist()
    # All lines are put into one bucket.
    rows = spark.createDataFrame([(r["id"], r["size"], r["sketch"], [7]) for r in signed], "id long, size long, sketch array<long>, buckets array<int>")
    groups = collections.defaultdict(set)
    for r in fuzzy_lines._sifted(rows, 80).collect():
        groups[r.bucket].add(r.id)
    assert all(any({i, 60 + i} <= g for g in groups.values()) for i in range(10))
    assert crowded == 3 or sorted(map(len, groups.values())) == [2] * 10


def test_toxicity_learns_words_and_harmless_phrases(spark, docs, empty):
    # The insults are made up for the test.
    rows = [(f"text {i} with a blorpish and gr1mbly end", 1) for i in range(40)]
    rows += [(f"text {i} about gr1mbly pie and other things", 0) for i in range(40)] + [(f"plain text {i}", 0) for i in range(200)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(1, "you are blоrpish"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(new, lexicon).collect()}
    assert scores[1] >= toxicity.TOXIC_FROM > max(scores[2], scores[3]) and toxicity.score(docs, lexicon).count() == len(TEXTS)
    assert toxicity.score(empty, toxicity.learn(spark.createDataFrame([], "text string, toxic int"))).count() == 0


def test_phrases_take_whole_neighbours():
    text = toxicity.folded("x" * 300 + ",  word; " + "y" * 300 + " end")
    at = text.index(" word")
    assert toxicity.phrases(text, at) == ["word " + "y" * 300, "x" * 300 + " word"]
    assert toxicity.phrases(" word ", 0) == ["word", "word"]


def test_windows_score_every_place_once():
    length = np.array([0, 1, 31, 32, 33, 100, 500])
    starts = np.cumsum(length) - length
    places, there, scored = attention.windows(starts, length)
    assert sorted(places[scored].tolist()) == list(range(length.sum())) and not (scored & ~there).any()


def test_attention_slopes_match_differences():
    model = attention.Attention(9)
    model.weights = {n: w.astype(np.float64) * 5 for n, w in model.weights.items()}
    draw = np.random.default_rng(1)
    ids, targets = draw.integers(0, 9, (2, 3, attention.WINDOW))
    counted = np.ones(ids.shape)
    slopes = model._slopes(ids, targets, counted)
    for name, weight in model.weights.items():
        at = tuple(draw.integers(0, n) for n in weight.shape)
        losses = []
        for step in (1e-5, -1e-5):
            weight[at] += step
            losses.append(-model.log_chances(ids, targets, counted > 0).mean())
            weight[at] -= step
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3, abs=1e-7)


def test_few_choices_lead_to_a_token():
    counts = 1 / np.arange(1.0, 50_001)
    model = attention.Attention(50_000, counts)
    ranges = np.add.reduceat(counts, model.edges[:-1]) / counts.sum()
    assert len(model.top_bias) + (ranges * np.diff(model.edges)).sum() < 700


def test_language_model_beats_word_counts_on_held_out_text(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model, counts = language_model.learn(docs.filter(~held_out), tokenizer("word_bpe_49k.json"))
    rows = language_model.score(docs.filter(held_out), model, counts).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    seen = collections.Counter(w for r in docs.filter(~held_out).collect() for w in [*words(r.text), None])
    texts = {r.doc_id: r.text for r in docs.filter(held_out).collect()}
    floor = sum(seen.values()) + 0.1 * (len(seen) + 1)
    for r in rows:
        own = [*words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known) == (len(own), sum(seen[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(np.log10((seen[w] + 0.1) / floor) for w in own))
    model, counts = language_model.learn(empty, tokenizer("word_bpe_49k.json"))
    assert language_model.score(empty, model, counts).count() == 0


def test_every_part_of_every_text_trains_the_model(spark):
    texts = ["the " * 4000 + "zebra " + "of " * 4000, "a river", None]
    file = tokenizer("word_bpe_49k.json")
    model, _ = language_model.learn(spark.createDataFrame([(t,) for t in texts], "text string"), file)
    flat, _ = language_model._chains(pa.array(["the zebra of a river"]), file, model.numbers)
    untrained = attention.Attention(len(model.attention.bias)).weights["token"]
    assert (model.attention.weights["token"][flat] != untrained[flat]).any(1).all()


def test_context_tells_words_with_the_same_beginning_apart(spark):
    # The words are made up for the test.
    texts = ["left qxa " * 100, "right qxb " * 100] * 40
    model, counts = language_model.learn(spark.createDataFrame([(f"{i} {t}",) for i, t in enumerate(texts)], "text string"), tokenizer("word_bpe_49k.json"))
    new = ["left qxa " * 5, "right qxb " * 5, "left qxb " * 5, "right qxa " * 5]
    rows = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score(rows, model, counts).collect()}
    assert found[0] + found[1] > found[2] + found[3] + 1


def test_a_rare_word_counts_in_a_large_corpus(spark):
    rows = spark.createDataFrame([("the " * 20_000 + f"{i}",) for i in range(60)] + [("zebra",)], "text string")
    model, _ = language_model.learn(rows, tokenizer("word_bpe_49k.json"))
    number = lambda word: language_model._chains(pa.array([word]), model.tokenizer_file, model.numbers)[0][1]
    assert model.attention.bias[number("zebra")] == pytest.approx(model.attention.bias[number("giraffe")] + np.log(1.1 / 0.1), abs=1e-3)


def test_checksums_of_jobs(spark, data_dir):
    from lapstream.llm import jobs

    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in jobs.documents(spark, folder).collect()}
    for r in jobs.interleaved_shards_job(spark, folder).collect():
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
