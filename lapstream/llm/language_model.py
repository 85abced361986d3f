"""Log-probabilities of documents under a language model learned from the corpus.

A text is the chain of its words' subword ids, and an end. A causal self-attention model reads the ids before and
predicts the next one. It starts from the exact count of every id and trains on the whole of every training
document: in each round, every task trains a copy of the model on its own texts, and the copies are averaged, each
row of weights by how often a task used it. Long texts are read in overlapping windows, each id scored once.

As a baseline, every word is also scored by its own count in the training documents, smoothed by 0.1.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.llm.attention import WIDTH, Attention, windows
from lapstream.llm.texts import bounds, slices, text_array, words
from lapstream.llm.token_files import _encoder

# Stand for a text's end, and for a word that the tokenizer drops, where no tokenizer of 16 bits has an id.
END, DROPPED = 65534, 65535
# Counts are sent to all tasks for words with at least this share of all, at most a million; others are joined.
FREQUENT = 1e-6
# Each training document is read in one of the rounds.
ROUNDS = 4
RATE = 0.15
TRAINED_BYTES = 2 << 20
SMOOTHING = 0.1


@dataclass(frozen=True)
class Counts:
    """Sorted keys with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


@dataclass(frozen=True)
class LanguageModel:
    tokenizer_file: str
    tokens: int  # in the training documents, ends included
    distinct: int
    documents: int
    words: Counts  # by hash; only frequent ones
    numbers: np.ndarray  # the attention model's number of each subword id
    attention: Attention


def _chains(texts: pa.Array, tokenizer_file: str, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts' subwords one after another, each text between two ends, and each text's length."""
    owner, codes, distinct = words(texts)
    return _chained(owner, codes, distinct, len(texts), tokenizer_file, numbers)


def _chained(
    owner: np.ndarray, codes: np.ndarray, distinct: pa.Array, count: int, tokenizer_file: str, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = _encoded(distinct, tokenizer_file)
    found, sizes = numbers[np.frombuffer(b"".join(encoded), "<u2")], np.array([len(e) // 2 for e in encoded], np.int64)
    size = sizes[codes]
    # From a subword's place among all words' to its place among the distinct ones'.
    shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(size) - size)
    subwords = found[np.repeat(shift, size) + np.arange(size.sum())]
    length = np.bincount(owner, size, count).astype(np.int64) + 1
    last = np.cumsum(length + 1) - 1
    flat, inside = np.full(len(subwords) + 2 * count, numbers[END]), np.ones(len(subwords) + 2 * count, bool)
    inside[last], inside[last - length] = False, False
    flat[inside] = subwords
    return flat, length


def _encoded(distinct: pa.Array, tokenizer_file: str) -> list[bytes]:
    encoder = _encoder(tokenizer_file)
    return [encoder._word(w) or b"\xff\xff" for w in distinct.to_pylist()]


def _word_hashes(distinct: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64).view(np.int64)


def learn(docs: DataFrame, tokenizer_file: str) -> tuple[LanguageModel, DataFrame]:
    """The model, and the count of every word by its hash, from the texts of ``docs``.

    All texts are counted, and all train the model. The tokenizer must have fewer than 65,534 ids.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, codes, distinct = words(pc.ascii_lower(text_array(batch, "text")))
            counts = np.bincount(codes, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([distinct, pa.array(_word_hashes(distinct)), pa.array(counts)], ["word", "hash", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, hash long, n long")
    counts = counted.groupBy("hash", "word").agg(F.sum("n").alias("n")).checkpoint()
    known, distinct = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    known, documents = known or 0, docs.count()

    def subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = _encoded(batch.column("word"), tokenizer_file)
            ids = np.frombuffer(b"".join(encoded), "<u2")
            n = np.repeat(batch.column("n").to_numpy(zero_copy_only=False), [len(e) // 2 for e in encoded])
            found = np.bincount(ids, n, 65536).astype(np.int64)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["id", "n"])

    ids = counts.select("word", "n").mapInArrow(subwords, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    share = np.full(65536, SMOOTHING)
    share[ids["id"].to_numpy()] += ids["n"].to_numpy()
    share[END] += documents
    # Ids that the tokenizer doesn't have get no number.
    existing = np.concatenate([np.arange(_encoder(tokenizer_file).tokenizer.get_vocab_size()), [END, DROPPED]])
    order = existing[np.argsort(-share[existing], kind="stable")]
    numbers = np.zeros(65536, np.int64)
    numbers[order] = np.arange(len(order))
    often = counts.filter(F.col("n") >= FREQUENT * known).toArrow()  # at most a million words
    attention = _train(docs.select("text"), Attention(len(order), share[order]), tokenizer_file, numbers)
    model = LanguageModel(
        tokenizer_file, known + documents, distinct + (documents > 0), documents, _sorted(often["hash"], often["n"]), numbers, attention
    )
    return model, counts.select("hash", "n")


def _sorted(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> Counts:
    keys, counts = keys.to_numpy().astype(np.int64), counts.to_numpy().astype(np.int64)
    order = np.argsort(keys)
    return Counts(keys[order], counts[order])


def _train(texts: DataFrame, model: Attention, tokenizer_file: str, numbers: np.ndarray) -> Attention:
    """Train the model on all texts, in tasks."""
    names = list(model.weights)
    ends = np.cumsum([len(model.weights[n]) for n in names])
    squares = {n: np.zeros((len(w), 1), np.float32) for n, w in model.weights.items()}
    columns = [f"c{i}" for i in range(WIDTH + 1)]  # a row's weights and its squares
    stacked = lambda: np.hstack([np.vstack([model.weights[n] for n in names]), np.vstack([squares[n] for n in names])])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, slopes = copy.deepcopy(model), copy.deepcopy(squares)
        uses = np.zeros(ends[-1], np.int64)
        for batch in slices(batches, "text", TRAINED_BYTES):
            flat, length = _chains(pc.ascii_lower(text_array(batch, "text")), tokenizer_file, numbers)
            places, _, counted = windows(np.cumsum(length + 1) - length - 1, length)
            ids, targets = flat[places], flat[places + 1]
            own.train(ids, targets, counted, slopes, RATE)
            found = own.uses(ids, targets, counted)
            uses += np.concatenate([found[n] for n in names])
        after = np.hstack([np.vstack([own.weights[n] for n in names]), np.vstack([slopes[n] for n in names])])
        at = np.flatnonzero(uses)
        change = (after - stacked())[at].astype(float) * uses[at, None]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(uses[at]), *map(pa.array, change.T.copy())], ["row", "uses", *columns])

    schema = "row long, uses long, " + ", ".join(f"{c} double" for c in columns)
    for number in range(ROUNDS):
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
        sums = part.mapInArrow(trained, schema).groupBy("row").agg(F.sum("uses").alias("uses"), *[F.sum(c).alias(c) for c in columns])
        found = sums.toArrow()  # a row for each row of weights
        after = stacked()
        change = np.column_stack([found[c].to_numpy() for c in columns]) / found["uses"].to_numpy()[:, None]
        after[found["row"].to_numpy()] += change.astype(np.float32)
        for name, rows in zip(names, np.split(after, ends[:-1])):
            model.weights[name], squares[name] = rows[:, :WIDTH].copy(), rows[:, WIDTH:].copy()
    return model


def _score_batch(batch: pa.RecordBatch, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Words, score by the model, and for the baseline: known words, score, and the words to be looked up."""
    texts, count = pc.ascii_lower(text_array(batch, "text")), batch.num_rows
    owner, codes, distinct = words(texts)
    n_words = np.diff(bounds(owner, count))
    hashes = _word_hashes(distinct)
    seen = model.words.of(hashes)
    flat, length = _chained(owner, codes, distinct, count, model.tokenizer_file, model.numbers)
    places, _, scored = windows(np.cumsum(length + 1) - length - 1, length)
    text_of, total = np.repeat(np.arange(count), length + 1), np.zeros(count)
    for at in range(0, len(places), 512):
        part, own = places[at : at + 512], scored[at : at + 512]
        total += np.bincount(text_of[part[own]], model.attention.log_chances(flat[part], flat[part + 1], own), count)
    base = np.log10((seen + SMOOTHING) / (model.tokens + SMOOTHING * (model.distinct + 1)))
    known = seen[codes] > 0
    end = np.log10((model.documents + SMOOTHING) / (model.tokens + SMOOTHING * (model.distinct + 1)))
    rare_owner, rare_hash = owner[~known], hashes[codes[~known]]
    return (
        n_words + 1,
        total / np.log(10),
        np.bincount(owner[known], minlength=count) + (model.documents > 0),
        np.bincount(owner[known], base[codes[known]], count) + end,
        pa.ListArray.from_arrays(bounds(rare_owner, count).astype(np.int32), rare_hash),
    )


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Each document's tokens and log10 probabilities, by the model (``score``) and the baseline (``base_score``).

    Columns: the id, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` and
    ``score``. A NULL text is an empty one, of one token, its end. Rows that share an id are scored each by itself.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            found = [x if isinstance(x, pa.Array) else pa.array(x) for x in _score_batch(batch, model)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found], ["id", "n_tokens", "score", "n_known", "base", "rare"])

    rows = docs.selectExpr(f"`{id_column}` id", "text")
    kind = rows.schema["id"].dataType.simpleString()
    found = (
        rows.mapInArrow(scored, f"id {kind}, n_tokens long, score double, n_known long, base double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Words too rare for the table that all tasks have are looked up by a join.
    floor = float(model.tokens + SMOOTHING * (model.distinct + 1))
    rare = found.select("row", F.explode("rare").alias("hash")).join(counts, "hash", "left")
    seen = F.coalesce("n", F.lit(0))
    sums = rare.groupBy("row").agg(
        F.sum((seen > 0).cast("long")).alias("more_known"), F.sum(F.log10((seen + SMOOTHING) / floor)).alias("more")
    )
    return found.drop("rare").join(sums, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
