"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand for letters made plain, punctuation
to spaces. An Aho-Corasick automaton then finds the lexicon's words and word beginnings in one pass. A
term's weight is how much likelier it makes a labelled document toxic. Phrases in which a term is mostly harmless
cancel it. The sum of weights is set against the text's length by a logistic model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.llm.linking import small
from lapstream.llm.texts import slices, text_array

# Learning uses about this many labelled documents at most, chosen by a hash of their ids.
TRAINING_ROWS = 50_000
# A term must occur in this many toxic documents, and be this much likelier there (as a logarithm).
LEAST_DOCUMENTS, LEAST_WEIGHT = 3, 3.0
# Beginnings of words that are terms of their own, so that endings don't matter.
BEGINNINGS = (4, 5, 6)
TOXIC_FROM = 0.3
_NEXT_WORD = re.compile(" *([^ ]*)")

# Look-alikes of Latin letters among Cyrillic and Greek ones, and digits and signs used for letters.
_FOLDED = str.maketrans("асеорхуіјѕԁһκνοτ" + "014357@$", "aceopxyijsdhkvot" + "oiaestas") | {
    ord(c): " " for c in " \t\n\x0b\x0c\r.,;:!?\"'()[]{}<>|/\\*#%&+=_~^`-"
}


def folded(text: str) -> str:
    """The text as the automaton reads it, with a space on either side."""
    return f" {text.lower().translate(_FOLDED)} "


def _terms(text: str) -> set[str]:
    words = set(folded(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) > n}


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    harmless: frozenset[str]  # two words in a row, of which one is or begins with a term
    model: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(term, (len(term), weight))
        if self.weights:
            automaton.make_automaton()
        return automaton

    def hits(self, automaton: ahocorasick.Automaton, text: str) -> dict[int, float]:
        """The heaviest term at each place of a folded text, without those in harmless phrases."""
        found: dict[int, float] = {}
        if self.weights:
            for end, (length, weight) in automaton.iter(text):
                start = end - length + 1
                found[start] = max(weight, found.get(start, 0.0))
        if self.harmless:
            found = {s: w for s, w in found.items() if not self.harmless.intersection(phrases(text, s))}
        return found

    def features(self, automaton: ahocorasick.Automaton, text: str) -> tuple[float, float, float]:
        text = folded(text)
        total = sum(self.hits(automaton, text).values())
        return 1.0, float(np.log1p(total)), float(np.log1p(len(text) / 6)) if total else 0.0


def phrases(text: str, start: int) -> list[str]:
    """The word at the space ``start`` of a folded text, together with the one after it and the one before."""
    end = text.index(" ", start + 1)
    word, after = text[start + 1 : end], _NEXT_WORD.match(text, end)[1]
    last = start
    while last > 0 and text[last - 1] == " ":
        last -= 1
    before = text[text.rfind(" ", 0, last) + 1 : last]
    return [f"{word} {after}".rstrip(), f"{before} {word}".lstrip()]


def _labelled_strings(name: str, pairs: list[tuple[str, int]]) -> pa.RecordBatch:
    strings, labels = pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.int64())
    return pa.RecordBatch.from_arrays([strings, labels], [name, "toxic"])


def learn(labelled: DataFrame) -> Lexicon:
    """A lexicon from columns ``text`` and ``toxic`` (0 or 1); rows without a label are left out.

    Terms and phrases come to the driver, so the rows must be bounded, as those of :func:`training_rows` are.
    """
    labelled = labelled.filter("toxic in (0, 1)").select("text", "toxic").distinct()

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            pairs = [
                (term, label)
                for text, label in zip(text_array(batch, "text").to_pylist(), batch.column("toxic").to_pylist())
                for term in _terms(text)
            ]
            yield _labelled_strings("term", pairs)

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = labelled.selectExpr("text", "cast(toxic as long) toxic").mapInArrow(terms, "term string, toxic long")
    counts = counted.groupBy("term").agg(F.sum("toxic").alias("n"), F.count(F.lit(1)).alias("all"))
    weight = F.log((F.col("n") + 0.5) / (toxic + 1)) - F.log((F.col("all") - F.col("n") + 0.5) / (clean + 1))
    chosen = counts.filter(F.col("n") >= LEAST_DOCUMENTS).select("term", weight.alias("weight"))
    chosen = chosen.filter(F.col("weight") >= LEAST_WEIGHT)
    lexicon = Lexicon({r.term: r.weight for r in chosen.collect()}, frozenset())

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in slices(batches, "text"):
            found = [
                (phrase, label)
                for text, label in zip(map(folded, text_array(batch, "text").to_pylist()), batch.column("toxic").to_pylist())
                for phrase in {p for start in lexicon.hits(automaton, text) for p in phrases(text, start)}
            ]
            yield _labelled_strings("phrase", found)

    used = labelled.selectExpr("text", "cast(toxic as long) toxic").mapInArrow(uses, "phrase string, toxic long")
    harmless = (
        used.groupBy("phrase")
        .agg(F.sum("toxic").alias("n"), F.count(F.lit(1)).alias("all"))
        .filter(F.col("all") - F.col("n") >= LEAST_DOCUMENTS)
        .filter(F.col("n") * 10 <= F.col("all"))
    )
    lexicon = Lexicon(lexicon.weights, frozenset(r.phrase for r in harmless.collect()))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in slices(batches, "text"):
            rows = [lexicon.features(automaton, t) for t in text_array(batch, "text").to_pylist()]
            columns = np.array(rows, float).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("toxic")], ["a", "b", "c", "toxic"])

    rows = labelled.selectExpr("text", "cast(toxic as long) toxic").mapInArrow(measured, "a double, b double, c double, toxic long")
    data = np.array([tuple(r) for r in rows.collect()], float).reshape(-1, 4)  # at most TRAINING_ROWS rows
    return Lexicon(lexicon.weights, lexicon.harmless, tuple(_logistic(data[:, :3], data[:, 3])))


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull towards 0."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - 0.01 * weights
        bend = (features * (chance * (1 - chance))[:, None]).T @ features + 0.01 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def training_rows(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``text`` and ``toxic`` of about TRAINING_ROWS labelled documents at most."""
    share = min(1.0, TRAINING_ROWS / max(labels.count(), 1))
    drawn = labels.filter(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select(id_column, "text").join(small(drawn.select(id_column, "toxic")), id_column).select("text", "toxic")


def score(docs: DataFrame, lexicon: Lexicon, *, id_column: str = "doc_id") -> DataFrame:
    """Each document's id and ``score``, its chance of being toxic. NULL texts are scored as empty ones."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in slices(batches, "text"):
            rows = [lexicon.features(automaton, t) for t in text_array(batch, "text").to_pylist()]
            values = np.array(rows, float).reshape(-1, 3) @ np.array(lexicon.model)
            chances = 1 / (1 + np.exp(-np.clip(values, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chances)], [id_column, "score"])

    rows = docs.selectExpr(f"`{id_column}` id", "text")
    return rows.mapInArrow(scored, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, score double")
