"""Quality rules: how far a document's letters and words are from its language's.

A reference is learned for every language from the whole corpus: how often each class of characters
occurs, and how often each common word. A document is compared with the reference of its language by
the Jensen-Shannon distance of both histograms. Prose of a language stays close to it; tables, lists,
capitals, markup and text in another language do not. Short texts scatter by chance, so a distance only counts
above a minimum length, and the distance expected from chance at a document's length is allowed for.

A document without a language, or in one with too little text for a reference, is compared with the language
whose common words it uses most. If it uses those of none as prose does, nothing tells how its language looks, and the
distances don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.llm.texts import bounds, slices, text_array, words

# Classes of characters, told by their first byte in UTF-8.
OTHER, LOWER, UPPER, DIGIT, SPACE, STOP, SYMBOL, WIDE, INNER = range(9)
CLASSES = 8  # INNER bytes belong to the character before them
# A word is common in its language if it makes up this share of all words there: at most 1,000 words are.
COMMON = 0.001
# A language needs this many words for a reference, whatever the size of the corpus: a common word then occurs
# ten times or more.
REFERENCE_WORDS = 10_000
# A document without a reference of its own uses a language if that language's common words are at least this part as
# frequent in it as they usually are. Prose comes to about 1 in its own language, and to at most 0.6 in others.
USED = 0.7


@dataclass(frozen=True)
class Rules:
    """Limits beyond which a document goes."""

    min_words: int = 50
    max_repeated: float = 0.5  # share of words in repeated three-word windows
    max_class_distance: float = 0.28
    max_word_distance: float = 0.26


@dataclass(frozen=True)
class Reference:
    classes: np.ndarray
    places: np.ndarray  # place in shares of every word of the vocabulary, and of all others
    shares: np.ndarray  # the last is that of all other words


@dataclass(frozen=True)
class References:
    vocabulary: dict[str, int]  # the common words of all languages, numbered
    languages: dict[str, Reference]


def _byte_classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[0x80:0xC0], table[0xC0:] = INNER, WIDE
    for kind, characters in (
        (LOWER, b"abcdefghijklmnopqrstuvwxyz"),
        (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (DIGIT, b"0123456789"),
        (SPACE, b" \t\n\x0b\f\r"),
        (STOP, b".,;:!?'\"()-"),
        (SYMBOL, b"#*$%&|<>"),
    ):
        table[list(characters)] = kind
    return table


_CLASS_OF_BYTE = _byte_classes()


def _class_counts(texts: pa.Array) -> np.ndarray:
    """Characters of each class in each text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    kinds = _CLASS_OF_BYTE[np.frombuffer(content, np.uint8)]
    cells = np.repeat(np.arange(len(texts)) * (CLASSES + 1), sizes) + kinds
    counts = np.bincount(cells, minlength=len(texts) * (CLASSES + 1))
    return counts.reshape(len(texts), CLASSES + 1)[:, :CLASSES]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    owner, lines = pc.list_parent_indices(lists), lists.flatten()
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    owner = owner.filter(worded).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = lines.filter(worded).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    distinct = np.unique(owner * (len(encoded.dictionary) + 1) + codes) // (len(encoded.dictionary) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _repeated_words(owner: np.ndarray, codes: np.ndarray, count: int) -> np.ndarray:
    """Words of each text that stand in a three-word window found twice or more in it."""
    if len(codes) < 3:
        return np.zeros(count, np.int64)
    _, pairs = np.unique(codes[:-1].astype(np.int64) << 32 | codes[1:], return_inverse=True)
    windows = pairs[:-1].astype(np.int64) << 32 | codes[2:]
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    # A stable sort keeps the windows of one text together among equal ones.
    order = inside[np.argsort(windows[inside], kind="stable")]
    same = (windows[order[1:]] == windows[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    found = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    marked = np.zeros(len(codes), bool)
    for step in range(3):
        marked[found + step] = True
    return np.bincount(owner[marked], minlength=count)


def _distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row's distribution from ``shares``, less what chance explains.

    A sample of n draws from the reference itself diverges from it by about (bins - 1) / (8 n ln 2) bits.
    """
    totals = counts.sum(1, keepdims=True)
    own = counts / np.maximum(totals, 1)
    middle = (own + shares) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(own > 0, own * np.log2(own / middle), 0).sum(1)
        right = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(1)
    chance = ((shares > 0).sum() - 1) / (8 * np.log(2) * np.maximum(totals[:, 0], 1))
    return np.sqrt(np.maximum((left + right) / 2 - chance, 0))


def learn_references(docs: DataFrame) -> References:
    """References of all languages with enough words, from all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = text_array(batch, "text")
            languages = batch.column("lang").dictionary_encode()
            kinds, names = languages.indices, languages.dictionary.to_pylist()
            kinds = pc.fill_null(kinds, len(names)).to_numpy(zero_copy_only=False).astype(np.int64)
            owner, codes, distinct = words(pc.ascii_lower(texts))
            cells, counts = np.unique(kinds[owner] << 32 | codes, return_counts=True)
            language = pa.array([*names, None], pa.string())
            yield pa.RecordBatch.from_arrays(
                [language.take(pa.array(cells >> 32)), distinct.take(pa.array(cells & (2**32 - 1))), pa.array(counts)],
                ["lang", "word", "n"],
            )
            classes = np.zeros((len(names) + 1, CLASSES), np.int64)
            np.add.at(classes, kinds, _class_counts(texts))
            # Character classes travel as words that hold a space, which no real word does.
            yield pa.RecordBatch.from_arrays(
                [
                    language.take(pa.array(np.repeat(np.arange(len(names) + 1), CLASSES))),
                    pa.array([f"class {k}" for k in range(CLASSES)] * (len(names) + 1)),
                    pa.array(classes.ravel()),
                ],
                ["lang", "word", "n"],
            )

    counted = docs.select("text", "lang").mapInArrow(count, "lang string, word string, n long")
    counts = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    is_class = F.col("word").contains(" ")
    sizes = counts.filter(~is_class & F.col("lang").isNotNull()).groupBy("lang").agg(F.sum("n").alias("words"))
    chosen = counts.join(F.broadcast(sizes.filter(F.col("words") >= REFERENCE_WORDS)), "lang")
    found: dict[str, dict[str, float]] = {}
    for row in chosen.filter(is_class | (F.col("n") >= COMMON * F.col("words"))).toLocalIterator():
        found.setdefault(row.lang, {})[row.word] = row.n if " " in row.word else row.n / row.words
    counted_classes = {x: np.array([shares.pop(f"class {k}", 0) for k in range(CLASSES)], float) for x, shares in found.items()}
    vocabulary = {w: i for i, w in enumerate(sorted({w for shares in found.values() for w in shares}))}
    references = {}
    for language, shares in sorted(found.items()):
        classes, common = counted_classes[language], sorted(shares)
        places = np.full(len(vocabulary) + 1, len(common), np.int32)
        places[[vocabulary[w] for w in common]] = np.arange(len(common))
        values = np.array([shares[w] for w in common] + [max(0.0, 1 - sum(shares.values()))])
        references[language] = Reference(classes / max(classes.sum(), 1), places, values)
    return References(vocabulary, references)


def _histograms(rows: np.ndarray, owner: np.ndarray, numbers: np.ndarray, reference: Reference) -> np.ndarray:
    """How often each text in ``rows``, a mask, has each common word of a language, and at last all others."""
    bins, at, own = len(reference.shares), np.cumsum(rows) - 1, rows[owner]
    cells = at[owner[own]] * bins + reference.places[numbers[own]]
    return np.bincount(cells, minlength=int(rows.sum()) * bins).reshape(-1, bins)


def _used(histogram: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How frequent a language's common words are in each text, as a part of how frequent they usually are."""
    own = histogram[:, :-1].sum(1) / np.maximum(histogram.sum(1), 1)
    return own / shares[:-1].sum() if len(shares) > 1 else np.zeros(len(own))


def _measure(batch: pa.RecordBatch, references: References, rules: Rules) -> dict[str, np.ndarray]:
    texts, count = text_array(batch, "text"), batch.num_rows
    classes = _class_counts(texts)
    owner, codes, distinct = words(texts)
    n_words = np.diff(bounds(owner, count))
    repeated = _repeated_words(owner, codes, count)
    vocabulary, names = references.vocabulary, list(references.languages)
    numbers = np.array([vocabulary.get(w, len(vocabulary)) for w in pc.ascii_lower(distinct).to_pylist()], np.int64)[codes]
    number_of = {x: i for i, x in enumerate(names)}
    language = np.array([number_of.get(x, -1) for x in batch.column("lang").to_pylist()], np.int64)
    unknown = language < 0
    if unknown.any():
        most = np.full(int(unknown.sum()), USED)
        nearest = np.full(len(most), -1)
        for number, name in enumerate(names):
            reference = references.languages[name]
            used = _used(_histograms(unknown, owner, numbers, reference), reference.shares)
            nearest[used >= most] = number
            most = np.maximum(most, used)
        language[unknown] = nearest
    class_distance, word_distance = np.zeros(count), np.zeros(count)
    for number in np.unique(language[language >= 0]):
        reference, rows = references.languages[names[number]], language == number
        class_distance[rows] = _distance(classes[rows], reference.classes)
        word_distance[rows] = _distance(_histograms(rows, owner, numbers, reference), reference.shares)
    failed = (n_words < rules.min_words) | (repeated > rules.max_repeated * n_words)
    far = (class_distance > rules.max_class_distance) | (word_distance > rules.max_word_distance)
    return {
        "n_words": n_words,
        "word_chars": classes.sum(1) - classes[:, SPACE],
        "n_symbols": classes[:, SYMBOL],
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & ~far,
        "class_distance": class_distance,
        "word_distance": word_distance,
    }


def measure(docs: DataFrame, rules: Rules = Rules(), *, id_column: str = "doc_id") -> DataFrame:
    """Every document's counts, distances and verdict.

    Columns: the id; ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` (too short, or mostly repetition); ``kept``; and both distances, which are 0
    where no language is near. A NULL text counts as empty, and so as too short.
    """
    references = learn_references(docs)
    kind = docs.schema[id_column].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _measure(batch, references, rules)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.values())], [id_column, *found])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.selectExpr(f"`{id_column}` id", "text", "lang").mapInArrow(
        measured,
        f"`{id_column}` {kind}, {counts}, base_failed boolean, kept boolean, class_distance double, word_distance double",
    )


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    references = learn_references(docs)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_measure(batch, references, rules)["kept"]))

    return docs.mapInArrow(good, docs.schema)
