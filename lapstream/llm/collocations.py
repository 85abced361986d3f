"""Phrases that belong together, from counts of all word sequences of a corpus.

Counting needs one record for each place in the text: the up to four words that begin there. Sorted, these windows
are a stream in prefix order. All windows that begin with a phrase are neighbours, whatever its length, so one pass
over the stream sums every phrase, and rare ones go at once. No table of phrases is ever held in memory.

What is left is small. It is joined with itself by sort-merge joins, which advance two sorted streams in lockstep:
in prefix order for the count of each phrase's beginning and of its extensions to the right, in suffix order for the
count of its end and of its extensions to the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapstream.llm.stored import stored
from lapstream.llm.texts import end_to_end, slices

# Words in the longest phrase.
LONGEST = 4
# Times that a phrase must occur.
LEAST = 30
# Share of a phrase's occurrences, in percent, that lie in one longer phrase and make it a mere part of that.
COVERED = 80
# Phrases reported for each language.
REPORTED = 2000
# Documents, and windows of theirs, sampled to split the stream into ranges of like size. They steer only where
# windows are sorted, never the result.
SAMPLED_DOCUMENTS, SAMPLED_WINDOWS = 1_000, 10_000
# Text that a task cuts into windows at once.
SLICE_BYTES = 4 << 20
_BATCH = 200_000

# Bytes that end a piece of text, and those that only end a word.
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_GAPS = np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8)) | _BREAKS


def _language(lang: Column) -> Column:
    """The language as one word, so that it can lead every phrase of its stream; NULL counts as ``und``."""
    name = F.coalesce(lang, F.lit("und"))
    for character, code in (("%", "%25"), (" ", "%20"), ("\t", "%09")):
        name = F.replace(name, F.lit(character), F.lit(code))
    return name


def _language_name(word: Column) -> Column:
    for character, code in (("\t", "%09"), (" ", "%20"), ("%", "%25")):
        word = F.replace(word, F.lit(code), F.lit(character))
    return word


def _windows(batches: Iterator[pa.RecordBatch], longest: int, splitters: list[str]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each slice of texts in sorted order, with their counts and ranges.

    A window is the language and up to ``longest`` words of one piece of text, each followed by a space.
    """
    for batch in slices(batches, "text", SLICE_BYTES):
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
        # No piece of text goes on behind a line feed into the next document.
        data, ends_of_texts = end_to_end(texts)
        inside = np.concatenate(([False], ~_GAPS[data], [False]))
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        if not len(starts):
            continue
        # Every word followed by one space, end to end.
        kept = inside[1:].copy()
        kept[ends] = True
        spaced = np.append(data, np.uint8(32))
        spaced[ends] = 32
        offsets = np.concatenate(([0], np.cumsum(ends - starts + 1))).astype(np.int32)
        found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(spaced[kept].tobytes()))
        encoded = found.dictionary_encode()
        order = pc.array_sort_indices(encoded.dictionary).to_numpy()
        number = np.empty(len(order), np.uint64)
        number[order] = np.arange(1, len(order) + 1, dtype=np.uint64)
        word = number[encoded.indices.to_numpy()]
        vocabulary = pa.concat_arrays([pa.array([""]), encoded.dictionary.take(pa.array(order))])

        document = np.searchsorted(ends_of_texts, starts, side="left")
        languages = pc.binary_join_element_wise(batch.column("lang"), "", " ").dictionary_encode()
        language = languages.indices.to_numpy()[document]
        piece = np.concatenate(([0], np.cumsum(_BREAKS[data])))[starts]
        columns = [word]
        for ahead in range(1, longest):
            after = np.zeros_like(word)
            after[:-ahead] = np.where(piece[ahead:] == piece[:-ahead], word[ahead:], 0)
            columns.append(after)
        keys = [c << np.uint64(32) | d for c, d in zip(columns[::2], [*columns[1::2], np.zeros_like(word)])]
        order = np.lexsort([*keys[::-1], language])
        keys, language = [k[order] for k in keys], language[order]
        new = np.ones(len(order), bool)
        new[1:] = (language[1:] != language[:-1]) | np.any([k[1:] != k[:-1] for k in keys], axis=0)
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(order)))
        for begin in range(0, len(first), _BATCH):
            chosen = first[begin : begin + _BATCH]
            parts = [languages.dictionary.take(pa.array(language[chosen]))]
            parts += [vocabulary.take(pa.array(c[order[chosen]])) for c in columns]
            window = pc.binary_join_element_wise(*parts, "")
            places = _ranges(window, language[chosen], splitters)
            yield pa.RecordBatch.from_arrays(
                [window, pa.array(counts[begin : begin + _BATCH]), pa.array(places)], ["window", "count", "place"]
            )


def _ranges(window: pa.Array, language: np.ndarray, splitters: list[str]) -> np.ndarray:
    """The number of the range of each window, which are sorted within each language."""
    places = np.zeros(len(window), np.int32)
    if splitters:
        edges = np.concatenate(([0], np.flatnonzero(np.diff(language)) + 1, [len(window)]))
        for begin, end in zip(edges, edges[1:]):
            for place, splitter in enumerate(splitters, 1):
                low, high = begin, end
                while low < high:
                    middle = (low + high) // 2
                    if window[middle].as_py().encode() < splitter.encode():
                        low = middle + 1
                    else:
                        high = middle
                places[low:end] = place
    return places


def _phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sums for every phrase that begins a window of the sorted stream, batch by batch.

    A phrase within a batch has its whole count and is dropped if that is under ``least``. The phrases of the first
    and last window may go on in another batch or range; their parts are always returned.
    """
    for batch in batches:
        windows, counts = batch.column("window"), batch.column("count").to_numpy()
        if not len(windows):
            continue
        lists = pc.split_pattern(windows, " ")  # the last piece, behind the last space, is empty
        lengths = pc.list_value_length(lists).to_numpy() - 1
        codes = lists.flatten().dictionary_encode().indices.to_numpy()
        begins = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
        changed = np.zeros(len(windows), bool)
        changed[0] = True
        phrases, sums = [], []
        for words in range(1, int(lengths.max()) + 1):
            long = lengths >= words
            code = np.where(long, codes[np.minimum(begins + words - 1, len(codes) - 1)], -1)
            changed[1:] |= code[1:] != code[:-1]
            runs = np.flatnonzero(changed)
            total = np.add.reduceat(counts, runs)
            wanted = total >= least
            wanted[[0, -1]] = True
            wanted &= long[runs]
            texts = windows.take(pa.array(runs[wanted])).to_pylist()
            phrases += [" ".join(text.split(" ", words)[:words]) for text in texts]
            sums.append(total[wanted])
        yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(np.concatenate(sums))], ["phrase", "count"])


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``phrase, count`` of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Each phrase leads with its language's word; that word alone counts all words of the language.
    """
    texts = docs.select("text", _language(F.col("lang")).alias("lang"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def windows(texts: DataFrame, splitters: list[str]) -> DataFrame:
        cut = partial(_windows, longest=longest, splitters=splitters)
        return texts.mapInArrow(cut, "window string, count long, place int")

    share = min(1.0, SAMPLED_DOCUMENTS / max(docs.count(), 1))
    sampled = windows(texts.sample(share, seed=13), []).select("window").orderBy(F.xxhash64("window")).limit(SAMPLED_WINDOWS)
    sample = sorted((r.window for r in sampled.collect()), key=str.encode)
    splitters = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)} if sample else [], key=str.encode)

    stream = windows(texts, splitters).repartitionById(len(splitters) + 1, "place").sortWithinPartitions("window")
    parts = stream.select("window", "count").mapInArrow(partial(_phrases, least=least), "phrase string, count long")
    languages = F.instr("phrase", " ") == 0
    return parts.groupBy("phrase").agg(F.sum("count").alias("count")).filter((F.col("count") >= least) | languages)


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED, reported: int = REPORTED
) -> DataFrame:
    """The phrases of two and more words that belong together most, up to ``reported`` for each language.

    A phrase with count ``a`` is cut where its parts, with counts ``l`` and ``r``, score least; the score is
    2,000,000 a / (l + r), rounded down, and the first such cut counts. Phrases that mostly occur within one longer
    phrase are left out. ``n`` is the number of words of the language.

    Texts are lower-cased (A to Z) and phrases don't run across punctuation or line ends. NULL and empty texts have no
    words, a NULL language counts as ``und``, repeated rows count each, and other columns don't matter. An empty table
    gives an empty result.
    """
    counts = stored(phrase_counts(docs, longest, least))
    words = F.split("phrase", " ")
    size = F.size(words)  # the language is the first

    def joined(first: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(words, first, length), " ")

    candidates = counts.filter(size > 2).withColumnRenamed("count", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 2)).alias("k")).select(
        "phrase", "a", "k",
        joined(1, F.col("k") + 1).alias("begin"),
        F.concat_ws(" ", words[0], joined(F.col("k") + 2, size)).alias("end"),
        (size - 2).alias("last"),
    )
    # In prefix order, beginnings meet their counts; in suffix order, ends do.
    begins = counts.select(F.col("phrase").alias("begin"), F.col("count").alias("l")).hint("merge")
    ends = counts.select(F.col("phrase").alias("end"), F.col("count").alias("r")).hint("merge")
    cuts = cuts.join(begins, "begin").join(ends, "end")
    wide = "decimal(38,0)"
    score = F.expr(f"(cast(a as {wide}) * 2000000) div (cast(l as {wide}) + cast(r as {wide}))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("phrase", "a").agg(weakest).select("phrase", "a", "cut.l", "cut.r", "cut.score")

    # A longer phrase that covers this one covers it no less with one word more than this one.
    to_right = cuts.filter("k = last").select(F.col("begin").alias("phrase"), "a")
    to_left = cuts.filter("k = 1").select(F.col("end").alias("phrase"), "a")
    extended = to_right.unionAll(to_left).groupBy("phrase").agg(F.max("a").alias("within"))
    part = F.col("within").cast(wide) * 100 >= F.col("a").cast(wide) * covered
    whole = scored.join(extended.hint("merge"), "phrase", "left").filter(~F.coalesce(part, F.lit(False)))

    language = whole.withColumns({"word": words[0], "phrase": joined(2, size)})
    order = Window.partitionBy("word").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = language.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= reported)
    totals = counts.filter(size == 1).select(F.col("phrase").alias("word"), F.col("count").alias("n"))
    return ranked.join(totals, "word").select(
        _language_name(F.col("word")).alias("lang"), F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
