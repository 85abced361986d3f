"""Deduplication of lines across the whole corpus, small differences allowed.

A line is the set of all its five-character shingles, so an edit changes only the few around it, with or without
spaces between words. Its MinHash signature is the smallest number in the set under each of several hash functions.
Lines that agree in a band of the signature fall into a bucket together. In a large corpus most of them do so by
chance. A sketch of each set, far smaller than the text, tells how much two sets differ at least, so lines that are
similar to no other of their bucket leave it early, and the rest of it is split into groups. These are compared on their full sets, similar ones form
components, and of each component only the first line by document id and position stays.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapstream.llm.linking import similar_groups, small
from lapstream.llm.near_duplicates import mixed
from lapstream.llm.stored import stored
from lapstream.llm.texts import bounds, slices

# Lines are linked at this Jaccard similarity of their shingles.
PERCENT = 80
# A pair at that similarity misses all bands 3 times in 1,000, one at 90 % 3 times in 100,000.
BANDS, ROWS = 8, 3
# Characters in a shingle.
LENGTH = 5
# Signatures are made for about this many bytes of text at once, which fit a core's cache.
SIGNED_BYTES = 1 << 17
# Sketches have a power of two of 64-bit words, from this many up, and at least a bit for this many shingles.
SKETCH_WORDS, SKETCHED = 2, 1.5
# Larger buckets keep all their lines together.
SIFTED_ROWS = 1 << 16
# Pairs are compared in runs of about this many bytes of text.
COMPARED_BYTES = 1 << 19
# An odd number for each row of the signature.
_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_KEY = ["key", "key_too"]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that holds a word."""
    lines = docs.filter("doc_id is not null").select(
        "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "content")
    )
    return lines.filter(F.col("content").rlike(r"[^\x20\x09-\x0D]"))


def _keys() -> list[Column]:
    """128 bits of hash that stand for a line's text."""
    return [F.xxhash64("content").alias("key"), F.xxhash64(F.lit(1), "content").alias("key_too")]


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The line number and the hash of every shingle, in order; no line may be empty.

    A line of fewer than five characters has one shingle, all of them.
    """
    gap = "\n" * LENGTH
    text = np.frombuffer((gap.join(lines.to_pylist()) + gap).encode("utf-32-le"), np.uint32).astype(np.uint64)
    inside = text != 10
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    whole = inside[LENGTH - 1 :] & inside[: 1 - LENGTH]
    start = np.flatnonzero(whole | first[: 1 - LENGTH])
    total = np.zeros(len(text) - LENGTH + 1, np.uint64)
    for i in range(LENGTH):
        total = total * np.uint64(0x9E3779B97F4A7C15) + text[i : i + len(total)]
    return np.cumsum(first)[start] - 1, mixed(total[start])


def _bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes of the signature's bands for each set; sets lie one after another and begin at ``starts``.

    The hashes are well mixed already, so a row's own hash function only multiplies them by its own odd number.
    """
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    bands = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        found = np.full(len(starts), band, np.uint64)
        for factor in _FACTORS[band * ROWS : (band + 1) * ROWS]:
            found = mixed(found * np.uint64(0xC2B2AE3D27D4EB4F) + np.minimum.reduceat(short * factor, starts))
        bands[:, band] = found
    return bands


def _distinct(lines: pa.Array, shift: int) -> np.ndarray:
    """The distinct shingles of all lines in order: the line's number, then the upper ``shift`` bits of the hash."""
    line, hashes = _shingles(lines)
    found = np.sort(line.astype(np.uint64) << np.uint64(shift) | hashes >> np.uint64(64 - shift))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def _sketches(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """For each set, whether the number of its hashes that fall on a bit is odd.

    Sketches of two sets differ in at most as many bits as there are hashes in only one of the sets.
    """
    words = SKETCH_WORDS << np.ceil(np.log2(np.maximum(sizes / (64 * SKETCHED * SKETCH_WORDS), 1))).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(words)])
    bit = (hashes >> np.uint64(16)).astype(np.int64) & (64 * words - 1)[rows]
    odd = np.bincount(64 * offsets[rows] + bit, minlength=64 * offsets[-1]) & 1
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.packbits(odd.astype(np.uint8)).view(np.int64))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of distinct shingles, the sketch and the buckets of each line."""
    for batch in slices(batches, "content", SIGNED_BYTES):
        count = batch.num_rows
        shift = 64 - count.bit_length()
        items = _distinct(batch.column("content"), shift)
        rows, hashes = (items >> np.uint64(shift)).astype(np.int64), items << np.uint64(64 - shift)
        starts = bounds(rows, count)
        sizes = np.diff(starts)
        bands = (_bands(hashes, starts[:-1]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        buckets = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1))
        columns = [batch.column("id"), pa.array(sizes), _sketches(rows, hashes, sizes), buckets]
        yield pa.RecordBatch.from_arrays(columns, ["id", "size", "sketch", "buckets"])


def _groups(buckets: np.ndarray, sizes: np.ndarray, sketches: pa.Array, percent: int) -> np.ndarray:
    """A number for each line, the same for lines of a bucket that may be similar by their sizes and sketches.

    Lines in between connect others. ``buckets`` are in order.
    """
    group = np.arange(len(sizes))
    words = sketches.value_lengths().to_numpy(zero_copy_only=False)
    flat, starts = sketches.flatten().to_numpy().view(np.uint64), np.cumsum(words) - words
    for width in np.unique(words):
        # Pairs whose shorter sketch has this width; a longer one is folded to it.
        rows = np.flatnonzero((words >= width) & (sizes * percent <= sizes[words == width].max() * 100))
        size, short, folded = sizes[rows], words[rows] == width, np.empty((len(rows), width), np.uint64)
        for longer in np.unique(words[rows]):
            at = np.flatnonzero(words[rows] == longer)
            whole = flat[starts[rows[at]][:, None] + np.arange(longer)]
            folded[at] = np.bitwise_xor.reduce(whole.reshape(len(at), -1, width), axis=1)
        ends = np.searchsorted(buckets[rows], buckets[rows], side="right")
        left, step = np.arange(len(rows)), 1
        while len(left := left[left + step < ends[left]]):
            a, b = left, left + step
            apart = (group[rows[a]] != group[rows[b]]) & (short[a] | short[b])
            apart &= np.minimum(size[a], size[b]) * 100 >= np.maximum(size[a], size[b]) * percent
            a, b = a[apart], b[apart]
            differ = np.bitwise_count(folded[a] ^ folded[b]).sum(1, dtype=np.int64)
            similar = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
            group = _merged(group, rows[a[similar]], rows[b[similar]])
            step += 1
    return group


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups after those of ``a`` and ``b`` are joined; each is named by its first member."""
    while (group[a] != group[b]).any():
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group[group] != group).any():
            group = group[group]
    return group


def _sifted(signed: DataFrame, percent: int) -> DataFrame:
    """``bucket`` and ``id`` of lines that may be similar, with a bucket for each group of them."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, crowded = None, None
        for batch in itertools.chain(batches, [None]):
            parts = [b for b in (rest, batch) if b]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            buckets = rows.column("bucket").to_numpy()
            # The last bucket may go on in the next batch.
            end = int(np.searchsorted(buckets, buckets[-1])) if batch else len(buckets)
            whole = buckets == crowded
            if len(buckets) - end > SIFTED_ROWS or whole[-1]:
                crowded, end = buckets[-1], len(buckets)
                whole |= buckets == crowded
            rest, rows, buckets, whole = rows.slice(end), rows.slice(0, end), buckets[:end], whole[:end]
            group = np.full(end, 2**32 - 1)
            others = rows.filter(pa.array(~whole))
            if others.num_rows:
                group[~whole] = _groups(buckets[~whole], others.column("size").to_numpy(), others.column("sketch"), percent)
            kept = whole.copy()
            kept[~whole] = np.bincount(group[~whole])[group[~whole]] > 1
            found = pa.array((buckets.astype(np.int64) << 32 | group)[kept])
            yield pa.RecordBatch.from_arrays([found, rows.column("id").filter(pa.array(kept))], ["bucket", "id"])

    members = signed.select(F.explode("buckets").alias("bucket"), "id", "size", "sketch")
    return members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sift, "bucket long, id long")


def _compare(both: DataFrame, percent: int) -> DataFrame:
    """Pairs of lines compared on all their shingles, which are made here and never stored.

    ``own`` lists as many shingles that the centre lacks as any similar line that has one must share one of.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "items", COMPARED_BYTES), "centre_items", COMPARED_BYTES):
            count = batch.num_rows
            shift = 64 - count.bit_length()
            row = lambda shingles: (shingles >> np.uint64(shift)).astype(np.int64)
            items, others = _distinct(batch.column("items"), shift), _distinct(batch.column("centre_items"), shift)
            both = np.sort(np.concatenate([items, others]))
            shared = both[1:][both[1:] == both[:-1]]
            size, other_size, common = (np.bincount(row(x), minlength=count) for x in (items, others, shared))
            similar = common * 100 >= (size + other_size - common) * percent

            many = batch.column("many").to_numpy(zero_copy_only=False)
            own = items[many[row(items)]]
            own = own[~np.isin(own, shared, assume_unique=True)]
            starts = bounds(row(own), count)
            needed = np.maximum(1, -(-size * percent // 100) - common)
            own = own[np.arange(len(own)) - starts[row(own)] < (size - common - needed + 1)[row(own)]]
            values = (own >> np.uint64(shift - 32)).astype(np.uint32).view(np.int32)
            lists = pa.ListArray.from_arrays(bounds(row(own), count).astype(np.int32), values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("centre"), *map(pa.array, (size, common, similar)), lists],
                ["id", "centre", "size", "common", "similar", "own"],
            )

    return both.select("id", "centre", "many", "items", "centre_items").mapInArrow(
        compared, "id long, centre long, size long, common long, similar boolean, own array<int>"
    )


def _meetings(buckets: DataFrame) -> DataFrame:
    """The rows ``bucket``, ``id`` without buckets that hold the same lines as another.

    Lines that differ little meet in most of their bands.
    """
    held = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("lines"))
    enough = held.filter("n > 1").groupBy("n", "lines").agg(F.min("bucket").alias("bucket"))
    return buckets.join(small(enough.select("bucket")), "bucket", "left_semi")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The lines that each document loses: ``doc_id``, ``dropped`` (0-based line numbers) and ``n_dropped``.

    Lines without a word always stay. Rows that share an id count as one document; rows without an id
    take no part and lose nothing. A NULL text has no lines.
    """
    lines = _lines(docs)
    places = stored(lines.select("doc_id", "line", *_keys()))
    contents = lines.select(F.xxhash64("content").alias("id"), "content")
    signed = contents.mapInArrow(_signed, "id long, size long, sketch array<long>, buckets array<int>").dropDuplicates(["id"])

    def items_of(ids: DataFrame) -> DataFrame:
        found = contents.join(small(ids), "id", "left_semi")
        return found.withColumnRenamed("content", "items").dropDuplicates(["id"])

    linked = similar_groups(_meetings(stored(_sifted(signed, percent))), items_of, percent, _compare)
    # Lines that are the smallest of their component aren't listed there.
    members = linked.unionAll(linked.select("component", "component")).distinct()
    groups = small(members.select(F.col("node").alias("key"), "component"))
    first = F.min(F.struct("doc_id", "line")).alias("first")
    texts = places.groupBy(*_KEY).agg(first, F.count(F.lit(1)).alias("copies"))
    texts = texts.join(groups, "key", "left").filter("copies > 1 or component is not null")
    texts = stored(texts)
    merged = texts.filter("component is not null").groupBy("component").agg(F.min("first").alias("stays"))
    stays = texts.join(merged, "component", "left").select(*_KEY, F.coalesce("stays", "first").alias("stays"))
    dropped = (
        places.join(stays, _KEY)
        .filter((F.col("doc_id") != F.col("stays.doc_id")) | (F.col("line") != F.col("stays.line")))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    )
    return docs.select("doc_id").join(dropped, "doc_id", "left").select(
        "doc_id",
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents, whose ids must be unique, without the lines that :func:`repeated_lines` names."""
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.array_contains("dropped", i))
    joined = docs.join(dropped.filter("n_dropped > 0").select("doc_id", "dropped"), "doc_id", "left")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.withColumn("text", text).select(*docs.columns)
