"""Near-duplicate documents by fast similarity sketches.

A document is the set of its five-word shingles. Its sketch has a fixed number of coordinates, filled in
rounds: in each round every shingle is hashed to one coordinate and a value, and the smallest value of the
earliest round stays. After as many rounds as there are coordinates, each further round fills one given
coordinate, so all are filled at last, also for small sets. Two sketches agree in a coordinate with the
probability of the sets' similarity, with little scatter, at a cost of about one pass over the set.

Coordinates are banded; documents that agree in a whole band are candidates, and candidates are compared on
their full sets. Documents with the same set are treated as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapstream.llm.linking import similar_groups, small
from lapstream.llm.texts import bounds, slices, text_array, words
from lapstream.session import shared_dir

SHINGLE_WORDS = 5
# Sets are linked at this Jaccard similarity. At it, all bands of a pair differ once in 80,000 times.
PERCENT = 85
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS

_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit hashes, with each one's text number.

    A-Z count as a-z. A text with fewer than five words has one shingle, all of them; one without words has none.
    """
    owner, codes, distinct = words(pc.ascii_lower(texts))
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)[codes]
    counts = np.diff(bounds(owner, len(texts)))
    # A word that is missing at the end of a short text counts as 0.
    wanted = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), wanted)
    firsts = np.cumsum(counts) - counts
    start = np.arange(len(text)) - np.repeat(np.cumsum(wanted) - wanted, wanted) + firsts[text]
    ends = firsts[text] + counts[text]
    total = np.zeros(len(text), np.uint64)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    for i, factor in enumerate(_FACTORS):
        total += np.where(start + i < ends, padded[start + i], np.uint64(0)) * factor
    total = mixed(total)
    # A stable sort keeps the shingles of one text together among equal ones.
    order = np.argsort(total, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (total[order[1:]] != total[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    first = np.sort(order[new])
    return text[first], total[first]


def sketches(text: np.ndarray, items: np.ndarray, count: int) -> np.ndarray:
    """A row of coordinates for each of ``count`` sets; those of empty sets mean nothing."""
    sketch = np.full((count, COORDINATES), np.uint64(2**64 - 1))
    flat = sketch.reshape(-1)
    for step in range(2 * COORDINATES):
        if not len(items):
            break
        hashed = mixed(items + np.uint64((step + 1) * int(_FACTORS[0]) % 2**64))
        value = (hashed >> np.uint64(12)) | (np.uint64(step) << np.uint64(52))
        if step < COORDINATES:
            place = ((hashed & np.uint64(0xFFFFFFFF)) * np.uint64(COORDINATES) >> np.uint64(32)).astype(np.int64)
        else:
            place = np.int64(step - COORDINATES)
        np.minimum.at(flat, text * COORDINATES + place, value)
        unfilled = (sketch == np.uint64(2**64 - 1)).any(1)[text]
        text, items = text[unfilled], items[unfilled]
    return sketch


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two sums that identify the set, and the bands' hashes, for each document."""
    for batch in slices(batches, "text"):
        count = batch.num_rows
        text, items = shingles(text_array(batch, "text"))
        first, second = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
        np.add.at(first, text, items)
        np.add.at(second, text, mixed(items ^ _FACTORS[1]))
        coordinates = sketches(text, items, count).reshape(count, BANDS, ROWS)
        bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (count, BANDS)).copy()
        for row in range(ROWS):
            bands = mixed(bands * _FACTORS[2] + coordinates[:, :, row])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(np.bincount(text, minlength=count)),
                pa.array(first.view(np.int64)),
                pa.array(second.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, count * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).reshape(-1)),
            ],
            ["id", "size", "first", "second", "bands"],
        )


def _itemised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, items = shingles(text_array(batch, "text"))
        starts = bounds(text, batch.num_rows).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(starts, items.view(np.int64))], ["id", "items"]
        )


def near_duplicates(docs: DataFrame, percent: int = PERCENT, *, id_column: str = "doc_id") -> DataFrame:
    """The group of near copies that each document belongs to.

    Columns: the id (a long), ``n_shingles``, ``component_id`` (the smallest id that can be reached over links) and
    ``kept`` (whether that is the document itself). Documents without words are linked with none. Rows
    that share an id share its fate; a row without an id is kept unless a document with an id has the same set.
    """
    shared_dir(docs.sparkSession)
    rows = docs.selectExpr(f"cast(`{id_column}` as long) id", "text")
    described = rows.mapInArrow(
        _described, "id long, size long, first long, second long, bands array<long>"
    ).checkpoint()
    same = ["size", "first", "second"]
    classes = described.filter("size > 0").groupBy(*same).agg(F.min("id").alias("class")).checkpoint()
    # One document stands for all with the same set.
    standing = described.join(classes.select(F.col("class").alias("id")).filter("id is not null"), "id", "left_semi")
    buckets = standing.filter("size > 0").select("id", F.explode("bands").alias("bucket"))

    def items_of(ids: DataFrame) -> DataFrame:
        return rows.join(small(ids), "id", "left_semi").mapInArrow(_itemised, "id long, items array<long>")

    linked = similar_groups(buckets, items_of, percent)
    groups = classes.join(linked, F.col("class") == F.col("node"), "left").select(
        *same, F.coalesce("component", "class").alias("group")
    )
    return (
        described.select("id", *same)
        .join(groups, same, "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("group", "id").alias("component_id"),
        )
        .withColumn(
            "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.col("component_id").isNull())
        )
    )


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies that have a smaller id, with all their columns."""
    dropped = near_duplicates(docs, percent).filter("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
