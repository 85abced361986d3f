"""How the sources of each language differ in their use of words, to find those that need a closer look.

Texts of words are late to arrive. Each task stores its words beside 64-bit digests of them; counts are then
shuffled and summed by digest alone, from columns of fixed width. The smallest and the largest text of each digest tell
whether several words share it. Such words, hardly ever any, are counted by their text instead. For the words that are
reported, and only for those, digests lead back to texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapstream.llm.stored import stored
from lapstream.llm.texts import end_to_end, slices

# Documents of a language that must have a term, so that it counts there.
LEAST_DOCUMENTS = 3
# Terms reported for each source.
REPORTED = 200
# Shares are whole numbers of this unit, so that all sums are exact.
UNIT = 1_000_000_000
GROUP = ["lang", "source"]
_SLICE_BYTES = 16 << 20

# Bytes of letters: A to Z, a to z, and those of all characters beyond ASCII.
_CODES = np.arange(256)
_LETTERS = (_CODES >= 128) | ((_CODES | 32) >= ord("a")) & ((_CODES | 32) <= ord("z"))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of documents, how often each group has each term, and in how many documents."""
    names = ["lang", "source", "term", "count", "documents"]
    for batch in slices(batches, "text", _SLICE_BYTES):
        data, ends_of_texts = end_to_end(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
        inside = np.concatenate(([False], _LETTERS[data], [False]))
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        if not len(starts):
            continue
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]].tobytes()))
        encoded = found.dictionary_encode()
        document = np.searchsorted(ends_of_texts, starts)
        # Documents of one group get one number.
        pairs = pa.Table.from_arrays([batch.column(c) for c in GROUP], GROUP).append_column("row", pa.array(np.arange(batch.num_rows)))
        groups = pairs.group_by(GROUP, use_threads=False).aggregate([("row", "list")])
        lists = groups["row_list"].combine_chunks()
        group = np.empty(batch.num_rows, np.int64)
        group[lists.flatten().to_numpy()] = pc.list_parent_indices(lists).to_numpy()

        term = encoded.indices.to_numpy().astype(np.int64)
        size = len(encoded.dictionary)
        in_document, times = np.unique(document * size + term, return_counts=True)
        key = group[in_document // size] * size + in_document % size
        order = np.argsort(key, kind="stable")
        key, first = np.unique(key[order], return_index=True)
        parts = [groups[c].combine_chunks().take(pa.array(key // size)) for c in GROUP]
        counts = np.add.reduceat(times[order], first)
        documents = np.diff(np.append(first, len(order)))
        yield pa.RecordBatch.from_arrays(
            [*parts, encoded.dictionary.take(pa.array(key % size)), pa.array(counts), pa.array(documents)], names
        )


def _share(count: Column, total: Column) -> Column:
    """1 + floor(UNIT (count + 1) / total), exact beyond 64 bits."""
    wide = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), total.cast("decimal(38,0)"))
    fits = count < (2**63 - 1) // UNIT - 1
    return 1 + F.when(fits, F.call_function("div", (count + 1) * UNIT, total)).otherwise(wide)


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of each source of a language from each other one, summed over the terms that the task sees."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            shares = batch.column("shares").filter(pc.equal(langs.indices, i))
            p = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
            for source in range(p.shape[1]):
                apart = p[:, source, None] - p
                total[source] += (apart * apart // p).sum(axis=0)
    for lang, total in sums.items():
        one, other = np.indices(total.shape, dtype=np.int32)
        columns = [pa.array([lang] * total.size, pa.string()), *(pa.array(a.ravel()) for a in (one, other, total))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "one", "other", "value"])


def source_divergence(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, reported: int = REPORTED, digest_bits: int = 64
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs, and by which terms.

    Terms are runs of letters, A to Z lower-cased; a language keeps those in at least ``least_documents`` of its
    documents. Every source gives each kept term a share. The divergence of share p from share q is (p - q)²/q. In part
    ``pair`` the item is another source of the language, the value the divergence from it over all kept terms. In part
    ``term`` it is a term that the source uses more than its language does, up to ``reported`` of them.

    NULL texts, languages and sources count as empty ones. Sources without a term are compared too. Repeated rows count
    each, other columns don't matter, and an empty table gives an empty result. ``digest_bits`` may be lowered to make
    terms share digests; the result stays the same.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", *GROUP)])
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    schema = "lang string, source string, term string, count long, documents long"
    found = stored(rows.mapInArrow(_terms, schema).withColumn("digest", digest))

    spelled = stored(found.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = stored(spelled.filter("term <> last").select("digest"))
    # Words with a digest of their own need no text; the column isn't even read for them.
    alone = found.join(shared, "digest", "left_anti").select(*GROUP, "digest", F.lit("").alias("text"), "count", "documents")
    apart = found.join(shared, "digest", "left_semi").select(*GROUP, "digest", F.col("term").alias("text"), "count", "documents")
    term = ["lang", "digest", "text"]
    # One shuffle serves both sums: first those of each source, then those of the language.
    dealt = alone.unionAll(apart).repartition("lang", "digest")
    by_source = dealt.groupBy("source", *term).agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    uses = F.collect_list(F.struct("source", "count")).alias("uses")  # no longer than the list of sources
    kept = by_source.groupBy(*term).agg(uses, F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    kept = stored(kept.filter(F.col("documents") >= least_documents).drop("documents"))

    # One row per language with its sources, and what a count is divided by for a share.
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("words"))
    words = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.count").alias("words"))
    sources = rows.select(*GROUP).distinct().join(words, GROUP, "left").join(sizes.select("lang", "terms"), "lang", "left")
    total = (F.coalesce("words", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total")
    languages = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", total))).alias("sources"))
    languages = stored(languages.join(sizes.select("lang", (F.col("words") + F.col("terms")).alias("total")), "lang", "left"))

    joined = kept.join(languages, "lang")
    counts = F.map_from_entries("uses")
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at(counts, s["source"]), F.lit(0)), s["total"]))
    sums = joined.select("lang", shares.alias("shares")).mapInArrow(_pair_sums, "lang string, one int, other int, value long")
    sums = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    others = languages.select("lang", F.posexplode("sources").alias("one", "source"), "sources")
    others = others.select("lang", "one", "source.source", F.posexplode("sources").alias("other", "item")).filter("one <> other")
    pairs = others.join(sums, ["lang", "one", "other"], "left").select(
        *GROUP, F.lit("pair").alias("part"), F.col("item.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )

    q = _share(F.col("count"), F.col("total")).alias("q")
    whole = kept.join(languages.select("lang", "total"), "lang").select("lang", "digest", "text", q, "uses")
    own = languages.select("lang", F.explode("sources").alias("own")).select("lang", "own.*")
    uses = whole.select("lang", "digest", "text", "q", F.explode("uses").alias("use")).select("*", "use.*").drop("use")
    terms = uses.join(own, GROUP).withColumn("p", _share(F.col("count"), F.col("total")))
    terms = terms.filter("p > q").select(*GROUP, "digest", "text", _divergence(F.col("p"), F.col("q")).alias("value"))
    # Texts decide between equal values, so all terms with the last value that is reported need theirs.
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    last = terms.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= reported)
    last = stored(last.groupBy(*GROUP).agg(F.min("value").alias("last")))
    chosen = terms.join(last, GROUP).filter("value >= last").join(spelled.select("digest", "term"), "digest")
    item = F.when(F.col("text") == "", F.col("term")).otherwise(F.col("text")).alias("item")
    chosen = chosen.select(*GROUP, F.lit("term").alias("part"), item, "value")

    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    top = chosen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= reported)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)
