"""Phrase mining, the source audit and personal data against plain Python, on texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from lapstream.llm import jobs, personal_data
from lapstream.llm.collocations import collocations
from lapstream.llm.source_audit import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, phrase string, count long, term string, id long"


def lowered(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["the", "The", "old", "mill", "é", "São", "\x01x", "a-b", "%20", "x" * 5000] + [f"w{i}" for i in range(30)]
    texts = [None, "", " \n\t", ".,;", "the old mill", "the old\tmill. The old mill" * 20]
    for _ in range(300):
        text = " ".join(draw.choices(words, [30, 9, 20, 20, 5, 5, 3, 3, 3, 0.05] + [1] * 30, k=draw.randint(1, 60)))
        texts.append(text.replace("w7", "\n").replace("w8", "red,").replace("w9", "  "))
    texts += ["a passage that is often repeated, word by word"] * 60
    langs = [None, "", "en", "en", "en", "d e%\t", "und"]
    return [(i, t, draw.choice(langs), draw.choice([None, "", "s1", "s1", "s2"]), None, "p", 1, "t", 2) for i, t in enumerate(texts)]


def mined(rows, least, covered, reported):
    """Counts all phrases in one table, and compares each with all longer ones."""
    counts, totals = collections.Counter(), collections.Counter()
    for row in rows:
        lang = "und" if row[2] is None else row[2]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(row[1])):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    candidates = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    parts = {
        (lang, words[i:j])
        for (lang, words), n in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * n >= covered * counts[lang, words[i:j]]
    }
    ranked = collections.defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in parts:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda cut: 2_000_000 * a // sum(cut))
            ranked[lang].append((-(2_000_000 * a // (left + right)), -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:reported], 1)
    )


@pytest.mark.parametrize("least, covered, reported", [(30, 80, 2000), (2, 60, 40)])
def test_collocations_match_a_table_of_all_phrases(spark, rows, least, covered, reported):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sorted(map(tuple, collocations(docs, least=least, covered=covered, reported=reported).collect()))
    assert found == mined(rows, least, covered, reported) and len(found) > 10


def test_empty_table_has_no_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).count() == source_divergence(empty).count() == 0


def compared(rows, least=3, reported=200):
    """Every share of every source, one by one."""
    counts, documents, groups = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for _, text, lang, source, *_ in rows:
        group = (lang or "", source or "")
        groups.add(group)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[group].update(terms)
        documents.update((group[0], term) for term in set(terms))
    result = []
    for lang in {lang for lang, _ in groups}:
        kept = [term for (of, term), n in documents.items() if of == lang and n >= least]
        sources = [source for of, source in groups if of == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), collections.Counter()))
        share = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((share[s][t] - q) ** 2 // q for t, q in share[o].items()), o.encode()) for o in sources if o != s]
            terms = [
                (-((share[s][t] - q) ** 2 // q), t.encode()) for t, q in whole.items() if counts[lang, s][t] and share[s][t] > q
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:reported])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_sources_match_a_comparison_of_all_shares(spark, rows, digest_bits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = source_divergence(docs, reported=7, digest_bits=digest_bits)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == compared(rows, reported=7)


def patterns(text):
    """Personal data by the plain patterns, which may take quadratic time."""

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(part) <= 255 for part in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    ]
    return sorted(
        (m.start(), kind, m.end())
        for kind, (pattern, good) in enumerate(tests)
        for m in re.finditer(pattern, text)
        if good(m[0], re.sub("[^0-9]", "", m[0]))
    )


def test_clear_cases_match_the_plain_patterns():
    draw = random.Random(8)
    for _ in range(20_000):
        text = "".join(draw.choices("12.5@a-b+ ()_9%é\n", k=draw.randint(0, 40)))
        assert personal_data.clear_cases(text) == patterns(text), text
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + " " * 300_000, "x1" * 150_000):
        personal_data.clear_cases(text)


# Numbers and addresses made up for the test; the card numbers have a valid check sum.
PHONES = ["+1 (207) 555-%04d" % i for i in range(0, 6000, 100)]
CARDS = ["4111111111111111", "4012888888881881", "4222222222222220"]


def test_field_finds_numbers_that_run_together_and_leaves_others(spark):
    texts = [f"call {phone} or write to him.{i}@mail.example.com about version 2.{i} of {1900 + i}" for i, phone in enumerate(PHONES)]
    texts += [f"paid with {card} at 10.0.{i}.1 in room {i}" for i, card in enumerate(CARDS * 20)]
    field = personal_data.fit([personal_data.excerpt(text) for text in texts])
    text = f"Call {PHONES[3]} {CARDS[0]} today. Version 2.4 of 1950, room 7."
    assert personal_data.clear_cases(text) == []
    (spans,) = personal_data.find([text], field)
    assert [(text[start:end], kind, clear) for start, kind, end, clear in spans] == [(PHONES[3], 3, False), (CARDS[0], 2, False)]
    assert personal_data.masked(text, spans) == "Call [phone] [card] today. Version 2.4 of 1950, room 7."
    docs = spark.createDataFrame([(None, None), (1, ""), (2, texts[0]), (2, texts[0])], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.personal_data(docs, field).collect()}
    assert found == {None: [], 1: [], 2: [("phone", 5, 22, True), ("email", 35, 57, True)]}
    assert personal_data.personal_data(docs.limit(0), field).count() == 0


def test_personal_data_of_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in jobs.documents(spark, folder).collect()}
    rows = jobs.personal_data_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = patterns(texts[r.doc_id])
        listed = [f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in base]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) or not listed
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == kind for s in base) for kind in range(4)]
