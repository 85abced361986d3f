"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find the clear cases. They miss numbers that run into one another or are written in another way the second
time. A skip-chain conditional random field finds those: a graph for each document whose nodes are the words with a
digit or an at sign. Neighbours are linked, and so are distant words with the same or nearly the same digits. Loopy
belief propagation passes messages along all links, so that what is known of one word counts for its repetitions.
Words within a span of the patterns are known; words without digits are no nodes, as they are never personal data here.

The field learns from the patterns' own spans on a sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# Labels: none, then for each kind its first word and its further words.
LABELS = 1 + 2 * len(KINDS)
# Documents, and nodes in each, that the field learns from at most.
TRAINING_DOCUMENTS, TRAINING_NODES = 5_000, 200
# Steps of gradient ascent, rounds of messages, and the pull of all weights towards zero.
STEPS, ROUNDS, PULL = 80, 6, 0.02
# A word belongs to a kind from this probability.
CERTAIN = 0.8
# Characters between two words that are still neighbours.
GAP = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or an at sign, from its first to its last letter or digit; a plus sign may lead.
_NODE = re.compile(r"(?:\+(?=[0-9]))?[^\W_](?:\S*[^\W_])?")
_MARKED = re.compile(r"[0-9@]\S*")


@dataclass
class Field:
    """Weights of the features for each label, of neighbours, and of words with the same or similar digits."""

    features: dict[str, int]
    own: np.ndarray
    links: np.ndarray  # neighbours, same digits, similar digits


def _luhn(digits: str) -> bool:
    """True if the digits pass the check sum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def clear_cases(text: str, unclear: list[str] | None = None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans that the patterns find, in order; each takes time in proportion to the text.

    Matches of the patterns that are no card or phone number are added to ``unclear``.
    """
    found, done = [], 0
    unclear = [] if unclear is None else unclear
    for sign in re.finditer("@", text):
        start, domain = sign.start(), _DOMAIN.match(text, sign.end())
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < sign.start():
            done = domain.end()
            found.append((start, 0, done))
    for span in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in span[0].split(".")):
            found.append((span.start(), 1, span.end()))
    for span in _CARD.finditer(text):
        if 12 <= len(digits := _digits(span[0])) <= 19 and _luhn(digits):
            found.append((span.start(), 2, span.end()))
        elif len(digits) >= 12:
            unclear.append(span[0])
    for span in _PHONE.finditer(text):
        if 9 <= len(_digits(span[0])) <= 15:
            found.append((span.start(), 3, span.end()))
        else:
            unclear.append(span[0])
    return sorted(found)


def _words(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every run without white space that has a digit or an at sign."""
    for mark in _MARKED.finditer(text):
        start = mark.start()
        while start and not text[start - 1].isspace():
            start -= 1
        yield start, mark.end()


def excerpt(text: str) -> str:
    """What the field can learn from in a text: its first marked words, with the gaps between neighbours."""
    parts, last = [], None
    for number, (start, end) in enumerate(_words(text)):
        if number == TRAINING_NODES:
            break
        parts.append(text[last:start] if last is not None and start - last <= GAP else " and ")
        parts.append(text[start:end] if end - start <= 200 else "and")
        last = end
    return "".join(parts)


def _nodes(text: str, clear: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, label) of the words with a digit or an at sign; labels follow the clear cases."""
    nodes, at = [], 0
    for word in _words(text):
        node = _NODE.search(text, *word)
        if not node:
            continue
        start, end = node.span()
        while at < len(clear) and clear[at][2] <= start:
            at += 1
        label, i = 0, at
        while i < len(clear) and clear[i][0] <= start:
            if clear[i][2] >= end:
                label = 1 + 2 * clear[i][1] + (clear[i][0] < start and bool(nodes) and nodes[-1][0] >= clear[i][0])
                break
            i += 1
        nodes.append((start, end, label))
    return nodes


def _described(texts: list[str], most: int | None = None) -> tuple[list, np.ndarray, list[np.ndarray]]:
    """All nodes as (text, start, end, label, features), how many each text has, and the three kinds of links."""
    nodes, sizes, links = [], [], ([], [], [])
    for number, text in enumerate(texts):
        found = _nodes(text, clear_cases(text))[:most]
        first, seen = len(nodes), ({}, {})
        for i, (start, end, label) in enumerate(found, first):
            word = text[start:end]
            digits = _digits(word)
            shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda run: f"9{len(run[0])};", word))[:60]
            features = [shape, re.sub("9[0-9]+;", "9", shape), f"digits {len(digits)}"]
            if len(digits) >= 12 and _luhn(digits):
                features.append("check sum")
            if i > first and start - nodes[-1][2] <= GAP:
                links[0].append((i - 1, i))
            else:
                features.append("begins")
            nodes.append((number, start, end, label, features))
            # Each word is linked with the last one like it, which passes on what it knows of earlier ones.
            alike = (word.lower() if "@" in word else digits, digits[-7:])
            for link, key, last in zip(links[1:], alike, seen):
                if len(key) >= 7:
                    if key in last and not (link is links[2] and links[1] and links[1][-1] == (last[key], i)):
                        link.append((last[key], i))
                    last[key] = i
        sizes.append(len(found))
    return nodes, np.array(sizes, np.int64), [np.array(link, np.int64).reshape(-1, 2) for link in links]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _beliefs(own: np.ndarray, links: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of each node's labels and of each link's pairs of labels, after some rounds of messages."""
    ends = np.concatenate(links)
    kind = np.repeat(np.arange(len(links)), [len(link) for link in links])
    to_second, to_first = np.zeros((2, len(ends), LABELS))
    pairs = weights[kind]
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, ends[:, 1], to_second)
        np.add.at(total, ends[:, 0], to_first)
        first, second = total[ends[:, 0]] - to_first, total[ends[:, 1]] - to_second
        to_second = _log_sum(first[:, :, None] + pairs, 1)
        to_first = _log_sum(second[:, None, :] + pairs, 2)
        to_second -= to_second.max(axis=1, keepdims=True)
        to_first -= to_first.max(axis=1, keepdims=True)
    joint = (first[:, :, None] + pairs + second[:, None, :]).reshape(len(ends), LABELS**2)
    joint -= _log_sum(joint, 1)[:, None]
    total = own.copy()
    np.add.at(total, ends[:, 1], to_second)
    np.add.at(total, ends[:, 0], to_first)
    return total - _log_sum(total, 1)[:, None], joint.reshape(-1, LABELS, LABELS), ends, kind


def _scores(nodes: list, field: Field) -> np.ndarray:
    found = [(i, field.features[f]) for i, node in enumerate(nodes) for f in node[4] if f in field.features]
    own = np.zeros((len(nodes), LABELS))
    if found:
        rows, features = np.array(found).T
        np.add.at(own, rows, field.own[features])
    return own


def fit(texts: list[str]) -> Field:
    """The field that makes the labels of the clear cases in ``texts`` likeliest, by gradient ascent.

    Where numbers run into one another, the patterns miss them. Such texts would teach that they are none.
    """

    def run_together(text: str) -> bool:
        clear_cases(text, unclear := [])
        return any(" " in match for match in unclear)

    texts = [text for text in texts if not run_together(text)]
    nodes, _, links = _described(texts, TRAINING_NODES)
    features = {f: i for i, f in enumerate(sorted({f for node in nodes for f in node[4]}))}
    field = Field(features, np.zeros((len(features), LABELS)), np.zeros((3, LABELS, LABELS)))
    if not nodes:
        return field
    labels = np.array([node[3] for node in nodes])
    rows, columns = np.array([(i, features[f]) for i, node in enumerate(nodes) for f in node[4]]).T
    parameters = [field.own, field.links]
    speed, spread = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        single, joint, ends, kind = _beliefs(_scores(nodes, field), links, field.links)
        missing = -np.exp(single)
        missing[np.arange(len(nodes)), labels] += 1
        joint = -np.exp(joint)
        joint[np.arange(len(ends)), labels[ends[:, 0]], labels[ends[:, 1]]] += 1
        slopes = [np.zeros_like(p) for p in parameters]
        np.add.at(slopes[0], columns, missing[rows])
        np.add.at(slopes[1], kind, joint)
        slopes[1][1:] += slopes[1][1:].transpose(0, 2, 1)  # like words have no order
        for p, slope, v, s in zip(parameters, slopes, speed, spread):
            slope -= PULL * p
            v += 0.1 * (slope - v)
            s += 0.01 * (slope**2 - s)
            p += 0.2 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return field


def find(texts: list[str], field: Field) -> list[list[tuple[int, int, int, bool]]]:
    """(start, kind, end, clear) of all personal data in each text, by start and kind."""
    spans = [[(*span, True) for span in clear_cases(text)] for text in texts]
    nodes, _, links = _described(texts)
    if not nodes:
        return spans
    own = _scores(nodes, field)
    known = np.array([node[3] for node in nodes])
    clear = np.flatnonzero(known)
    own[clear] = -50
    own[clear, known[clear]] = 50
    single, *_ = _beliefs(own, links, field.links)
    chances = np.exp(single)
    kinds = np.concatenate([chances[:, :1], chances[:, 1::2] + chances[:, 2::2]], axis=1)
    best, begins = kinds.argmax(axis=1), chances[:, 1::2] >= chances[:, 2::2]
    neighbours = set(links[0][:, 1].tolist())
    last = None
    for i, (number, start, end, label, _) in enumerate(nodes):
        kind = int(best[i]) - 1
        if label or kind < 0 or kinds[i, kind + 1] < CERTAIN:
            last = None
        elif last == (kind, i - 1) and i in neighbours and not begins[i, kind]:
            spans[number][-1] = (*spans[number][-1][:2], end, False)
            last = (kind, i)
        else:
            spans[number].append((start, kind, end, False))
            last = (kind, i)
    return [sorted(found) for found in spans]


def learn(docs: DataFrame) -> Field:
    """A field from a sample of up to about ``TRAINING_DOCUMENTS`` of the documents with a digit or an at sign."""
    marked = docs.select("text").filter(F.col("text").rlike("[0-9@]"))
    sampled = marked.sample(min(1.0, TRAINING_DOCUMENTS / max(marked.count(), 1)), seed=11)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(excerpt, batch.column("text").to_pylist()), pa.string())], ["text"])

    return fit(sorted(r.text for r in sampled.mapInArrow(cut, "text string").limit(2 * TRAINING_DOCUMENTS).collect()))


def _found(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("clear", pa.bool_())])
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        spans = [
            [{"kind": KINDS[k], "start": start, "end": end, "clear": clear} for start, k, end, clear in found]
            for found in find(texts, field)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(kind))], ["id", "spans"])


def personal_data(docs: DataFrame, field: Field, id_column: str = "doc_id") -> DataFrame:
    """The id and ``spans`` of every row: kind, start and end (exclusive) in characters, and whether it is a clear case.

    NULL and empty texts have no spans; texts are searched whole, however long; repeated rows and rows without an id
    are searched like others; an empty table gives an empty result. Spans are sorted by start, then by kind.
    """
    spans = "array<struct<kind: string, start: int, end: int, clear: boolean>>"
    rows = docs.select(F.col(id_column).alias("id"), "text")
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(partial(_found, field=field), f"id {kind}, spans {spans}").withColumnRenamed("id", id_column)


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with a mark such as ``[phone]`` in the place of each span; spans that overlap share the first's."""
    parts, done = [], 0
    for start, kind, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
