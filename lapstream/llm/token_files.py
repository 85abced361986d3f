"""Token ids in flat binary files that training jobs map into memory.

The documents are written in ascending order of their ids, one set of files per partition:

- ``part-<n>.tokens``: the token ids of all its documents one after another, as little-endian unsigned
  integers of 16 bits if the vocabulary fits, else 32;
- ``part-<n>.offsets``: where each document begins in it, and the end, as 64-bit integers;
- ``part-<n>.documents``: the document ids as 64-bit integers.

The place of a partition in the whole corpus is the sum of the tokens before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lapstream.llm.texts import joined, slices, text_array, words

# Token id that ends every document.
END = 1
# Encodings of word parts that a worker keeps from batch to batch; beyond this it starts anew.
KNOWN_WORDS = 300_000
# Stands for a NULL document id in the files.
NO_ID = -(2**63)


@dataclass(frozen=True)
class TokenFiles:
    """A written folder: number type of its ids, and the first token of each partition."""

    path: str
    dtype: str
    first_tokens: tuple[int, ...]


class WordEncoder:
    """Token ids of texts for byte-level word tokenizers, where white space is dropped and ids never span words.

    Most words are letters, perhaps with punctuation behind them, that the tokenizer's normaliser leaves as
    they are; their parts go straight to its BPE model. All others go through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # Byte-level models write printable bytes as themselves and count the others up from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.known: dict[str, bytes] = {}

    def _ids(self, part: str) -> bytes:
        if (ids := self.known.get(part)) is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            spelt = part if part.isascii() else "".join([self.letters[b] for b in part.encode()])
            found = [token.id for token in self.tokenizer.model.tokenize(spelt)]
            ids = self.known[part] = np.array(found, self.dtype).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if not stem:
            return self._ids(word)
        if stem.isalpha() and (stem.isascii() or (stem.lower() == stem and is_normalized("NFC", stem))):
            return self._ids(stem) + self._ids(word[len(stem) :]) if len(stem) < len(word) else self._ids(stem)
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as bytes of this encoder's number type."""
        owner, codes, distinct = words(texts)
        # The tokenizer composes characters, then lower-cases. Lower-casing first makes words known sooner, but some
        # letters compose with their marks only in lower case; words in which anything composes stay as they are.
        pieces = []
        for word, low in zip(distinct.to_pylist(), pc.ascii_lower(distinct).to_pylist()):
            settled = low.isascii() or (is_normalized("NFC", word) and is_normalized("NFC", low))
            pieces.append(self._word(low if settled else word))
        return joined(pieces, codes, owner, len(texts))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _write(folder: str, name: str, chunks: list[bytes]) -> None:
    """Write under a name of its own first, so that a repeated task replaces whole files."""
    store, path = fs.FileSystem.from_uri(folder)
    attempt = TaskContext.get().taskAttemptId()
    with store.open_output_stream(f"{path}/.{name}-{attempt}") as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(f"{path}/.{name}-{attempt}", f"{path}/{name}")


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> TokenFiles:
    """Encode every document and write the files described above into the new folder ``path``.

    A NULL text is an empty one, which has only the end token; rows without an id come first. The folder must be
    one that every executor can write to.
    """
    end = np.array([END])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        ending = end.astype(encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(path)
        attempt = TaskContext.get().taskAttemptId()
        ids, lengths = [np.empty(0, "<i8")], [np.zeros(1, "<i8")]
        with store.open_output_stream(f"{folder}/.{part}-{attempt}") as out:
            for batch in slices(batches, "text"):
                encoded = [e + ending for e in encoder.encode(text_array(batch, "text"))]
                out.write(b"".join(encoded))
                width = len(ending)
                lengths.append(np.array([len(e) // width for e in encoded], "<i8"))
                ids.append(pc.fill_null(batch.column("id"), NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
        store.move(f"{folder}/.{part}-{attempt}", f"{folder}/part-{part:06d}.tokens")
        offsets = np.cumsum(np.concatenate(lengths), dtype="<i8")
        _write(path, f"part-{part:06d}.offsets", [offsets.tobytes()])
        _write(path, f"part-{part:06d}.documents", [np.concatenate(ids).tobytes()])
        yield pa.RecordBatch.from_pydict({"part": [part], "tokens": [int(offsets[-1])], "dtype": [encoder.dtype]})

    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    rows = docs.selectExpr(f"cast(`{id_column}` as long) id", f"`{text_column}` text")
    parts = (
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write_partition, "part long, tokens long, dtype string")
        .collect()  # one row per partition
    )
    tokens = dict((p.part, p.tokens) for p in parts)
    sizes = [tokens.get(p, 0) for p in range(max(tokens, default=-1) + 1)]
    return TokenFiles(path, parts[0].dtype if parts else "<u2", tuple(accumulate(sizes, initial=0))[:-1])


def read_tokens(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """The documents in the files: id, ``start`` (tokens of all documents before) and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. Local folders are mapped into
    memory; from other stores a partition is read whole.
    """

    def content(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read(), dtype)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in b.column("id").to_pylist()):
            store, folder = fs.FileSystem.from_uri(files.path)
            if store.get_file_info(f"{folder}/part-{part:06d}.documents").type == fs.FileType.NotFound:
                continue  # no rows came to this partition
            tokens = content(store, f"{folder}/part-{part:06d}.tokens", files.dtype)
            offsets = content(store, f"{folder}/part-{part:06d}.offsets", "<i8")
            ids = content(store, f"{folder}/part-{part:06d}.documents", "<i8")
            first = 0
            while first < len(ids):  # about a million tokens at a time
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
                own = np.array(ids[first:last])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own, mask=own == NO_ID),
                        pa.array(files.first_tokens[part] + offsets[first:last]),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])], pa.binary()),
                    ],
                    ["doc_id", "start", "tokens"],
                )
                first = last

    count = len(files.first_tokens)
    return spark.range(0, count, 1, max(count, 1)).mapInArrow(read_parts, "doc_id long, start long, tokens binary")
