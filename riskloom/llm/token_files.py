"""Token ids of a corpus in binary files of fixed-width numbers.

Each id takes as many bits as the largest id of the vocabulary needs.  A file holds the ids of consecutive
documents, in order of their document ids:

* blocks of ``BLOCK_IDS`` ids, the last one shorter, lowest bit first, filled up to a whole byte;
* a table: document ids, where each document's ids end (counted from the file's first id) and where each
  block starts (in bytes), as signed 64-bit integers;
* the six numbers of ``TRAILER``: place of the file among all, number of documents, of those without a document
  id (they come first), of blocks and of ids, and bits of an id.

All numbers are little-endian.  Spark's text writer stores the files, so that any file system that Spark knows
can hold them and a task that runs twice leaves one copy.  It ends each block and the trailer with a line break.
"""

from __future__ import annotations

import io
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK_IDS = 1 << 16
TRAILER = ("number", "documents", "unnamed", "blocks", "ids", "width")
#: Words whose ids a Python process remembers, and ids in a batch of rows that are read.
KNOWN_WORDS = 500_000
BATCH_IDS = 1 << 19
#: A full stop or comma behind a word, which always is a token of its own.
MARK = re.compile(rb"(?<=[A-Za-z])([.,])(?=\s)")


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, count: int, width: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """Ids of one file, open for reading; only the blocks that hold wanted ids are read."""

    def __init__(self, file: BinaryIO):
        self.file = file
        size = 8 * len(TRAILER)
        file.seek(-size - 1, os.SEEK_END)
        end = file.tell()
        self.number, documents, unnamed, blocks, self.n_ids, self.width = np.frombuffer(file.read(size), "<i8").tolist()
        file.seek(end - 8 * (2 * documents + blocks))
        table = np.frombuffer(file.read(8 * (2 * documents + blocks)), "<i8")
        self.doc_ids = [None] * unnamed + table[unnamed:documents].tolist()
        self.ends, self.offsets = table[documents:2 * documents], table[2 * documents:]

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive), counted from the file's first id."""
        if last <= first:
            return np.zeros(0, np.uint32)
        parts = []
        for block in range(first // BLOCK_IDS, (last - 1) // BLOCK_IDS + 1):
            count = min(BLOCK_IDS, self.n_ids - block * BLOCK_IDS)
            self.file.seek(self.offsets[block])
            parts.append(unpack(self.file.read(-(-count * self.width // 8)), count, self.width))
        skipped = first // BLOCK_IDS * BLOCK_IDS
        return np.concatenate(parts)[first - skipped:last - skipped]

    def document(self, number: int) -> np.ndarray:
        """Ids of the file's document ``number``, counted from 0."""
        return self.ids(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


class _KnownWords(dict):
    """Token ids of words, as bytes.  A new word gets room for them and is noted."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> bytearray:
        self.new.append(word)
        self[word] = ids = bytearray()
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words met before.

    For tokenizers that drop white space and part letters from punctuation, so that no token reaches from one
    word into the next or into a mark behind it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the other cores busy
        self.tokenizer = Tokenizer.from_file(path)
        self.width = max(self.tokenizer.get_vocab().values()).bit_length()
        self.kind = "H" if self.width <= 16 else "I"
        self.known = _KnownWords()
        # Words of the letters A to Z can go to the model at once if preparing them only puts them in lower case.
        prepared = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str(ascii_letters)
        parts = self.tokenizer.pre_tokenizer and prepared and self.tokenizer.pre_tokenizer.pre_tokenize_str(prepared)
        self.letters_only_lowered = bool(parts) and [part for part, _ in parts] == [ascii_letters.lower()]

    def encode(self, texts: list[str | None], end: list[int]) -> list[np.ndarray]:
        """Ids of each text, with ``end`` behind them."""
        if len(self.known) > KNOWN_WORDS:
            self.known = _KnownWords()
        found = [list(map(self.known.__getitem__, MARK.sub(rb" \1", (text or "").encode()).split())) for text in texts]
        new, self.known.new = self.known.new, []
        if self.letters_only_lowered:
            tokenize = self.tokenizer.model.tokenize
            for word in filter(bytes.isalpha, new):
                self.known[word] += array(self.kind, [token.id for token in tokenize(word.lower().decode())]).tobytes()
            new = [word for word in new if not word.isalpha()]
        for word, ids in zip(new, self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)):
            self.known[word] += array(self.kind, ids.ids).tobytes()
        last = array(self.kind, end).tobytes()
        return [np.frombuffer(b"".join(words) + last, self.kind) for words in found]


@lru_cache(2)
def load_encoder(path: str) -> WordEncoder:
    """The tokenizer in a file, or in ``TOKENIZER_FILE`` of a folder; read once in each Python process."""
    return WordEncoder(os.path.join(path, TOKENIZER_FILE) if os.path.isdir(path) else path)


def _place(cuts: list[int], column: Column) -> Column:
    """How many of the rising ``cuts`` are below a value; none for null."""
    table = F.lit(cuts)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])

    def further(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(cuts)) & (F.get(table, at + step - 1) < column), at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), further) if cuts else F.lit(0)


def file_rows(documents: Iterator[tuple[pa.Array, list[np.ndarray]]], number: int, width: int) -> Iterator[bytes]:
    """The parts of one file, without the line breaks, from document ids and the documents' token ids."""
    names, ends, offsets, waiting = [], [], [], [np.zeros(0, np.uint32)]
    total, packed, at, unnamed = 0, 0, 0, 0
    for doc_ids, tokens in documents:
        unnamed += doc_ids.null_count
        names.append(doc_ids.fill_null(0).to_numpy())
        ends.append(total + np.cumsum([len(ids) for ids in tokens]))
        total = int(ends[-1][-1])
        waiting += tokens
        if total - packed >= BLOCK_IDS:
            ids = np.concatenate(waiting)
            while total - packed >= BLOCK_IDS:
                offsets.append(at)
                data = pack(ids[:BLOCK_IDS], width)
                at, packed, ids = at + len(data) + 1, packed + BLOCK_IDS, ids[BLOCK_IDS:]
                yield data
            waiting = [ids]
    if names:
        if total > packed:
            offsets.append(at)
            yield pack(np.concatenate(waiting), width)
        trailer = [number, sum(map(len, names)), unnamed, len(offsets), total, width]
        yield np.concatenate([*names, *ends, offsets, trailer]).astype("<i8").tobytes()


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, documents_per_file: int = 10_000,
              id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each text and write all ids to files in a new ``folder``, in ascending order of the document ids.

    ``tokenizer`` is a tokenizer file, or a folder with one, that every executor can open, of the kind that
    ``WordEncoder`` takes.  Special tokens are not added, but ``end_id`` closes each document if given.  A null or
    empty text has no other ids.  Document ids must be whole numbers; rows without one come first, and rows with
    equal ones are ordered by their texts.  No documents give no files.

    A file holds about ``documents_per_file`` documents, and is written and read as a whole by one task.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    files = max(1, -(-docs.count() // documents_per_file))
    shares = [i / files for i in range(1, files)]
    # One number for each file, whatever the number of documents.
    cuts = docs.agg(F.percentile_approx("id", shares, max(10_000, 20 * files))).first()[0] if shares else None

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)

        def documents() -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
            for batch in batches:
                for first in range(0, len(batch), 500):
                    part = batch.slice(first, 500)
                    yield part.column(0), encoder.encode(part.column(1).to_pylist(), [] if end_id is None else [end_id])

        for row in file_rows(documents(), TaskContext.get().partitionId(), encoder.width):
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.binary())], ["value"])

    sorted_docs = docs.withColumn("file", _place(cuts or [], F.col("id"))).repartitionById(files, "file").sortWithinPartitions("id", "text")
    # Spark keeps the bytes of a binary value as they are when it takes them for text.
    rows = sorted_docs.select("id", "text").mapInArrow(encoded, "value binary")
    rows.select(F.col("value").cast("string")).write.option("compression", "none").text(folder)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files in ``folder``: (doc_id, start, n_tokens, token_ids).

    ``start`` is the number of ids in front of the document's in the whole corpus.  ``token_ids`` holds unsigned
    32-bit integers, for ``numpy.frombuffer(token_ids, "<u4")``.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    size = 8 * len(TRAILER)
    trailers = [np.frombuffer(row[0], "<i8") for row in files.select(F.substring("content", -size - 1, size)).collect()]
    starts, total = {}, 0
    for trailer in sorted(trailers, key=lambda numbers: numbers[0]):
        starts[int(trailer[0])] = total
        total += int(trailer[TRAILER.index("ids")])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(io.BytesIO(content.as_buffer()))
                start, first = starts[file.number], 0
                while first < len(file.ends):
                    before = int(file.ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(file.ends, before + BATCH_IDS, "right")))
                    ends = file.ends[first:last] - before
                    sizes = np.diff(ends, prepend=0)
                    data = pa.py_buffer(file.ids(before, before + int(ends[-1])).tobytes())
                    offsets = pa.py_buffer(np.concatenate(([0], 4 * ends)).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.doc_ids[first:last], pa.int64()), pa.array(start + before + ends - sizes), pa.array(sizes),
                        pa.Array.from_buffers(pa.binary(), last - first, [None, offsets, data])], ["doc_id", "start", "n_tokens", "token_ids"])
                    first = last

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, token_ids binary")
