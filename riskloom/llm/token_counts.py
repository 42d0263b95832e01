"""Token counts of documents and of their sections, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text has.  Here each text is encoded
once; the tokens' byte spans are joined with the spans of its sections, and a token that crosses a
border is given to one section by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the public byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")
#: White space so long that the library's split fails on it (it works one level deeper for each character).
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(2)
def load_encoding(path: str):
    """(encoding, bytes in each token) from a rank file, or from ``RANK_FILE`` of a folder."""
    import tiktoken

    with open(os.path.join(path, RANK_FILE) if os.path.isdir(path) else path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def encode_text(encoding, text: str) -> list[int]:
    """Token ids of a text, whatever white space it holds.

    The split takes white space as one piece, but for a last character that has text behind it.  Very long white
    space is cut out by the same rule and encoded as that piece.
    """
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[at:space.start()]) + encoding._encode_single_piece(text[space.start():end].encode())
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Count tokens by section.

    ``ends`` are the tokens' ends and ``borders`` the sections' ends, both rising to the text's length.
    Rule ``first`` gives a token to the section of its first byte, ``most`` to the one with most of its
    bytes, the earlier if equal.  Returns the counts and how many tokens crossed a border.
    """
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    first, last = np.searchsorted(borders, starts, "right"), np.searchsorted(borders, ends - 1, "right")
    owner = first.copy()
    if rule == "most":
        for i in np.flatnonzero(first != last):
            cuts = np.concatenate(([starts[i]], borders[first[i]:last[i]], [ends[i]]))
            owner[i] = first[i] + int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(borders)), int(np.sum(first != last))


def count_tokens(docs: DataFrame, encoding: str, separator: str = "\n", rule: str = "first", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns (id, n_tokens, n_crossing, section_tokens) for each text.

    Sections end with ``separator``, which belongs to the section that it ends; the last one may be empty.
    The counts of a text's sections add up to its tokens.  A null or empty text has one section without
    tokens.  ``encoding`` is a rank file, or a folder with one, that every executor can open.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    cut = separator.encode()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = load_encoding(encoding)
        for batch in batches:
            totals, crossing, sections = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                ends = np.cumsum(lengths[encode_text(encoder, text)]) if text else np.zeros(0, np.int64)
                borders = np.cumsum([len(part) + len(cut) for part in text.encode().split(cut)])
                borders[-1] -= len(cut)
                if len(borders) > 1 and borders[-1] == borders[-2]:
                    counts, crossed = attribute(ends, borders[:-1], rule)
                    counts = np.append(counts, 0)
                else:
                    counts, crossed = attribute(ends, borders, rule)
                totals.append(len(ends))
                crossing.append(crossed)
                sections.append(counts)
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sections]))).astype(np.int32)
            values = np.concatenate(sections) if sections else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(crossing, pa.int64()), pa.ListArray.from_arrays(offsets, values.astype(np.int64))],
                ["id", "n_tokens", "n_crossing", "section_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        counted, f"id {kind}, n_tokens long, n_crossing long, section_tokens array<long>").withColumnRenamed("id", id_col)
