"""SentencePiece encoding and decoding of whole columns with numpy.

For BPE models, a token sequence is what the merges produce exactly if each pair of neighbours is:
merging the two pieces' characters anew must give the same two pieces.  So encoding is a Viterbi search
in which such pairs are the allowed steps.  Words of equal length advance together, one character at a
time.  Hashes of the substrings that end there are looked up among the sorted hashes of the pieces, and
the longest one that may follow the best path so far is stored with a pointer back.  Results equal those
of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import text_blocks

_U64 = np.uint64
SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: No piece has a space symbol after another character, or a line break, so tokens never cross these units.
UNIT = re.compile(f"{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+|\\n")
#: Words encoded at once, their characters with padding, and words whose tokens a task remembers.  Words of more than
#: ``LONG`` characters are cut where no piece has two such neighbours, and what is left so long is padded to equal length.
BATCH_WORDS = 1 << 15
BATCH_CHARACTERS = 1 << 20
LONG = 100
KNOWN_WORDS = 500_000
MET_PAIRS = 1 << 21
_BASE = 0xD6E8FEB86659FD93
_ROOM = 64
_FORWARD = np.array([pow(_BASE, i, 2**64) for i in range(_ROOM)], _U64)
_BACK = np.array([pow(_BASE, -i, 2**64) for i in range(_ROOM)], _U64)


def _spread(codes: np.ndarray) -> np.ndarray:
    h = (codes.astype(_U64) + _U64(0x632BE59BD9B4E019)) * _U64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> _U64(29))) * _U64(0x94D049BB133111EB) | _U64(1)


class PieceModel:
    """Pieces and merge order of a BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            processor = SentencePieceProcessor(model_proto=file.read())
        self.processor = processor
        size = processor.vocab_size()
        self.pieces = [processor.id_to_piece(i) for i in range(size)]
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(size)]
        is_byte = [processor.is_byte(i) for i in range(size)]
        self.byte_ids = np.array([self.pieces.index(f"<0x{b:02X}>") for b in range(256)])
        self.bytes = [bytes([int(p[3:5], 16)]) if b else b"" if s else p.replace(SPACE, " ").encode()
                      for p, b, s in zip(self.pieces, is_byte, special)]
        usable = {p: i for i, p in enumerate(self.pieces) if not special[i] and not is_byte[i]}
        rank = np.array([-processor.get_score(i) for i in range(size)])
        merges = {(usable[p[:k]], usable[p[k:]]): i for p, i in usable.items() for k in range(1, len(p)) if p[:k] in usable and p[k:] in usable}
        self.size = size
        keys = np.array([a * size + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], rank[list(merges.values())][order]
        self.left, self.right = np.full(size + 1, -1), np.full(size + 1, -1)
        self.formed = np.full(size + 1, -1.0)
        reachable = []
        for piece, i in sorted(usable.items(), key=lambda item: len(item[0])):
            parts, last = [usable.get(c, size) for c in piece], None
            while len(parts) > 1:
                found = [(rank[merges[pair]], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
                if not found:
                    break
                k = min(found)[1]
                last = (parts[k], parts[k + 1])
                parts[k:k + 2] = [merges[last]]
            if parts == [i]:
                reachable.append((piece, i))
                if last:
                    self.left[i], self.right[i] = last
                    self.formed[i] = max(rank[i], self.formed[last[0]], self.formed[last[1]])
        self.longest = max(len(p) for p, _ in reachable)
        self.neighbours = np.unique(np.array([(ord(a) << 21) | ord(b) for p, _ in reachable for a, b in zip(p, p[1:])], np.int64))
        hashes = np.array([np.sum(_spread(np.array([ord(c) for c in p])) * _FORWARD[:len(p)]) for p, _ in reachable], _U64)
        order = np.argsort(hashes)
        self.piece_keys, self.piece_ids = hashes[order], np.array([i for _, i in reachable])[order]

        self.likely = np.zeros(1 << 20, bool)  # by the first 20 bits of a hash: spares most searches
        self.likely[(self.piece_keys >> _U64(44)).astype(np.int64)] = True
        self.met_pairs, self.met_fits = np.full(MET_PAIRS, -1), np.zeros(MET_PAIRS, bool)

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``fits_after`` with a table of the pairs met lately; a pair overwrites another in its place."""
        keys = a * (self.size + 1) + b
        place = ((keys.astype(_U64) * _U64(_BASE)) >> _U64(64 - MET_PAIRS.bit_length() + 1)).astype(np.int64)
        new = np.flatnonzero(self.met_pairs[place] != keys)
        fits = self.met_fits[place]
        if len(new):
            fits[new] = self.fits_after(a[new], b[new])
            self.met_pairs[place[new]] = keys[new]
            written = self.met_pairs[place[new]] == keys[new]
            self.met_fits[place[new][written]] = fits[new][written]
        return fits

    def fits_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of a and b together gives a and b again.

        Undoes the merges next to the border from last to first.  At no time may the two pieces that meet
        there have merged before the next merge that involved one of them.
        """
        fine = np.ones(len(a), bool)
        active = np.arange(len(a))
        limit, first_wins = np.full(len(a), np.inf), np.zeros(len(a), bool)
        while len(active):
            keys = a * self.size + b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            met = (self.pair_keys[at] == keys) & (a < self.size) & (b < self.size)
            crossing = np.where(met, self.pair_ranks[at], np.inf)
            broken = met & ((crossing < limit) | (first_wins & (crossing == limit)))
            fine[active[broken]] = False
            undo_left = self.formed[a] > self.formed[b]
            limit = np.where(undo_left, self.formed[a], self.formed[b])
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
            go = ~broken & (limit >= 0)
            active, a, b, limit, first_wins = active[go], a[go], b[go], limit[go], ~undo_left[go]
        return fine

    def parts(self, word: str) -> list[str]:
        """Cut a long word where no piece can cross."""
        if len(word) <= LONG:
            return [word]
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        cuts = np.flatnonzero(~np.isin((codes[:-1] << 21) | codes[1:], self.neighbours)) + 1
        return [word[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(word)])]

    def encode_words(self, codes: np.ndarray, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words of equal length, given as a matrix of code points, or of those ``sizes`` with padding behind.

        Returns the token that ends at each character, or -1 where none does, for the best path, and the
        same shape's mask.  A character without a piece has the token ``size``.
        """
        words, length = codes.shape
        values = _spread(codes)
        last = np.full((words, length + 1), -1)
        back = np.zeros((words, length + 1), np.int64)
        for end in range(1, length + 1):
            open_rows = np.arange(words)
            hashes = np.zeros(words, _U64)
            tried = []
            for span in range(1, min(end, self.longest) + 1):
                hashes = hashes * _U64(_BASE) + values[:, end - span]
                found = np.full(words, self.size if span == 1 else -1)
                likely = np.flatnonzero(self.likely[(hashes >> _U64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.piece_keys, hashes[likely]), len(self.piece_keys) - 1)
                equal = self.piece_keys[at] == hashes[likely]
                found[likely[equal]] = self.piece_ids[at[equal]]
                tried.append(found)
            for span in range(len(tried), 0, -1):
                token = tried[span - 1][open_rows]
                there = token >= 0
                rows, token = open_rows[there], token[there]
                if end > span:
                    fits = self.may_follow(last[rows, end - span], token)
                    rows, token = rows[fits], token[fits]
                last[rows, end], back[rows, end] = token, span
                open_rows = open_rows[last[open_rows, end] < 0]
                if not len(open_rows):
                    break
        chosen = np.zeros((words, length + 1), bool)
        at = np.full(words, length) if sizes is None else sizes.copy()
        rows = np.arange(words)
        while len(rows):
            chosen[rows, at[rows]] = True
            at[rows] -= back[rows, at[rows]]
            rows = rows[at[rows] > 0]
        return last[:, 1:], chosen[:, 1:]

    def encode_texts(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """Token ids of each text.  ``known`` keeps the tokens of words met before."""
        units = [UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        cut = {word: self.parts(word) for word in set().union(*units) - known.keys()}
        new = sorted({part for parts in cut.values() for part in parts} - known.keys(), key=len)
        at = 0
        while at < len(new):
            # Words of equal length advance together.  Long ones are few, so they join those of up to twice their length.
            most = len(new[at]) if len(new[at]) <= LONG else 2 * len(new[at])
            end = min(bisect_right(new, most, at, key=len), at + max(1, min(BATCH_WORDS, BATCH_CHARACTERS // most)))
            self._encode_batch(new[at:end], known)
            at = end
        known |= {word: b"".join([known[part] for part in parts]) for word, parts in cut.items() if len(parts) > 1}
        return [np.frombuffer(b"".join([known[word] for word in words]), np.int32) for words in units]

    def _encode_batch(self, words: list[str], known: dict[str, bytes]) -> None:
        length = len(words[-1])
        text = "".join([word.ljust(length, "\0") for word in words]) if len(words[0]) < length else "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), length)
        tokens, chosen = self.encode_words(codes, np.array([len(word) for word in words]))
        counts = chosen.sum(axis=1)
        ends = np.cumsum(counts)
        flat = tokens[chosen].astype(np.int32)
        unknown = np.add.reduceat(flat == self.size, ends - counts) > 0
        data, start = flat.tobytes(), 0
        for i, (word, end) in enumerate(zip(words, ends.tolist())):
            known[word] = self._with_bytes(word, tokens[i], chosen[i]) if unknown[i] else data[4 * start:4 * end]
            start = end

    def _with_bytes(self, word: str, tokens: np.ndarray, chosen: np.ndarray) -> bytes:
        """A word's tokens where some characters have no piece and are spelt as bytes."""
        ids: list[int] = []
        for at in np.flatnonzero(chosen):
            ids += self.byte_ids[list(word[at].encode("utf-8", "replace"))].tolist() if tokens[at] == self.size else [int(tokens[at])]
        return np.array(ids, np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence, without the space that encoding puts before a text."""
        spelt = self.bytes
        return b"".join([spelt[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(2)
def load_model(path: str) -> PieceModel:
    """The model in a file, or in ``MODEL_FILE`` of a folder; read once in each Python process."""
    return PieceModel(os.path.join(path, MODEL_FILE) if os.path.isdir(path) else path)


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text; returns (id, n_tokens, token_ids, restored).

    ``model`` is a model file that every executor can open.  ``restored`` tells whether decoding gives the
    text back exactly, which fails only for texts that contain the space symbol U+2581 itself.  A null or
    empty text has no tokens.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = load_model(model), {}
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                part = batch.slice(row, len(offsets) - 1)
                texts = [text or "" for text in part.column(1).to_pylist()]
                tokens = pieces.encode_texts(texts, known)
                restored = [pieces.decode(ids) == text for ids, text in zip(tokens, texts)]
                sizes = np.array([len(ids) for ids in tokens])
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(tokens))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), lists, pa.array(restored)], ["id", "n_tokens", "token_ids", "restored"])
                if len(known) > KNOWN_WORDS:
                    known.clear()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, f"id {kind}, n_tokens long, token_ids array<int>, restored boolean").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """(id, text) from token ids; null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in batches:
            texts = [pieces.decode(np.array(ids or [], np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInArrow(decoded, f"id {kind}, text string").withColumnRenamed("id", id_col)
