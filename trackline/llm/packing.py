"""Pack tokenised documents into fixed-length sequences, similar documents side by side.

Hashed word vectors are projected to four dimensions, and the place of the projection on a
Hilbert curve is the sort key: neighbours on the curve are neighbours in space. Documents are
range-sorted along the curve and laid end to end; a sequence takes what follows next, so a
document is cut only where a sequence is full. What remains at the end of a partition is cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackline.llm.words import CHUNK_BYTES, hash_spans, join_pieces, text_chunks, text_pieces, word_spans
from trackline.operators.joins import store

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS, BITS = 4, 15
# Distinct words that a process remembers the ids of; beyond it the memory starts anew.
KNOWN_WORDS = 1_000_000
_TEXT_BYTES = 2 * CHUNK_BYTES
# Words encoded as one text, which takes half the time of encoding each for itself.
_WORDS_AT_ONCE = 64
# Stands between these words; a control character that tokenizers give an id of its own.
_DIVIDER = "\x01"
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
# Token ids that one range of the curve holds at most, on average.
_RANGE_TOKENS = 1 << 26
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer coordinates below ``2**bits`` (Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for k in range(n):
            high = (x[k] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
        q >>= 1
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for k in range(n):
            key = (key << 1) | ((x[k] >> bit) & 1)
    return key


def _project(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer coordinates of each row: the mean over its words of a random direction that the word's hash gives."""
    counts = np.maximum(np.diff(rows), 1)
    points = np.empty((len(counts), DIMENSIONS), dtype=np.int64)
    for k in range(DIMENSIONS):
        direction = ((words >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(float) / 32768 - 1
        mean = np.diff(np.concatenate(([0.0], np.cumsum(direction)))[rows]) / counts
        points[:, k] = np.clip((mean + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    return points


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


class _WordIds:
    """Token ids of words seen before, so that each distinct word is encoded once per process."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        divider = tokenizer.encode(_DIVIDER, add_special_tokens=False).ids
        self.divider = divider[0] if len(divider) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self.known, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.known):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self.order[at], self.known[at] == hashes

    def _encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the words in order, and how many each word has."""
        if self.divider is not None:
            text = b"".join(word + f" {_DIVIDER} ".encode() for word in words).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == self.divider)
            if len(ends) == len(words):  # else a word holds the divider's id itself
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        lists = [e.ids for e in self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)]
        return np.array([i for x in lists for i in x], np.uint32), np.array([len(x) for x in lists])

    def encode(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the words in order, and the number of ids before each word (plus the total)."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        _, there = self._find(distinct)
        new = first[~there]
        if len(new):
            data = raw.tobytes()
            words = [data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            found = [self._encode_new(words[k : k + _WORDS_AT_ONCE]) for k in range(0, len(words), _WORDS_AT_ONCE)]
            ids, counts = (np.concatenate(part) for part in zip(*found))
            at = np.searchsorted(self.known, distinct[~there])
            self.known = np.insert(self.known, at, distinct[~there])
            self.order = np.insert(self.order, at, len(self.bounds) - 1 + np.arange(len(new)))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(counts)))
            self.ids = np.concatenate((self.ids, ids))
        place = self._find(distinct)[0][which]
        lengths = self.bounds[place + 1] - self.bounds[place]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.arange(before[-1]) + np.repeat(self.bounds[place] - before[:-1], lengths)], before


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> _WordIds:
    """The memory of this Python process, which lasts from task to task."""
    return _WordIds(_tokenizer(definition))


def _word_cuts(raw: np.ndarray) -> np.ndarray:
    """Bytes where the tokenizer always begins a new word: between an ASCII letter and an ASCII mark."""
    if len(raw) < 2:
        return np.zeros(0, np.int64)
    letter, mark = _LETTER[raw], _MARK[raw]
    return np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Token ids and curve position of every row of ``documents`` (doc_id, text): doc_id, curve, n_tokens, ids.

    ``tokenizer_path`` names a word-based tokenizer definition on the driver: one that lower-cases,
    and splits at white space and between letters and marks. ``ids`` holds the ids as bytes, ``end_id``
    last, in the form that ``id_type`` tells. NULL counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    normalizer = Tokenizer.from_str(definition).normalizer
    if normalizer is None or normalizer.normalize_str("A") != "a":
        raise ValueError("the tokenizer must lower-case its input: word ids are remembered without regard to case")
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    kind = id_type(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in batches:
            for first, end, raw, offsets in text_chunks(batch.column("text"), _TEXT_BYTES):
                found = []
                for piece, edges in text_pieces(raw, offsets):
                    starts, ends, rows = word_spans(piece, edges, cuts=_word_cuts(piece))
                    hashes = hash_spans(piece, starts, ends)
                    ids, before = words.encode(piece, starts, ends, hashes)
                    found.append((hashes, rows, ids.astype(kind), before[rows]))
                hashes, rows, ids, bounds = (joined([f[k] for f in found]) for k, joined in enumerate((np.concatenate, join_pieces, np.concatenate, join_pieces)))
                last = np.array([end_id], dtype=kind).tobytes()
                packed = [ids[a:b].tobytes() + last for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(hilbert_keys(_project(hashes, rows))),
                     pa.array(np.diff(bounds) + 1), pa.array(packed, pa.binary())],
                    names=["doc_id", "curve", "n_tokens", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, curve long, n_tokens long, ids binary")


@lru_cache(maxsize=4)
def id_type(tokenizer_path: str) -> str:
    """How ids are stored: unsigned little-endian, 16 bits when all ids fit, else 32."""
    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


class _Layout:
    """Lays documents end to end and cuts them where a sequence is full."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length, self.filled = first_sequence, length, 0
        self.open: list[tuple] = []  # pieces of the sequence being filled: (doc_id, start, ids, doc_tokens)

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.length - self.filled]
            self.open.append((doc_id, start, piece, len(ids)))
            self.filled += len(piece)
            start += len(piece)
            if self.filled == self.length:
                yield from self._place(self.open)
                self.open, self.filled = [], 0

    def close(self) -> Iterator[tuple]:
        """Cut what is left into sequences of falling powers of two."""
        left, self.open = self.open[::-1], []
        while self.filled:
            room = 1 << (self.filled.bit_length() - 1)
            self.filled -= room
            pieces = []
            while room:
                doc_id, start, ids, total = left.pop()
                pieces.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    left.append((doc_id, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            yield from self._place(pieces)


_PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack(tokenized: DataFrame, kind: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``tokenized`` (doc_id, curve, ids) into sequences of ``length`` tokens along the curve.

    One row per piece: doc_id, start (ids of its document before it), length, ids_crc32 (of
    its ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset (in the
    sequence, without gaps). All sequences are full but the last few of a partition, whose
    lengths are powers of two.
    """

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = _Layout(TaskContext.get().partitionId() << 33, length)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=_PIECES)

        for batch in batches:
            found = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                found.extend(layout.add(doc_id, np.frombuffer(ids.as_buffer(), dtype=kind)))
            if found:
                yield rows(found)
        if found := list(layout.close()):
            yield rows(found)

    along = ["curve", "doc_id", "n_tokens"]
    ranges = (tokenized.agg(F.sum("n_tokens")).first()[0] or 0) // _RANGE_TOKENS
    count = [ranges] if ranges > int(tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    ordered = tokenized.select(*along, "ids").repartitionByRange(*count, *along).sortWithinPartitions(*along)
    return ordered.select("doc_id", "ids").mapInArrow(lay, ", ".join(f"{c} long" for c in _PIECES))


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack every row of ``documents`` (doc_id, text); see ``tokenize`` and ``pack``.

    An empty or NULL text is one piece that holds the end id. Repeated rows are packed each
    for itself, further columns are ignored, an empty table gives an empty result.
    """
    return pack(store(tokenize(documents, tokenizer_path), "tokens").frame, id_type(tokenizer_path), length)
