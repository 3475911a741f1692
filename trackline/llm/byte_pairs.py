"""Byte-level BPE encoding and decoding of text columns with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16
# A task hands its rows on once they hold this many tokens.
_TOKENS_AT_ONCE = 1 << 19
# No match of the pattern goes on from a visible character to white space: white space only
# begins a match or fills it. A text may therefore be cut in front of it. ASCII white space is
# enough to find such places, and both libraries agree on it.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text where no match of the split pattern crosses; a stretch without such a place stays whole."""
    start = 0
    while len(text) - start > piece_chars:
        cut = _SAFE_CUT.search(text, start + piece_chars)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, ranks_path: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every row of ``documents`` (doc_id, text): doc_id, ids.

    ``ranks_path`` names a rank file on the driver, whose content is sent to the tasks. No
    string is a special token. A NULL or empty text has no ids; repeated rows each give a row,
    further columns are ignored, an empty table gives an empty result.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            ids, first, held = [], 0, 0
            for row, text in enumerate(batch.column("text"), 1):
                pieces = safe_pieces(text.as_py() or "", piece_chars)
                ids.append(np.concatenate([np.array(encoding.encode_ordinary(piece), np.int32) for piece in pieces]))
                held += len(ids[-1])
                if held >= _TOKENS_AT_ONCE or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:row], _list_column(ids)], names=["doc_id", "ids"])
                    ids, first, held = [], row, 0

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(one) for one in arrays])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays)))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded`` to ``encoded`` (doc_id, ids): the raw bytes of the ids, which need not be valid UTF-8."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            decoded, first, held = [], 0, 0
            for row, ids in enumerate(batch.column("ids"), 1):
                tokens = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                parts = (tokens[k : k + _TOKENS_AT_ONCE].tolist() for k in range(0, len(tokens), _TOKENS_AT_ONCE))
                decoded.append(b"".join(encoding.decode_bytes(part) for part in parts))
                held += len(tokens)
                if held >= _TOKENS_AT_ONCE or row == batch.num_rows:
                    done = batch.slice(first, row - first)
                    yield pa.RecordBatch.from_arrays([*done.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])
                    decoded, first, held = [], row, 0

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def with_digests(decoded: DataFrame) -> DataFrame:
    """Digests to compare encodings by: doc_id, n_tokens, ids_sha256 (decimal ids joined by one space), decoded_sha256."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
