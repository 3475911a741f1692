"""Lines that repeat across documents, found by one sorted stream and returned as bitmaps.

Each document gives one row per distinct line: the hash of the line's key and the positions
that hold it. The rows are range-partitioned and sorted by hash, document and position, so a
line that a third of all documents share spreads over many tasks. One pass over each sorted
partition sums up every run of equal hashes (its first occurrence and its documents), and
only these sums are combined across partitions. What a document loses comes back as a
compressed bitmap over its lines; its text moves only if it loses any.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from trackline.operators.joins import join_small, store

STRIPPED = b"\x20\x09\x0a\x0b\x0c\x0d"
MIN_DOCUMENTS = 10
_LINE_ROW = "hash long, more long, doc_id long, text_key long, n_lines int, positions array<int>"
_RUN_ROW = "hash long, more long, documents long, doc_id long, text_key long, position int"


def _text_key():
    return F.xxhash64("text").alias("text_key")


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct line key; keys are hashed to 128 bits, empty keys give no row."""
    for batch in batches:
        rows: list[list] = [[] for _ in range(6)]
        for doc_id, text_key, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
            places: dict[bytes, list[int]] = {}
            lines = (text or "").encode().split(b"\n")
            for position, line in enumerate(lines):
                if key := line.strip(STRIPPED).lower():
                    places.setdefault(key, []).append(position)
            for key, positions in places.items():
                digest = hashlib.blake2b(key, digest_size=16).digest()
                values = (int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True))
                for column, value in zip(rows, (*values, doc_id, text_key, len(lines), positions)):
                    column.append(value)
        kinds = [pa.int64()] * 4 + [pa.int32(), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(r, k) for r, k in zip(rows, kinds)], names=["hash", "more", "doc_id", "text_key", "n_lines", "positions"]
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up runs of equal keys in a sorted partition: their documents and their first occurrence.

    A run that goes on in the next batch gives a row for each part; parts add up later.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        key = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)]
        starts = np.flatnonzero(np.r_[True, (key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1])])
        first = batch.take(pa.array(starts))
        documents = np.diff(np.r_[starts, batch.num_rows])
        yield pa.RecordBatch.from_arrays(
            [first.column(0), first.column(1), pa.array(documents, pa.int64()), *(first.column(k) for k in range(2, 5))],
            names=["hash", "more", "documents", "doc_id", "text_key", "position"],
        )


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    """One bit per line, set where the line is kept, packed and compressed."""

    def pack(n: int, positions: np.ndarray) -> bytes:
        keep = np.ones(n, dtype=bool)
        keep[np.asarray(positions, dtype=np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, p) for n, p in zip(n_lines, dropped)])


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    def apply(whole: str, bitmap: bytes | None) -> str:
        if bitmap is None:
            return whole
        lines = whole.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8), count=len(lines))
        return "\n".join(line for line, bit in zip(lines, bits) if bit)

    return pd.Series([apply(t, b) for t, b in zip(text, keep)], dtype=object)


def line_bitmaps(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Bitmaps for the documents that lose lines: doc_id, text_key, n_dropped, keep.

    A line's key is the line stripped of spaces and U+0009 to U+000D at both ends, with A-Z
    lower-cased. Keys found in at least ``min_documents`` documents lose all their lines or,
    with ``keep_first``, all but the first line in order of doc_id and position. Empty keys
    never count. ``keep`` holds one bit per line, first line first, set for lines that stay,
    in zlib format. ``text_key`` tells apart rows that repeat a doc_id; each row is a document.
    """
    lines = store(documents.select("doc_id", _text_key(), "text").mapInArrow(_distinct_lines, _LINE_ROW), "lines").frame
    ordered = (
        lines.select("hash", "more", "doc_id", "text_key", F.col("positions")[0].alias("position"))
        .repartitionByRange("hash", "more", "doc_id", "position")
        .sortWithinPartitions("hash", "more", "doc_id", "position")
    )
    first = F.min(F.struct("doc_id", "position", "text_key")).alias("first")
    repeated = store(
        ordered.mapInArrow(_runs, _RUN_ROW).groupBy("hash", "more").agg(F.sum("documents").alias("documents"), first)
        .where(F.col("documents") >= min_documents).select("hash", "more", "first"),
        "repeated-lines",
    )
    hit = join_small(lines, repeated.frame, ["hash", "more"], rows_at_most=repeated.rows)
    positions = F.col("positions")
    if keep_first:
        is_first = F.struct("doc_id", F.col("positions")[0].alias("position"), "text_key").eqNullSafe(F.col("first"))
        positions = F.when(is_first, F.slice("positions", F.lit(2), F.size("positions"))).otherwise(positions)
    # A repeated row gives its positions more than once.
    dropped = hit.groupBy("doc_id", "text_key", "n_lines").agg(F.array_distinct(F.flatten(F.collect_list(positions))).alias("dropped"))
    return dropped.where(F.size("dropped") > 0).select(
        "doc_id", "text_key", F.size("dropped").cast("long").alias("n_dropped"), _bitmap("n_lines", "dropped").alias("keep")
    )


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """``documents`` with repeated lines (see ``line_bitmaps``) taken out of ``text``.

    Adds ``n_lines``, the lines before dropping (texts split at each line feed; a NULL or
    empty text is one empty line), and ``n_dropped``. Other columns and repeated rows stay; a
    NULL text comes back empty, as does a text that loses every line.
    """
    bitmaps = store(line_bitmaps(documents, min_documents, keep_first), "line-bitmaps")
    clash = {"doc_id": "__line_doc", "text_key": "__line_text", "n_dropped": "__line_dropped", "keep": "__line_keep"}
    side = bitmaps.frame.withColumnsRenamed(clash)
    side = F.broadcast(side) if bitmaps.rows <= 10_000 else side
    text = F.coalesce("text", F.lit(""))
    joined = documents.join(side, documents["doc_id"].eqNullSafe(side["__line_doc"]) & (F.xxhash64(documents["text"]) == side["__line_text"]), "left")
    return joined.withColumns(
        {
            "n_lines": (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long"),
            "n_dropped": F.coalesce("__line_dropped", F.lit(0)).cast("long"),
            "text": F.when(F.col("__line_keep").isNull(), text).otherwise(_kept_text(text, F.col("__line_keep"))),
        }
    ).drop(*clash.values())
