"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold. Sorted
by any one order of all shingles, two such sets must share a shingle within their prefixes
(the first ``n - ceil(t * n) + 1`` of ``n`` shingles). The join asks this under several
orders at once, and only pairs that pass under all of them are compared in full:

1. Shingles are counted into a table of fixed size, so that every order can put the rare
   ones first; passages that many documents share then fall outside the prefixes.
2. Texts with equal sets become one set, and the prefixes of the first order are joined on
   their shingles. Each group of sets around a shingle links to a few of its members first.
   Then only sets outside the group's main component meet the rest of the group, so a group
   of thousands of copies never makes all its pairs. Variants of one text share many shingles
   and so many groups; where it is less work, these groups are joined as one, so that two
   sets meet once and not for every shingle they share.
3. Parity signatures bound the difference of two sets from below and drop most unlike pairs;
   the other orders and the full comparison see what is left.

Every link between different components is found: all filters are exact bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.llm.components import connected_components
from trackline.llm.words import mix, shingle_sets, text_chunks
from trackline.operators.joins import join_small, store

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Counters of the frequency table: 4 MB in every task. More counters tell common shingles
# from rare ones in larger corpora; they never change the result.
FREQUENCY_BUCKETS = 1 << 21
_SLICE = 1 << 12
_BUCKET_SHIFT = np.uint64(64 - 21)
_LOW_48 = np.uint64((1 << 48) - 1)
# Seeds of the token orders after the first, and of the orders in which group leaders are picked.
FILTER_ORDERS = (0x2545F4914F6CDD1D, 0x369DEA0F31A53F85)
LEADER_MASKS = (0x5A5A3C3C96966996, 0x0F1E2D3C4B5A6978)
SIGNATURE_WORDS = 8
# Input splits whose frequency counts are first added up together.
_SPLITS_AT_ONCE = 1024


def _frequency_table(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """Relative frequency of every shingle bucket (256 is the mean), counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_BUCKETS, dtype=np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                np.add.at(counts, (shingles >> _BUCKET_SHIFT).astype(np.int64), np.uint32(1))
        slices = np.minimum(counts, 65535).astype(np.uint16).reshape(-1, _SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        part = np.full(len(used), TaskContext.get().partitionId() // _SPLITS_AT_ONCE, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(used.astype(np.int32)), pa.array([slices[k].tobytes() for k in used], pa.binary())], names=["part", "slice", "counts"]
        )

    def adder(kind: type):
        def add(group: pa.Table) -> pa.Table:
            total = np.zeros(_SLICE, dtype=np.int64)
            for part in group.column("counts"):
                total += np.frombuffer(part.as_buffer(), dtype=kind)
            return group.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

        return add

    kinds = "part int, slice int, counts binary"
    parts = documents.select("text").mapInArrow(count, kinds).groupBy("part", "slice").applyInArrow(adder(np.uint16), kinds)
    table = np.zeros((FREQUENCY_BUCKETS // _SLICE, _SLICE), dtype=np.int64)
    for row in parts.groupBy("slice").applyInArrow(adder(np.int64), kinds).select("slice", "counts").collect():
        table[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(table.ravel() * 256 // max(1, int(table.mean())), 32767).astype(np.uint16)


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _ranks(shingles: np.ndarray, frequency: np.ndarray, seed: int = 0) -> np.ndarray:
    """Values that sort a set by one order: rare shingles first, ties by a hash that the seed picks."""
    level = frequency[(shingles >> _BUCKET_SHIFT).astype(np.int64)].astype(np.uint64)
    spread = mix(shingles ^ np.uint64(seed)) if seed else shingles
    return ((level << np.uint64(48)) | (spread & _LOW_48)).view(np.int64)


def _prefix(ranks: np.ndarray, percent: int) -> np.ndarray:
    length = _prefix_length(len(ranks), percent)
    return ranks if length >= len(ranks) else np.partition(ranks, length - 1)[:length]


def _set_id(shingles: np.ndarray) -> int:
    total = np.sum(mix(shingles + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def _signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Bit k is set when an odd number of shingles fall on k; ``bits`` is a power of two."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _wide_signature(shingles: np.ndarray) -> np.ndarray:
    """A signature of about one bit per shingle, so that it tells large sets apart as well."""
    return _signature(shingles, max(SIGNATURE_WORDS * 64, 1 << max(0, len(shingles) - 1).bit_length()))


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _owner():
    """What tells one row's text from another's; rows that repeat both parts hold one text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def _sketches(documents: DataFrame, shingle_words: int, percent: int, frequency) -> DataFrame:
    """Per document: its set's id and size, the prefix under the first order, and the signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = frequency.value
        for batch in batches:
            ids, sizes, prefixes, signatures, wide = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                ids.append(_set_id(shingles))
                sizes.append(len(shingles))
                prefixes.append(_prefix(_ranks(shingles, levels), percent) if len(shingles) else np.zeros(0, np.int64))
                signatures.append(_signature(shingles, SIGNATURE_WORDS * 64))
                wide.append(_wide_signature(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("owner"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 _lists(prefixes, pa.int64()), _lists(signatures, pa.int64()), _lists(wide, pa.int64())],
                names=["doc_id", "owner", "set_id", "n_shingles", "prefix", "signature", "wide"],
            )

    return documents.select("doc_id", _owner().alias("owner"), "text").mapInArrow(
        sketch, "doc_id long, owner struct<doc_id: long, text_key: long>, set_id long, n_shingles long, prefix array<long>, signature array<long>, wide array<long>"
    )


def _may_link(percent: int, left: str, right: str):
    """Bounds that any two sets above the threshold keep: their sizes, and the signatures' distance."""
    size, other = F.col(f"{left}.n"), F.col(f"{right}.n")
    distance = sum(
        (F.bit_count(F.col(f"{left}.signature")[k].bitwiseXOR(F.col(f"{right}.signature")[k])) for k in range(SIGNATURE_WORDS)), F.lit(0)
    )
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & (distance * (100 + percent) <= (size + other) * (100 - percent))


def _close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose sizes and wide signatures allow a link."""

    def folded(side: str):
        wide, words = F.col(f"{side}.wide"), F.least(F.size("x.wide"), F.size("y.wide"))
        halves = F.zip_with(F.slice(wide, F.lit(1), words), F.slice(wide, words + 1, words), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(wide) > words, halves).otherwise(wide)

    differing = F.zip_with(folded("x"), folded("y"), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    distance = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    near = distance * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)
    both = pairs.join(sets.alias("x"), F.col("a") == F.col("x.set_id")).join(sets.alias("y"), F.col("b") == F.col("y.set_id"))
    return both.where(_may_link(percent, "x", "y")).where(near).select("a", "b")


def _leader_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with a few leaders of every group it is in; groups of three or fewer are complete."""
    leaders = members.groupBy("token").agg(
        F.array(
            F.min("set_id"), F.max("set_id"), *(F.min(F.col("set_id").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in LEADER_MASKS)
        ).alias("leaders")
    )
    met = (
        members.join(leaders, "token")
        .select("set_id", F.explode("leaders").alias("leader"))
        .where("set_id != leader")
        .select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b"))
        .distinct()
    )
    return _close_pairs(met, sets, percent)


def _outsider_pairs(members: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs across components: in every group, sets outside its largest component against all others.

    Groups with the same largest component may be joined as one: any two sets that share a
    shingle of such a group are in it. That is done where it makes fewer pairs than the single groups.
    """
    placed = members.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    main = (
        placed.groupBy("token", "component")
        .agg(F.count(F.lit(1)).alias("sets"))
        .groupBy("token")
        .agg(F.max(F.struct("sets", "component")).alias("main"), F.sum("sets").alias("sets"), F.count(F.lit(1)).alias("components"))
        .where("components > 1 and sets > 3")
        .select("token", F.col("main.component").alias("main"))
    )
    open_groups = store(placed.join(main, "token").join(sets.select("set_id", F.col("n").alias("size"), "signature"), "set_id").select(
        "token", "set_id", "component", "main", F.col("size").alias("n"), "signature"
    ), "open-groups").frame
    outside, row = F.count_if(F.col("component") != F.col("main")), ["set_id", "component", "main", "n", "signature"]
    apart = open_groups.groupBy("main", "token").agg((outside * F.count(F.lit(1))).alias("pairs")).groupBy("main").agg(F.sum("pairs").alias("apart"))
    families = open_groups.select(*row).distinct()
    together = families.groupBy("main").agg((outside * F.count(F.lit(1))).alias("together"))
    joined = store(apart.join(together, "main").where("together < apart").select("main"), "joined-groups").frame
    met_once = families.join(joined, "main", "left_semi").select(F.struct(F.lit(True).alias("joined"), F.col("main").alias("id")).alias("token"), *row)
    single = open_groups.join(joined, "main", "left_anti").select(F.struct(F.lit(False).alias("joined"), F.col("token").alias("id")).alias("token"), *row)
    meeting = store(met_once.unionByName(single), "meeting-sets").frame
    x, y = meeting.where("component != main").alias("x"), meeting.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.set_id") < F.col("y.set_id"))
    met = (
        x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component")) & once & _may_link(percent, "x", "y"))
        .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
        .distinct()
    )
    return _close_pairs(met, sets, percent)


def _links(pairs: DataFrame, documents: DataFrame, sets: DataFrame, shingle_words: int, percent: int, frequency) -> DataFrame:
    """The pairs that share prefix shingles under every further order and whose similarity reaches the threshold."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = frequency.value
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column("text")):
                found = list(shingle_sets(batch.column("text")[first:end], shingle_words))
                prefixes = [
                    _lists([_prefix(_ranks(s, levels, seed), percent).astype(np.int32) for s in found], pa.int32()) for seed in FILTER_ORDERS
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in found], pa.int64()), *prefixes, _lists([s.view(np.int64) for s in found], pa.int64())],
                    names=["set_id", "second", "third", "shingles"],
                )

    stored = store(pairs, "pairs")
    wanted = stored.frame.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = store(wanted.join(sets, "set_id").select("owner"), "pair-texts")
    owned = documents.select("text", _owner().alias("owner"))
    found = join_small(owned, texts.frame, ["owner"], "left_semi", rows_at_most=texts.rows)
    full = store(found.select("text").mapInArrow(expand, "set_id long, second array<int>, third array<int>, shingles array<long>"), "pair-sets").frame
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    total = F.size("x.shingles") + F.size("y.shingles")
    return (
        stored.frame.join(full.alias("x"), F.col("a") == F.col("x.set_id"))
        .join(full.alias("y"), F.col("b") == F.col("y.set_id"))
        .where(F.arrays_overlap("x.second", "y.second") & F.arrays_overlap("x.third", "y.third"))
        .where(common * 100 >= (total - common) * percent)
        .select("a", "b")
    )


def near_duplicate_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Near-duplicate groups of ``documents`` (doc_id, text): doc_id, n_shingles, component_id per row.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct
    ``shingle_words``-word shingles; a text with fewer words has one shingle, all its words.
    ``component_id`` is the smallest doc_id reachable over links, the document itself
    included. Texts without words (also NULL) have an empty set and link with nothing.
    Repeated rows each give a row; a NULL doc_id never names a component unless no other id
    is in it. Further columns are ignored, an empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    frequency = documents.sparkSession.sparkContext.broadcast(_frequency_table(documents, shingle_words))
    sketched = store(_sketches(documents, shingle_words, percent, frequency), "sketches").frame
    filled = sketched.where("n_shingles > 0")
    sets = store(
        filled.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.min("owner").alias("owner"), F.first("signature").alias("signature"),
            F.first("wide").alias("wide")),
        "sets",
    ).frame
    tokens = filled.select("set_id", F.explode("prefix").alias("token"))
    shared = store(tokens.groupBy("token").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("token"), "shared").frame
    members = store(tokens.join(shared, "token", "left_semi").distinct(), "members").frame

    first = store(_links(_leader_pairs(members, sets, percent), documents, sets, shingle_words, percent, frequency), "links").frame
    components = store(connected_components(first), "components").frame
    second = _links(_outsider_pairs(members, sets, components, percent), documents, sets, shingle_words, percent, frequency)
    components = connected_components(first.unionByName(second))

    placed = sketched.select("doc_id", "n_shingles", "set_id").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    placed = store(placed.select("doc_id", "n_shingles", group.alias("group")), "placed").frame
    smallest = store(placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest")), "groups").frame
    return placed.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
