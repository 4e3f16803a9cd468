"""Near-duplicate documents: MinHash signatures, banding, and linked groups.

Two documents are linked when the Jaccard similarity of their word-shingle
sets is at least 0.75, decided on the full sets.  The steps are:

1. Each text becomes a set of shingles.  Texts with equal sets form one class,
   so a group of copies is one node from here on, whatever its size.
2. ``BANDS * ROWS`` universal hash minima per class are cut into bands.  With
   48 bands of 5, a pair at similarity 0.75 shares no band about twice in a
   million times.
3. In each band bucket every class is paired with one centre, never with all
   others, so pairs grow with the rows.  The first centre is the class with the
   most company in all its buckets: the text closest to the rest of its group,
   and the same one in most buckets.  Pairs whose signatures agree too little
   are dropped; the rest are confirmed on their full sets.
4. Links become groups by alternating large-star and small-star rounds.
   Buckets that still hold several groups get new centres once.
5. In buckets that hold several groups even then, every class is compared with
   all classes of other groups, block by block.  So no link between two classes
   that share a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..runtime import broadcast_if_small, new_work_dir
from ..sources.tables import read_table
from .columns import free_name
from .text import mix, shingle_sets, slices

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 48, 5
# At similarity 0.75 the share of agreeing minima lies below 0.55 less than
# once in 10**10 pairs.
MIN_AGREEING = int(0.55 * BANDS * ROWS)
# How many ways to choose centres are tried at once after the first round.
ORDERS = 6
_CHUNK = 2048
# Classes on each side of a block of comparisons.
BLOCK = 256

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a shingle set."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(small), _CHUNK):
        np.minimum(low, (_FACTOR * small[i : i + _CHUNK] + _SHIFT).min(axis=1), out=low)
    return low


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, class and signature of each text; of copies close together, one has a signature."""
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        classes = class_ids(sets)
        first = np.unique(classes.to_numpy(), return_index=True)[1]
        signed = [None] * len(sets)
        for i in first:
            if len(sets[i]):
                signed[i] = minima(sets[i]).view(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                classes,
                pa.array(signed, pa.list_(pa.int32())),
            ],
            names=["doc_id", "text_id", "n_shingles", "class_id", "signature"],
        )


def class_ids(sets: list[np.ndarray]) -> pa.Array:
    """One id for each distinct shingle set."""
    return pa.array([int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64())


def _classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text = batch.column("text")
        yield pa.RecordBatch.from_arrays([class_ids(shingle_sets(text, SHINGLE_WORDS)), text], ["class_id", "text"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in slices(batches, "text_a"):
        keep = []
        for a, b in zip(
            shingle_sets(batch.column("text_a"), SHINGLE_WORDS), shingle_sets(batch.column("text_b"), SHINGLE_WORDS)
        ):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= MIN_PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _bands(sketches: DataFrame) -> DataFrame:
    """``band, class_id`` for each band of each signature."""
    bands = [
        F.xxhash64(F.lit(i), *[F.col("signature")[i * ROWS + k] for k in range(ROWS)]) for i in range(BANDS)
    ]
    return sketches.where("signature is not null").select(F.explode(F.array(*bands)).alias("band"), "class_id")


def _several(rows: DataFrame, column: str) -> DataFrame:
    """The bands whose rows differ in ``column``."""
    ends = rows.groupBy("band").agg(F.min(column).alias("low"), F.max(column).alias("high"))
    return ends.where("low != high").select("band")


def _with_company(buckets: DataFrame) -> DataFrame:
    """``buckets`` with how many rows all buckets of a class hold together."""
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n"))
    company = buckets.join(sizes, "band").groupBy("class_id").agg(F.sum("n").alias("company"))
    return buckets.join(company, "class_id")


def _pairs(buckets: DataFrame, round_no: int) -> DataFrame:
    """Each class with one centre of each of its buckets; other centres every round.

    A large group shares most of its buckets.  Few different orders keep the
    centres, and so the pairs, of such a group few.
    """
    turn = F.pmod("band", F.lit(ORDERS))
    order = -F.col("company") if round_no == 0 else F.xxhash64("class_id", turn, F.lit(round_no))
    centres = buckets.groupBy("band").agg(F.min(F.struct(order.alias("order"), "class_id")).alias("low"))
    return (
        buckets.join(centres.select("band", F.col("low.class_id").alias("centre")), "band")
        .where("class_id != centre")
        .select(F.greatest("class_id", "centre").alias("a"), F.least("class_id", "centre").alias("b"))
        .distinct()
    )


def _likely(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs whose signatures agree often enough."""
    agreeing = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda same: same))
    return (
        pairs.join(signatures.toDF("a", "sig_a"), "a")
        .join(signatures.toDF("b", "sig_b"), "b")
        .where(agreeing >= MIN_AGREEING)
        .select("a", "b")
    )


def _grown(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``class_id, component`` after the groups at both ends of each link are joined."""
    if groups is None:
        return connected_components(links, "a", "b").toDF("class_id", "component")
    ends = links.select(F.explode(F.array("a", "b")).alias("class_id")).distinct()
    groups = groups.join(ends, "class_id", "full").withColumn("component", F.coalesce("component", "class_id"))
    a, b = (groups.select(F.col("class_id").alias(side), F.col("component").alias(f"in_{side}")) for side in "ab")
    joined = connected_components(links.join(a, "a").join(b, "b"), "in_a", "in_b").toDF("component", "whole")
    return groups.join(joined, "component", "left").select("class_id", F.coalesce("whole", "component").alias("component"))


def _unfinished(named: DataFrame) -> DataFrame:
    """``band, class_id, component, outside`` of the buckets with pairs to compare.

    Two classes of different groups are never both in the largest group of their
    bucket; ``outside`` marks the classes that are not.  Of buckets with the same
    classes one is enough, and in a bucket of two the centre has met the other.
    """
    sizes = named.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("class_id")).alias("held")
    )
    buckets = (
        sizes.groupBy("band")
        .agg(
            F.max(F.struct("n", "component")).alias("largest"),
            F.sum("n").alias("members"),
            F.bit_xor("held").alias("held"),
        )
        .where("members > 2 and members > largest.n")
        .groupBy("members", "held")
        .agg(F.min(F.struct("band", "largest")).alias("one"))
        .select("one.band", "members", F.col("one.largest.component").alias("main"), F.col("one.largest.n").alias("n"))
    )
    return named.join(buckets, "band").select(
        "band",
        "class_id",
        "component",
        (F.col("component") != F.col("main")).alias("outside"),
        F.ceil(F.col("members") / BLOCK).cast("long").alias("blocks"),
        F.ceil((F.col("members") - F.col("n")) / BLOCK).cast("long").alias("outside_blocks"),
    )


def _in_both(sets: list[np.ndarray], probe: np.ndarray) -> np.ndarray:
    """How many shingles each set marked in ``probe`` has in common with each other one."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    met = (np.bincount(number, probe[row]) > 0) & (np.bincount(number, ~probe[row]) > 0)
    row, number = row[met[number]], (np.cumsum(met) - 1)[number[met[number]]]
    order = np.argsort(number, kind="stable")
    row, number = row[order], number[order]
    both = np.zeros((int(probe.sum()), int((~probe).sum())), np.float32)
    for start in range(0, int(met.sum()), _CHUNK):
        low, high = np.searchsorted(number, (start, start + _CHUNK))
        held = np.zeros((len(sets), min(_CHUNK, int(met.sum()) - start)), np.float32)
        held[row[low:high], number[low:high] - start] = 1
        both += held[probe] @ held[~probe].T
    return both


def _across(table: pa.Table) -> pa.Table:
    """Links between the groups of one block, one for each two groups."""
    table = table.combine_chunks()
    sets = shingle_sets(pa.concat_arrays(table.column("text").chunks), SHINGLE_WORDS)
    size = np.array([len(s) for s in sets])
    group, name, probe = (table.column(c).to_numpy() for c in ("component", "class_id", "probe"))
    both = _in_both(sets, probe)
    one, two = np.flatnonzero(probe), np.flatnonzero(~probe)
    similar = 100 * both >= MIN_PERCENT * (size[one][:, None] + size[two] - both)
    i, k = np.nonzero(similar & (group[one][:, None] != group[two]))
    a, b = one[i], two[k]
    first = np.unique(np.stack((group[a], group[b])), axis=1, return_index=True)[1]
    return pa.table({"a": name[a[first]], "b": name[b[first]]})


def _remaining_links(named: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b`` for links between groups that still share a bucket."""
    rows = _unfinished(named)
    # Each block of outside classes meets each block of all classes.
    block = F.xxhash64("class_id")
    probes = rows.where("outside").select(
        "band",
        "class_id",
        "component",
        F.lit(True).alias("probe"),
        F.pmod(block, "outside_blocks").alias("one"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("two"),
    )
    others = rows.select(
        "band",
        "class_id",
        "component",
        F.lit(False).alias("probe"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("outside_blocks") - 1)).alias("one"),
        F.pmod(block, "blocks").alias("two"),
    )
    return (
        probes.unionByName(others)
        .join(texts, "class_id")
        .groupBy("band", "one", "two")
        .applyInArrow(_across, "a long, b long")
    )


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _text_id() -> Column:
    """Tells texts apart, also those under one ``doc_id``."""
    return F.xxhash64("text")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, n_shingles, component, component_id`` for every row of ``docs``.

    ``component`` names the group of a row, also where all its ids are missing.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = _save(
        docs.withColumn("text_id", _text_id()).mapInArrow(
            _sketch, "doc_id long, text_id long, n_shingles long, class_id long, signature array<int>"
        ),
        f"{work}/sketches",
    )
    classes = sketches.where("n_shingles > 0").groupBy("class_id").agg(F.min("doc_id").alias("first_id"))
    # Most bands belong to one class alone and are not needed again.
    bands = _bands(sketches)
    shared = _save(bands.join(_several(bands, "class_id"), "band").distinct(), f"{work}/shared")
    buckets = _save(_with_company(shared), f"{work}/buckets")
    signatures = _save(
        sketches.where("signature is not null")
        .join(buckets.select("class_id").distinct(), "class_id", "left_semi")
        .groupBy("class_id")
        .agg(F.first("signature").alias("signature")),
        f"{work}/signatures",
    )

    # One text stands for each class that shares a band.  An id may be repeated
    # with other texts, so the class is taken from the text again.
    first = classes.join(signatures.select("class_id"), "class_id").select("first_id").distinct()
    texts = _save(
        docs.join(broadcast_if_small(first), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
        .select("text")
        .mapInArrow(_classed, "class_id long, text string")
        .groupBy("class_id")
        .agg(F.first("text").alias("text")),
        f"{work}/texts",
    )

    groups = None
    for round_no in range(2):
        if groups is None:
            open_buckets = buckets
        else:
            named = buckets.join(groups, "class_id", "left").withColumn(
                "component", F.coalesce("component", "class_id")
            )
            open_buckets = named.join(_several(named, "component"), "band").select("band", "class_id")
        pairs = _pairs(open_buckets, round_no)
        if groups is not None:
            sides = [
                groups.select(F.col("class_id").alias(side), F.col("component").alias(f"in_{side}")) for side in "ab"
            ]
            pairs = (
                pairs.join(sides[0], "a", "left")
                .join(sides[1], "b", "left")
                .where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b"))
                .select("a", "b")
            )
        likely = _save(_likely(pairs, signatures), f"{work}/likely-{round_no}")
        full = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        new = _save(full.mapInArrow(_confirm, "a long, b long"), f"{work}/links-{round_no}")
        if not new.isEmpty():
            groups = _save(_grown(groups, new), f"{work}/groups-{round_no}")

    named = buckets.select("band", "class_id").withColumn("component", F.col("class_id"))
    if groups is not None:
        named = (
            buckets.select("band", "class_id")
            .join(groups, "class_id", "left")
            .withColumn("component", F.coalesce("component", "class_id"))
        )
    new = _save(_remaining_links(named, texts), f"{work}/links-across")
    if not new.isEmpty():
        groups = _save(_grown(groups, new), f"{work}/groups-across")

    if groups is None:
        named = classes.select("class_id", F.col("class_id").alias("component"), F.col("first_id").alias("component_id"))
    else:
        grouped = classes.join(groups, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
        lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
        named = grouped.join(lowest, "component").select("class_id", "component", "component_id")
    class_id = F.when(F.col("n_shingles") > 0, F.col("class_id")).alias("class_id")
    return (
        sketches.select("doc_id", "text_id", "n_shingles", class_id)
        .join(named, "class_id", "left")
        .select("doc_id", "text_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks that document.  Only ``doc_id`` and ``text`` are read.  A
    null, empty or blank text has no shingles, is linked with nothing and is
    kept.  Repeated rows share one decision.  A null ``doc_id`` never stands
    for a group that has another id.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _grouped(docs).select("doc_id", "n_shingles", "component_id", kept)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    It is a row with the group's smallest ``doc_id``; of several texts under that
    id, and of repeated rows, one stays.  Rows without any word all stay.
    """
    spark, own = docs.sparkSession, F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "text_id")
    texts = _grouped(docs).groupBy("component", "doc_id", "text_id").agg(F.count("*").alias("rows"))
    first = texts.where("component is not null").groupBy("component").agg(F.min_by(F.struct("doc_id", "text_id", "rows"), own).alias("row"))
    blank = texts.where("component is null").select("doc_id", "text_id", F.lit(1).cast("long").alias("rows"))
    kept_id, kept_text, rows = (free_name(docs, name) for name in ("kept_id", "kept_text", "rows_of_text"))
    kept = _save(first.select("row.*").union(blank).toDF(kept_id, kept_text, rows), new_work_dir(spark, "kept"))

    same = F.col("doc_id").cast("long").eqNullSafe(F.col(kept_id)) & (F.xxhash64(F.col("text").cast("string")) == F.col(kept_text))
    once = docs.join(kept.where(F.col(rows) == 1), same, "left_semi")
    repeated = kept.where(F.col(rows) > 1)
    if repeated.isEmpty():
        return once
    # Only rows that are there several times are brought together to drop the others.
    copies = docs.join(broadcast_if_small(repeated), same).dropDuplicates([kept_id, kept_text])
    return once.unionByName(copies.select(*docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents of the stored ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
