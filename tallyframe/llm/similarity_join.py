"""Near-duplicate texts: all links by Jaccard similarity of word shingles, through signature trees.

Two texts link when their sets of distinct five-word shingles reach the
threshold. Every pair that could link is found:

1. Each set becomes a signature: its size, a bitmap of its shingles, and a
   prefix of its shingles in a global order, rare ones first. Two sets that
   reach the threshold share a shingle of their prefixes. Equal sets are
   merged into one before anything else.
2. Each prefix shingle is the root of a signature tree over the texts that
   hold it. A tree of up to ``LEAF`` texts is a single leaf, whose texts are
   compared one with another. In a larger tree only near neighbours are
   compared at first, which connects most of a cluster.
3. What those trees still hold apart is settled by a dual traversal from the roots
   down. Nodes carry the OR of their texts' bitmaps and the range of their sizes; a
   pair of nodes is opened only if the largest possible overlap of its texts reaches
   the threshold and they aren't all connected already. A closed pair spares
   everything below it.
4. Pairs that pass the bitmap bound are verified on the whole texts.

A cluster of m near copies costs about m comparisons, not m squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.llm.components import between_components, connected_components
from tallyframe.llm.shingles import mix, shingle_sets
from tallyframe.llm.text import stored

PERCENT = 80
LEAF = 32
LEVELS = (16, 11, 6)  # nodes of a large tree hold 2 ** 16 texts at its root, then 2 ** 11, then 2 ** 6
TREE = 50_000  # mean number of texts in each tree of a very frequent shingle, so that a root has room for all
BITMAP_LONGS = 16
SAMPLE = 16  # one document in so many is read to learn which shingles are frequent
FREQUENT = 3  # times a shingle occurs in that sample to count as frequent
MAX_FREQUENT_BITS = 1 << 28  # a bitmap of 32 MB

SIGNATURE = "id long, n int, set1 long, set2 long, bits array<long>, prefix array<long>"


# Signatures


class FrequentFirst:
    """Renames shingle hashes so that frequent ones sort last: their top bit is set.

    Frequent shingles are known from a bitmap of fixed size. A rare shingle that
    shares a frequent one's bit sorts late as well, which changes no result.
    """

    def __init__(self, bitmap: np.ndarray) -> None:
        self.bitmap = bitmap

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(8 * len(self.bitmap) - 1)
        frequent = (self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
        return (hashes >> np.uint64(1)) | (frequent.astype(np.uint64) << np.uint64(63))


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Bitmap of the low bits of frequent shingle hashes, at most ``MAX_FREQUENT_BITS`` long."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, _ in shingle_sets(batch.column(0)):
                yield pa.record_batch([pa.array(found.view(np.int64))], names=["h"])

    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).select("text")
    counted = sample.mapInArrow(hashes, "h long").groupBy("h").agg(F.count(F.lit(1)).alias("docs"))
    frequent = stored(counted.where(F.col("docs") >= FREQUENT).select("h"), "frequent_shingles")
    bits = min(MAX_FREQUENT_BITS, max(1 << 20, 1 << (64 * frequent.count()).bit_length()))
    place = F.col("h").bitwiseAND(F.lit(bits - 1)) + 1  # Spark numbers positions from 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")
    )
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for part, content in parts.collect():  # at most bits / 32768 rows of 4 KB
        bitmap[(part - 1) * 4096 : part * 4096] = np.frombuffer(content, dtype=np.uint8)
    return bitmap


def _signatures(texts: DataFrame, rename: FrequentFirst, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, sizes in shingle_sets(batch.column(1), rename=rename):
                ids = batch.column(0).slice(first, len(sizes))
                yield _signature_batch(ids, hashes, sizes, percent)
        pa.default_memory_pool().release_unused()

    return texts.select("id", "text").mapInArrow(sign, SIGNATURE)


def _signature_batch(ids: pa.Array, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> pa.RecordBatch:
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    digests = []
    for seed in (1, 2):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(seed)))))
        digests.append(pa.array((sums[ends] - sums[ends - sizes]).view(np.int64)))
    bitmap = np.zeros((len(sizes), 64 * BITMAP_LONGS), dtype=np.uint8)
    bitmap[owner, (mix(hashes) % np.uint64(64 * BITMAP_LONGS)).astype(np.int64)] = 1
    longs = np.packbits(bitmap, axis=1, bitorder="little").view(np.int64)
    kept = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    in_prefix = np.arange(len(hashes)) - (ends - sizes)[owner] < kept[owner]
    offsets = lambda counts: pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
    return pa.record_batch(
        [
            ids,
            pa.array(sizes.astype(np.int32)),
            *digests,
            pa.ListArray.from_arrays(offsets(np.full(len(sizes), BITMAP_LONGS)), pa.array(longs.ravel())),
            pa.ListArray.from_arrays(offsets(kept), pa.array(hashes[in_prefix].view(np.int64))),
        ],
        names=["id", "n", "set1", "set2", "bits", "prefix"],
    )


# Bounds


def _least_overlap(n1: Column, n2: Column, percent: int) -> Column:
    """Shared shingles that sets of these sizes need at least."""
    return F.ceil(percent * (n1 + n2) / (100 + percent) - 1e-9)


def _bit_counts(x: Column, y: Column) -> Column:
    return sum((F.bit_count(F.get(x, i).bitwiseAND(F.get(y, i))) for i in range(BITMAP_LONGS)), F.lit(0))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two texts' sizes and bitmaps allow enough overlap.

    Each bit that only one text has set stands for at least one shingle that
    only this text holds.
    """
    shared = _bit_counts(F.col(f"{a}.bits"), F.col(f"{b}.bits"))
    own = lambda side: F.col(f"{side}.n") - _bit_counts(F.col(f"{side}.bits"), F.col(f"{side}.bits")) + shared
    return F.least(own(a), own(b)) >= _least_overlap(F.col(f"{a}.n"), F.col(f"{b}.n"), percent)


# Candidates from trees


def _neighbours(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of up to ``LEAF`` neighbours under one shingle: (a, b, shingle).

    A shingle that more texts hold also gives one row with a null pair.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            new = 0 if tail is None else len(tail[0])
            if tail is not None:
                rows = [np.concatenate(pair) for pair in zip(tail, rows)]
            yield _neighbour_batch(*rows, new, percent)
            tail = [column[-(LEAF + 1) :] for column in rows]

    dealt = postings.select("shingle", "id", "n", "at").repartition("shingle").sortWithinPartitions("shingle", "id")
    return dealt.mapInArrow(pairs, "a long, b long, shingle long")


def _neighbour_batch(shingle, ids, n, at, new: int, percent: int) -> pa.RecordBatch:
    """Pairs whose later row is at ``new`` or after; ``at`` is a shingle's place in the text's order."""
    found = []
    for lag in range(1, LEAF + 1):
        later = np.arange(max(new, lag), len(ids))
        later = later[shingle[later] == shingle[later - lag]]
        if not len(later):
            break
        n1, n2 = n[later - lag].astype(np.int64), n[later].astype(np.int64)
        room = np.minimum(n1 - at[later - lag], n2 - at[later])
        later = later[room * (100 + percent) >= percent * (n1 + n2)]
        found.append((ids[later - lag], ids[later], shingle[later]))
    far = np.arange(max(new, LEAF + 1), len(ids))
    large = np.unique(shingle[far[shingle[far] == shingle[far - LEAF - 1]]])
    a, b, s = (np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    none = pa.nulls(len(large), pa.int64())
    joined = [pa.concat_arrays([pa.array(a), none]), pa.concat_arrays([pa.array(b), none])]
    return pa.record_batch([*joined, pa.array(np.concatenate((s, large)))], names=["a", "b", "shingle"])


def _open_node_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Dual traversal of large trees: pairs (a, b) of texts that may link and aren't connected.

    ``members`` has shingle, id, n, at (the shingle's place in the text's
    order), bits and component. Pairs of nodes are opened from the roots down, one
    level at a time, so a pair that is ruled out spares all pairs below it. Texts are
    compared only under shingles that come early enough in both to be the first they share.
    """
    members = stored(_placed(members), "tree_members")
    opened = None
    for level in LEVELS:
        nodes = _nodes(members, level)
        if opened is None:
            sides = nodes.alias("x").join(nodes.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
        else:
            above = lambda side: F.shiftright(f"{side}.node", parent - level)
            left = opened.alias("o").join(
                nodes.alias("x"), (F.col("o.shingle") == F.col("x.shingle")) & (F.col("o.i") == above("x"))
            )
            sides = left.join(nodes.alias("y"), (F.col("o.shingle") == F.col("y.shingle")) & (F.col("o.j") == above("y")))
        may_open = sides.where((F.col("x.node") <= F.col("y.node")) & _nodes_may_link(percent))
        picked = [F.col("x.shingle").alias("shingle"), F.col("x.node").alias("i"), F.col("y.node").alias("j")]
        opened, parent = stored(may_open.select(picked), "open_nodes"), level
    room = lambda side: F.col(f"{side}.n") - F.col(f"{side}.at")
    left = opened.join(members.withColumn("i", F.shiftright("place", parent)), ["shingle", "i"]).alias("x")
    right = members.withColumn("node", F.shiftright("place", parent)).alias("y")
    together = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.j") == F.col("y.node"))
        & (F.col("x.component") != F.col("y.component"))
        & ((100 + percent) * F.least(room("x"), room("y")) >= percent * (F.col("x.n") + F.col("y.n")))
        & _may_link("x", "y", percent)
    )
    return left.join(right, together).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _placed(members: DataFrame) -> DataFrame:
    """Give every text its ``place`` in its shingle's tree; trees whose texts are all connected go.

    The texts of a very frequent shingle are dealt out to several trees, so that no task sorts them all.
    """
    trees = members.groupBy("shingle").agg(
        F.ceil(F.count(F.lit(1)) / TREE).alias("trees"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    dealt = members.join(trees.where("low < high").select("shingle", "trees"), "shingle")
    dealt = dealt.withColumn("tree", F.pmod(F.xxhash64("id"), F.col("trees"))).drop("trees")
    in_tree = Window.partitionBy("shingle", "tree").orderBy("component", "n", "id")
    place = F.shiftleft("tree", LEVELS[0]) + F.row_number().over(in_tree) - 1
    return dealt.withColumn("place", place).drop("tree")


def _nodes(members: DataFrame, level: int) -> DataFrame:
    """The nodes of one level: what their texts have in common for ``_nodes_may_link``."""
    return members.groupBy("shingle", F.shiftright("place", level).alias("node")).agg(
        F.array(*[F.bit_or(F.get("bits", i)) for i in range(BITMAP_LONGS)]).alias("bits"),
        F.min("n").alias("smallest"),
        F.max("n").alias("largest"),
        F.max(F.col("n") - _bit_counts(F.col("bits"), F.col("bits"))).alias("slack"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )


def _nodes_may_link(percent: int) -> Column:
    """Whether nodes x and y can hold two texts that link and aren't connected."""
    possible = _bit_counts(F.col("x.bits"), F.col("y.bits")) + F.least("x.slack", "y.slack")
    return (
        (F.least("x.low", "y.low") < F.greatest("x.high", "y.high"))
        & (100 * F.col("x.largest") >= percent * F.col("y.smallest"))
        & (100 * F.col("y.largest") >= percent * F.col("x.smallest"))
        & (possible >= _least_overlap(F.col("x.smallest"), F.col("y.smallest"), percent))
    )


# Verification


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole texts reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                left, right = _sets(part.column(2)), _sets(part.column(3))
                keep = []
                for x, y in zip(left, right):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        pa.default_memory_pool().release_unused()

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _sets(texts: pa.Array) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for _, hashes, sizes in shingle_sets(texts):
        found.extend(np.split(hashes, np.cumsum(sizes)[:-1]))
    return found


# The join


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by near-duplicate texts.

    Returns one row per document: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id reachable by links, its own included).
    Texts of fewer than five words have their word sequence as the only
    shingle. Null texts and texts without words have no shingle and link with
    nothing, not even with one another. Ids must be unique integers; other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rename = FrequentFirst(_frequent_shingles(texts))
    signatures = stored(_signatures(texts, rename, percent), "signatures")
    same_set = ["n", "set1", "set2"]
    firsts = signatures.where("n > 0").groupBy(same_set).agg(F.min("id").alias("first"))
    classes = stored(
        signatures.select("id", *same_set).join(firsts, same_set, "left").select("id", "n", F.coalesce("first", "id").alias("first")),
        "equal_sets",
    )
    distinct = signatures.join(classes.where("n > 0 and id = first").select("id"), "id", "left_semi")
    postings = distinct.select("id", "n", F.posexplode("prefix").alias("at", "shingle"))
    found = stored(_neighbours(postings, percent), "tree_neighbours")

    marks = signatures.select("id", F.struct("n", "bits").alias("mark"))
    pairs = found.where("a is not null").select("a", "b").distinct()
    pairs = pairs.join(marks.withColumnsRenamed({"id": "a", "mark": "x"}), "a").join(
        marks.withColumnsRenamed({"id": "b", "mark": "y"}), "b"
    )
    pairs = stored(pairs.where(_may_link("x", "y", percent)).select("a", "b"), "tree_candidates")

    components = connected_components(_verified(_one_each(pairs), texts, percent))
    components = connected_components(_verified(_apart(pairs, components), texts, percent), components)

    large = found.where("a is null").select("shingle").distinct()
    members = postings.join(large, "shingle").select("shingle", "id", "at").join(signatures.select("id", "n", "bits"), "id")
    members = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    pairs = stored(_open_node_pairs(members, percent), "traversed_candidates")
    components = connected_components(_verified(_one_each(pairs), texts, percent), components)
    components = connected_components(_verified(_apart(pairs, components), texts, percent), components)

    return classes.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )


def _one_each(pairs: DataFrame) -> DataFrame:
    """One candidate of each text. Tried first, they connect most of a cluster, which then needs few other pairs."""
    return pairs.groupBy("b").agg(F.min("a").alias("a"))


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose texts aren't connected yet."""
    return between_components(pairs, components).select("a", "b")
