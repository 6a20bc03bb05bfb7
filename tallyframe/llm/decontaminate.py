"""Find benchmark items inside documents by size-partitioned MinHash, verified exactly.

A test item is short and a document may be long, so their similarity is small
even when the item is contained whole. The search therefore keeps minima of
the items only: of an item with ``q`` shingles, a document that contains a
share ``t`` must hold at least one of its ``floor((1 - t) * q) + 1`` smallest
shingle hashes. Items are partitioned by size, and each partition keeps as many
minima as its largest possible item needs. No true match is lost.

Documents are never sampled. Their shingles above the largest kept minimum are
dropped where they are made; the rest meet the minima in a join whose small side
grows with the benchmark, not with the corpus. Candidates are then checked on the
shingles' own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import SPACES, lower_ascii, stored, whole

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased, split at runs of ASCII white space."""
    return F.split(F.btrim(lower_ascii(whole(text)), F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def _shingle_positions(words: Column) -> Column:
    """Start of every shingle; none for texts of fewer words than a shingle has."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _shingle_hashes(words: Column) -> Column:
    return F.transform(_shingle_positions(words), lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE_WORDS)]))


def _shingle_texts(words: Column) -> Column:
    joined = F.transform(_shingle_positions(words), lambda at: F.array_join(F.slice(words, at + 1, SHINGLE_WORDS), " "))
    return F.array_distinct(joined)


def _item_minima(items: DataFrame, containment: float) -> DataFrame:
    """Kept minima per item: (item, item_shingles, hash)."""
    hashes = F.array_sort(F.array_distinct(_shingle_hashes(F.col("words"))))
    hashed = items.select("item", hashes.alias("hashes")).withColumn("item_shingles", F.size("hashes"))
    hashed = hashed.where(F.col("item_shingles") > 0)
    partition = F.ceil(F.log2("item_shingles"))
    largest = F.pow(F.lit(2.0), partition)
    minima = (F.floor((1 - containment) * largest + 1e-9) + 1).cast("int")
    return hashed.select("item", "item_shingles", F.explode(F.slice("hashes", 1, minima)).alias("hash"))


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Pairs of a document and a test item it contains.

    Returns one row per pair: document id, item id, ``item_shingles`` (distinct
    five-word shingles of the item), ``shared`` (those found in the document)
    and ``containment`` (their share, at least the threshold). Null and empty
    texts match nothing, nor do items of fewer than five words, which are too
    short to tell a leak from chance; ``too_short_items`` lists them. Equal items each get their own rows. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
    minima = stored(_item_minima(items, containment), "item_minima")
    highest = minima.agg(F.max("hash")).first()[0]
    if highest is None:
        highest = -(1 << 63)
    hashes = F.filter(_shingle_hashes(F.col("words")), lambda h: h <= F.lit(highest))
    looked_up = texts.select("doc", words_of(F.col("text")).alias("words")).select("doc", F.explode(hashes).alias("hash"))
    candidates = stored(looked_up.join(minima, "hash").select("doc", "item").distinct(), "leak_candidates")
    doc_words = words_of(F.col("text")).alias("doc_words")
    suspects = texts.join(candidates.select("doc").distinct(), "doc", "left_semi").select("doc", doc_words)
    suspects = suspects.select("doc", _shingle_texts(F.col("doc_words")).alias("doc_shingles"))
    wanted = candidates.join(items.select("item", _shingle_texts(F.col("words")).alias("item_words")), "item")
    shared = F.size(F.array_intersect("doc_shingles", "item_words"))
    size = F.size("item_words")
    return (
        suspects.join(wanted, "doc")
        .select("doc", "item", size.alias("item_shingles"), shared.alias("shared"))
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("containment") >= containment)
        .distinct()
        .withColumnsRenamed({"doc": id_col, "item": item_id_col})
    )


def too_short_items(items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The items that no search can find, with their number of ``words``: null, empty, or of fewer than five."""
    words = F.size(F.filter(words_of(F.col(item_text_col)), lambda word: word != ""))
    return items.select(item_id_col, words.alias("words")).where(F.col("words") < SHINGLE_WORDS)


def without_test_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    id_col = options.get("id_col", "doc_id")
    leaks = stored(find_test_items(docs, items, **options).select(id_col).distinct(), "leaking_documents")
    return docs.join(leaks, id_col, "left_anti")
