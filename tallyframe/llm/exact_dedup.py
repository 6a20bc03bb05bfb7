"""Exact duplicates by sorting whole texts and comparing neighbours.

Sampled splitters cut the sorted order of all texts into buckets. Each bucket
is one partition, sorted externally, in which equal texts are neighbours. A
large group of copies spans several buckets, because the document id is the
last part of the sort key; groups that touch a bucket's edge are joined by
comparing the last text of one bucket with the first of the next.

The text is shuffled once. Only splitters reach the driver: at most
``SAMPLES_PER_BUCKET`` keys of bounded length per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import lower_ascii, shuffle_partitions, stored, whole

HEAD_CHARS = 32
SAMPLES_PER_BUCKET = 20


def _sort_key(norm: Column, digest: Column, doc_id: Column) -> Column:
    """Order by the beginning of the text, then its digest, then the id, as one bounded string."""
    return F.concat_ws("\x00", F.substring(norm, 1, HEAD_CHARS), digest, F.lpad(doc_id.cast("string"), 20, "0"))


def _splitters(keyed: DataFrame, buckets: int) -> list[str]:
    """Up to ``buckets - 1`` keys that cut the sorted rows into parts of similar size."""
    wanted = buckets * SAMPLES_PER_BUCKET
    share = min(1.0, 1.2 * wanted / max(1, keyed.count()))
    sample = sorted(r.key for r in keyed.sample(share, seed=1).select("key").limit(2 * wanted).collect())
    return sorted({sample[i * len(sample) // buckets] for i in range(1, buckets)}) if sample else []


def _bucket(key: Column, splitters: list[str]) -> Column:
    """Number of splitters at or below the key, found by binary search."""
    if not splitters:
        return F.lit(0)
    cuts = F.array(*map(F.lit, splitters))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(splitters)) & (F.get(cuts, at + step - 1) <= key), at + step
        ).otherwise(at),
    )


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", buckets: int | None = None
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per document: the id, ``keep_id`` (the smallest or largest
    id of its group, by ``keep``), ``group_size``, ``kept`` and ``text_sha256``
    of the normalised text in UTF-8. A null text counts as empty, and all empty
    texts are one group. Other columns of the input are ignored. An empty
    table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    norm = lower_ascii(whole(F.col(text_col)))
    buckets = buckets or shuffle_partitions(docs)
    keyed = (
        docs.select(F.col(id_col).alias("id"), norm.alias("norm"))
        .withColumn("digest", F.sha2("norm", 256))
        .withColumn("key", _sort_key(F.col("norm"), F.col("digest"), F.col("id")))
    )
    splitters = _splitters(keyed, buckets)
    dealt = keyed.withColumn("bucket", _bucket(F.col("key"), splitters)).repartitionById(buckets, F.col("bucket"))
    in_order = Window.partitionBy("bucket").orderBy("key")
    previous, following = F.lag("norm").over(in_order), F.lead("norm").over(in_order)
    compared = dealt.select(
        "bucket",
        "key",
        "id",
        "digest",
        F.when(previous == F.col("norm"), 0).otherwise(1).alias("fresh"),
        F.when(previous.isNull(), F.col("norm")).alias("first_text"),
        F.when(following.isNull(), F.col("norm")).alias("last_text"),
    )
    runs = compared.withColumn("run", F.sum("fresh").over(in_order)).drop("key", "fresh")
    same_run = Window.partitionBy("bucket", "run")
    runs = stored(
        runs.withColumns({"best": best("id").over(same_run), "size": F.count(F.lit(1)).over(same_run)}),
        "exact_runs",
    )
    merged = _runs_across_buckets(runs, best)
    joined = runs.join(F.broadcast(merged), ["bucket", "run"], "left")  # at most two rows per bucket
    keep_id = F.coalesce("all_best", "best")
    return joined.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        (F.col("id") == keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _runs_across_buckets(runs: DataFrame, best) -> DataFrame:
    """Best id and size of the groups that continue from one bucket into the next, per (bucket, run)."""
    edge = F.struct("run", "best", "size")
    ends = runs.groupBy("bucket").agg(
        F.max("first_text").alias("first_text"),
        F.max("last_text").alias("last_text"),
        F.min(edge).alias("first"),
        F.max(edge).alias("last"),
    )
    by_bucket = Window.orderBy("bucket")
    ends = ends.withColumn("continues", F.coalesce(F.lag("last_text").over(by_bucket) == F.col("first_text"), F.lit(False)))
    opens = F.when(~F.col("continues") | (F.col("last.run") > 1), F.col("bucket"))
    ends = ends.withColumn("open_at_end", F.last(opens, ignorenulls=True).over(by_bucket))
    ends = ends.withColumn("open_before", F.lag("open_at_end").over(by_bucket))
    tail = F.struct(F.col("open_at_end").alias("chain"), F.col("last").alias("part"))
    head = F.struct(F.col("open_before").alias("chain"), F.col("first").alias("part"))
    enters = F.col("continues") & (F.col("last.run") > 1)
    pieces = ends.select("bucket", F.explode(F.when(enters, F.array(head, tail)).otherwise(F.array(tail))).alias("p"))
    pieces = pieces.select("bucket", "p.chain", "p.part.*")
    chain = Window.partitionBy("chain")
    return pieces.select(
        "bucket", "run", best("best").over(chain).alias("all_best"), F.sum("size").over(chain).alias("all_size")
    )
