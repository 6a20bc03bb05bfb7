"""Mix sources to target word counts by entropy balancing.

Each source gets a target. Among all document rates between 0 and
``MAX_COPIES`` that meet it, entropy balancing takes those that stay closest
to one copy per document. The convex dual has one multiplier per source, and
the rates are exponentially tilted in it:

    rate = MAX_COPIES * e^(tilt * x) / (1 + e^(tilt * x)),   x = size / (size + mean size of the source)

``x`` follows from weighing a document's divergence by its size plus the mean,
which keeps very long documents from taking the whole change. Newton steps find
all tilts together; one step is one aggregate over the distinct (source, size)
pairs. The rates are then rounded to whole copies so that the words of a source
add up to its target.

Documents are read once. Sources, sizes and multipliers stay distributed.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import WORD_PATTERN, stored, whole

MAX_COPIES = 2
SALTS = 256  # parts in which documents of one source and size are numbered
MAX_STEPS = 40
TOLERANCE = 1e-6  # accepted gap between planned words and target, as a share of the target
REPAIRS = 3


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.regexp_count(whole(text), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], budget: float) -> DataFrame:
    """Add ``target`` to a (source, source_size) table.

    The weights repeat over the sources in code-point order, null last. They
    share ``budget`` times all words. No target exceeds ``MAX_COPIES`` times its
    source; the excess goes to the other sources by weight until none is above.

    Sources are capped in order of room per weight, so the first source that
    fits its share settles the share of all that follow.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("weight", F.get(pattern, (F.row_number().over(in_order) - 1) % len(weights)))
    ranked = ranked.withColumn("room", F.lit(float(MAX_COPIES)) * F.col("source_size"))
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    later = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(float(budget)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    ranked = ranked.withColumn("share", left / F.sum("weight").over(later))
    fits = F.when(F.col("share") * F.col("weight") <= F.col("room"), F.col("share"))
    ranked = ranked.withColumn("level", F.first(fits, ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.withColumn("target", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).select(
        "source", "source_size", "target"
    )


def _rate(tilt: Column, x: Column) -> Column:
    return F.lit(float(MAX_COPIES)) / (1 + F.exp(-tilt * x))


def _tilts(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve the dual for every source: (source_no, tilt).

    A Newton step that leaves the interval known to hold the solution is
    replaced by its middle, so every source converges.
    """
    state = sources.where((F.col("target") > 0) & (F.col("target") < MAX_COPIES * F.col("source_size"))).select(
        "source_no", "target", F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high")
    )
    for _ in range(MAX_STEPS):
        rate = _rate(F.col("tilt"), F.col("x"))
        words = F.col("docs") * F.col("size")
        sums = (
            cells.join(state, "source_no")
            .groupBy("source_no", "target", "tilt", "low", "high")
            .agg(
                F.sum(words * rate).alias("planned"),
                F.sum(words * F.col("x") * rate * (1 - rate / MAX_COPIES)).alias("slope"),
            )
        )
        gap = F.col("planned") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        inside = F.coalesce((newton > low) & (newton < high), F.lit(False))
        step = F.when(gap == 0, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2)
        state = stored(
            sums.select(
                "source_no", "target", step.alias("tilt"), low.alias("low"), high.alias("high"),
                (F.abs(gap) / F.col("target")).alias("error"),
            ),
            "mixing_tilts",
        )
        worst = state.agg(F.max("error")).first()[0]
        state = state.drop("error")
        if worst is None or worst < TOLERANCE:
            break
    else:
        warnings.warn(f"a source's words still miss their target by {worst:.1%} after {MAX_STEPS} steps")
    return state.select("source_no", "tilt")


def _cell_copies(cells: DataFrame) -> DataFrame:
    """Whole copies per (source, size), whose words add up to the source's target.

    Rates are summed from the largest size down and rounded as running totals,
    so a rounding error moves only the difference to the next size. What is
    still missing or too much is repaired with the best fitting size.
    """
    down = Window.partitionBy("source_no").orderBy(F.desc("size"))
    total = F.sum(F.col("docs") * F.col("rate")).over(down.rowsBetween(Window.unboundedPreceding, 0))
    cells = cells.withColumn("upto", F.floor(total + 0.5))
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0))
    cells = cells.withColumn("copies", F.greatest(F.lit(0), F.least(copies, MAX_COPIES * F.col("docs"))).cast("long"))
    source = Window.partitionBy("source_no")
    for _ in range(REPAIRS):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        cells = cells.withColumn("missing", missing)
        free = F.when(F.col("missing") > 0, F.col("copies") < MAX_COPIES * F.col("docs")).otherwise(F.col("copies") > 0)
        after = F.abs(F.abs("missing") - F.col("size"))
        fit = F.when(free & (F.col("size") > 0) & (after < F.abs("missing")), F.struct(after.alias("after"), "size"))
        cells = cells.withColumn("best", F.min(fit).over(source))
        chosen = F.coalesce(F.col("best.size") == F.col("size"), F.lit(False))
        cells = cells.withColumn("copies", F.col("copies") + F.when(chosen, F.signum("missing").cast("long")).otherwise(0))
    return cells.select("source_no", "size", "docs", "copies")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    budget: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Plan how often each document enters a mixture of its sources.

    Returns one row per document: the id, ``size`` in words, ``source_size``,
    ``target`` of its source, ``copies`` (0 to ``MAX_COPIES``) and ``taken``
    (copies times size). Null sources form one source, which sorts last; a null
    text has no words. A source without words has target 0 and keeps one copy
    of each document, as those cost nothing. Which of several equally long
    documents is taken depends only on ids, so reruns agree. Ids must be
    unique; other columns are ignored.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mixing_sizes",
    )
    by_size = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    sources = by_size.groupBy("source").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size"), F.sum("docs").alias("source_docs")
    )
    counts = sources.withColumnRenamed("source", "s")
    sources = source_targets(sources.select("source", "source_size"), weights, budget)
    sources = sources.join(counts.select("s", "source_docs"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    sources = stored(sources.withColumn("source_no", F.xxhash64(F.col("source").isNull(), "source")), "mixing_sources")
    mean = F.col("source_size") / F.col("source_docs")
    cells = by_size.withColumn("source_no", F.xxhash64(F.col("source").isNull(), "source")).drop("source")
    cells = cells.join(sources.drop("source"), "source_no").withColumn("x", F.try_divide(F.col("size"), F.col("size") + mean))
    cells = stored(cells, "mixing_cells")
    tilts = _tilts(cells.select("source_no", "size", "docs", "x"), sources)
    rate = F.when(F.col("source_size") == 0, 1.0).when(F.col("tilt").isNull(), F.when(F.col("target") > 0, MAX_COPIES).otherwise(0))
    planned = cells.join(tilts, "source_no", "left").withColumn("rate", rate.otherwise(_rate(F.col("tilt"), F.col("x"))))
    copies = _cell_copies(planned.select("source_no", "size", "docs", "target", "rate"))
    return _deal_copies(sized, copies, sources).withColumnRenamed("id", id_col)


def _deal_copies(sized: DataFrame, cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Hand each cell's copies to its documents, numbered in salted parts so that no cell is one task."""
    sized = sized.withColumns(
        {
            "source_no": F.xxhash64(F.col("source").isNull(), "source"),
            "salt": F.pmod(F.xxhash64("id"), F.lit(SALTS)),
        }
    ).drop("source")
    part_key = ["source_no", "size", "salt"]
    parts = sized.groupBy(part_key).agg(F.count(F.lit(1)).alias("part_docs"))
    in_cell = Window.partitionBy("source_no", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("upto", F.sum("part_docs").over(in_cell)).join(cells, ["source_no", "size"])
    share = lambda docs: F.floor(F.col("copies") * docs / F.col("docs"))
    parts = parts.withColumn("part_copies", share(F.col("upto")) - share(F.col("upto") - F.col("part_docs")))
    numbered = sized.withColumn("no", F.row_number().over(Window.partitionBy(part_key).orderBy("id")))
    extra = F.when(F.col("no") <= F.col("part_copies") % F.col("part_docs"), 1).otherwise(0)
    return (
        numbered.join(parts.select(*part_key, "part_docs", "part_copies"), part_key)
        .join(sources.select("source_no", "source_size", "target"), "source_no")
        .withColumn("copies", (F.floor(F.col("part_copies") / F.col("part_docs")) + extra).cast("long"))
        .select("id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
