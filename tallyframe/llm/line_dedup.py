"""Drop lines that many documents share, with counts kept in levelled runs of line hashes.

``LineRuns`` holds how many documents each line was seen in, as tables of
(line hash, documents) sorted by hash. A batch of documents adds one small run;
when a level holds ``FANOUT`` runs they are compacted into one run of the next
level. A line that reached the threshold moves to the settled runs, and later
batches drop it by a merge anti-join before they count anything, so a line
that occurs everywhere is stored and counted only until it is settled. Settled
runs are compacted by levels as well, so a batch meets few of them however many came before.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import SPACES, lower_ascii, stored, whole
from tallyframe.session import fresh_dir

FANOUT = 3
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer white space, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def _line_hash(line: Column, min_chars: int) -> Column:
    """128-bit hash of the line's key; null for a key of fewer than ``min_chars`` characters."""
    key = line_key(line)
    pair = F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    return F.when(F.length(key) >= min_chars, pair)


class Run(NamedTuple):
    """A written table of (line hash, documents); ``part`` says which of its lines belong to the run."""

    path: str
    part: str = "true"


class LineRuns:
    """Document counts of line hashes in levelled sorted runs, with the settled lines apart.

    Runs are written below ``folder``, by default a new one under the session's checkpoint folder.
    ``save`` lists them in a small table, from which ``opened`` goes on with later documents.
    """

    def __init__(self, spark: SparkSession, min_docs: int, folder: str | None = None) -> None:
        self.spark = spark
        self.min_docs = min_docs
        self.folder = folder or fresh_dir(spark, "line_runs")
        self.levels: list[list[Run]] = [[]]
        self.settled: list[list[Run]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Count a batch given as one (h1, h2) row per document and distinct line."""
        for run in chain.from_iterable(self.settled):
            lines = lines.join(self._read(run).select(HASH).hint("merge"), HASH, "left_anti")
        self.levels[0].append(self._write(lines.groupBy(HASH).agg(F.count(F.lit(1)).alias("docs"))))
        level = 0
        while len(self.levels[level]) >= FANOUT:
            merged = self._compact(self.levels, level)
            self.levels[level + 1].append(Run(merged.path, f"docs < {self.min_docs}"))
            self._settle(Run(merged.path, f"docs >= {self.min_docs}"))
            level += 1

    def common(self) -> DataFrame:
        """Hashes of all lines found in at least ``min_docs`` documents."""
        found = [self._read(run).select(HASH) for run in chain.from_iterable(self.settled)]
        open_runs = list(chain.from_iterable(self.levels))
        if open_runs:
            found.append(self._merged(open_runs).where(F.col("docs") >= self.min_docs).select(HASH))
        return reduce(DataFrame.unionByName, found)

    def save(self, path: str) -> None:
        """List the runs in a new table at ``path``. The runs themselves stay where they are."""
        kinds = {"open": self.levels, "settled": self.settled}
        rows = [(kind, no, *run) for kind, levels in kinds.items() for no, runs in enumerate(levels) for run in runs]
        listed = self.spark.createDataFrame(rows, "kind string, level int, path string, part string")
        listed.withColumns({"min_docs": F.lit(self.min_docs), "folder": F.lit(self.folder)}).coalesce(1).write.parquet(path)

    @classmethod
    def opened(cls, spark: SparkSession, path: str) -> LineRuns:
        """The runs as they were saved at ``path``. What was added after that is not among them, so it can be added again."""
        rows = spark.read.parquet(path).collect()  # one row per run: a few for every level
        if not rows:
            raise ValueError(f"no runs are listed at {path}")
        runs = cls(spark, rows[0].min_docs, rows[0].folder)
        for row in rows:
            levels = runs.levels if row.kind == "open" else runs.settled
            levels.extend([] for _ in range(row.level + 1 - len(levels)))
            levels[row.level].append(Run(row.path, row.part))
        return runs

    def _settle(self, run: Run) -> None:
        self.settled[0].append(run)
        level = 0
        while len(self.settled[level]) >= FANOUT:
            merged = self._compact(self.settled, level)
            self.settled[level + 1].append(merged)
            level += 1

    def _compact(self, levels: list[list[Run]], level: int) -> Run:
        """Merge all runs of a level into one, and make room for it on the next."""
        merged = self._write(self._merged(levels[level]))
        levels[level] = []
        if len(levels) == level + 1:
            levels.append([])
        return merged

    def _merged(self, runs: list[Run]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._read, runs)).groupBy(HASH).agg(F.sum("docs").alias("docs"))

    def _read(self, run: Run) -> DataFrame:
        return self.spark.read.schema("h1 long, h2 long, docs long").parquet(run.path).where(run.part)

    def _write(self, counts: DataFrame) -> Run:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        counts.sortWithinPartitions(HASH).write.parquet(path)
        return Run(path)


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    runs: LineRuns | None = None,
) -> DataFrame:
    r"""Remove every line whose key occurs in at least ``min_docs`` documents.

    Texts are split at ``\n``; a null or empty text is one empty line. Keys of
    fewer than ``min_chars`` characters are never removed. A line repeated
    within one document counts once. Returns the id, ``kept_text`` (the other
    lines in order), ``n_lines`` and ``n_dropped`` for every document; other
    columns are ignored. Document ids must be unique and not null.

    With ``runs`` from earlier documents, lines are counted over those and ``docs`` together, by
    the threshold of the runs, and the new documents are added to them.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text"))
    lines = F.split("text", "\n")
    hashed = F.array_distinct(F.filter(F.transform(lines, lambda line: _line_hash(line, min_chars)), lambda h: h.isNotNull()))
    seen = texts.select("id", F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"), F.explode(hashed).alias("h"))
    seen = stored(seen.select("id", "batch", "h.*"), "line_hashes")
    runs = runs or LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(seen.where(F.col("batch") == batch).select(HASH))
    common = stored(runs.common(), "common_lines")
    per_doc = seen.join(common, HASH).groupBy("id").agg(F.collect_list(F.struct(HASH)).alias("common"))
    return (
        texts.join(per_doc, "id", "left")
        .withColumn("lines", lines)
        .withColumn("kept", _lines_outside(F.col("lines"), F.col("common"), min_chars))
        .select(
            F.col("id").alias(id_col),
            F.array_join("kept", "\n").alias("kept_text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


def _lines_outside(lines: Column, common: Column, min_chars: int) -> Column:
    """The lines whose hash is not in ``common``; all of them when ``common`` is null."""

    def outside(line: Column) -> Column:
        return ~F.coalesce(F.array_contains(common, _line_hash(line, min_chars)), F.lit(False))

    return F.when(common.isNull(), lines).otherwise(F.filter(lines, outside))
