"""Split rows into a clean table and a quarantine table in one pass.

Each row gets a ``reason`` (null when it passes every check) and is written
once, into ``<path>/status=valid`` or ``<path>/status=quarantine``. One scan of
the input and one write produce both tables, with no cache; the two folders
are ordinary Parquet tables that can be read on their own. The returned
frames read the written files, so later steps start from stored data instead
of re-running the checks, and a lost executor never forces a re-read of the
raw input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS = "status"
VALID = "valid"
QUARANTINE = "quarantine"


@dataclass
class Ingested:
    """The stored outcome of one ingest: clean rows, quarantined rows and where they live."""

    valid: DataFrame
    quarantine: DataFrame
    path: str

    def counts(self) -> dict[str, int]:
        """Rows per outcome, e.g. ``{"valid": 980, "quarantine": 20}``, counted on the stored files."""
        return {VALID: self.valid.count(), QUARANTINE: self.quarantine.count()}


def failed_checks(checks: Sequence[tuple[Column, str]]) -> Column:
    """A reason naming every failed check (``"; "``-separated), or null when all pass.

    ``checks`` pairs a condition that marks a row as bad with its message.
    """
    messages = [F.when(F.coalesce(bad, F.lit(False)), F.lit(message)) for bad, message in checks]
    joined = F.concat_ws("; ", *messages)
    return F.when(joined != "", joined)


def write_with_quarantine(df: DataFrame, reason: Column, path: str) -> Ingested:
    """Write ``df`` to ``path`` split by ``reason`` and return both stored tables."""
    staged = df.withColumn("reason", reason).withColumn(
        STATUS, F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    )
    staged.write.partitionBy(STATUS).parquet(path)
    stored = df.sparkSession.read.schema(staged.schema).parquet(path)
    valid = stored.where(F.col(STATUS) == VALID).drop(STATUS, "reason")
    quarantined = stored.where(F.col(STATUS) == QUARANTINE).drop(STATUS)
    return Ingested(valid=valid, quarantine=quarantined, path=path)
