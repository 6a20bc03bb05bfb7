"""Fill-in-the-middle training texts: documents cut at two line ends and put in another order.

A model trained on prefix, suffix, middle learns to write what stands between
two given parts. Two marked orders are made: ``psm`` (prefix, suffix, middle)
and ``spm`` (suffix, prefix, middle). A document stays ``plain`` if it is empty,
holds a marker itself or isn't chosen.

The cuts are found through content-defined chunks. A rolling hash ends chunks
at places that depend on the text around them only, so passages that documents
share give equal chunks. A task counts the lines and characters of a chunk once and
remembers them by the chunk's content; sums over a document's chunks then tell in
which chunk a cut lies, and only that chunk is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.chunk_dedup import chunk_ends
from tallyframe.llm.shingles import SLICE_BYTES, text_slices
from tallyframe.llm.text import whole

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHUNK_BYTES = 512  # mean length of a chunk
MEMO_BYTES = 8 << 20  # text of the chunks that a task remembers at a time
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first


class ChunkCounts:
    """(line ends, characters) of chunks, counted once per content as long as it is remembered."""

    def __init__(self, limit: int = MEMO_BYTES) -> None:
        self.limit = limit
        self.held = 0
        self.known: dict[bytes, tuple[int, int]] = {}

    def of(self, chunk: bytes) -> tuple[int, int]:
        found = self.known.get(chunk)
        if found is None:
            found = chunk.count(b"\n"), characters(chunk)
            if self.held + len(chunk) > self.limit:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


def characters(utf8: bytes) -> int:
    """Code points in part of a UTF-8 text, each counted where it begins."""
    return len(utf8.translate(None, CONTINUATION_BYTES))


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of each text in turn. A text longer than a slice also ends a chunk at every slice length."""
    for _, data, bounds in text_slices(texts):
        edges = [
            at + chunk_ends(data[at : at + SLICE_BYTES], np.clip(bounds - at, 0, SLICE_BYTES), CHUNK_BYTES)
            for at in range(0, len(data), SLICE_BYTES)
        ]
        ends = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        content, ends = data.tobytes(), ends.tolist()
        of_text = np.searchsorted(ends, bounds, side="right").tolist()
        start = 0
        for first, last in zip(of_text[:-1], of_text[1:]):
            chunks = []
            for end in ends[first:last]:
                chunks.append(content[start:end])
                start = end
            yield chunks


class CutText:
    """A text as chunks with running counts of line ends and characters."""

    def __init__(self, chunks: list[bytes], counts: ChunkCounts) -> None:
        self.chunks = chunks
        found = [counts.of(chunk) for chunk in chunks]
        self.line_ends = list(accumulate((lines for lines, _ in found), initial=0))
        self.characters = list(accumulate((size for _, size in found), initial=0))
        self.bytes = list(accumulate(map(len, chunks), initial=0))
        self.lines = self.line_ends[-1] + bool(chunks and not chunks[-1].endswith(b"\n"))

    def after_line(self, number: int) -> tuple[int, int]:
        """(bytes, characters) of the text's first ``number`` lines."""
        if number == 0:
            return 0, 0
        if number == self.lines:
            return self.bytes[-1], self.characters[-1]
        at = int(np.searchsorted(self.line_ends, number)) - 1  # the chunk that holds this line's end
        chunk = self.chunks[at]
        breaks = np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10)
        size = int(breaks[number - self.line_ends[at] - 1]) + 1
        return self.bytes[at] + size, self.characters[at] + characters(chunk[:size])


def _rearrange(chunks: list[bytes], counts: ChunkCounts, draws: tuple[int, int], form: str) -> tuple:
    """(lines, output, characters of the prefix, characters of the middle)."""
    text = CutText(chunks, counts)
    content = b"".join(chunks)
    if form == "plain":
        return text.lines, content, None, None
    first, last = sorted(draw % (text.lines + 1) for draw in draws)
    (start, before), (end, until) = text.after_line(first), text.after_line(last)
    prefix, middle, suffix = content[:start], content[start:end], content[end:]
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if form == "psm":
        output = b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle))
    else:
        output = b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle))
    return text.lines, output, before, until - before


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
) -> DataFrame:
    """Rearrange ``percent`` of all documents, ``spm_percent`` of them suffix first.

    Returns one row per document: the id, ``n`` (lines), ``form`` (plain, psm or
    spm), ``output``, and ``prefix_chars`` and ``middle_chars`` (null if plain).
    Cuts and choices are drawn from a SHA-256 of the seed and the id, so reruns
    agree and rows with equal ids are cut alike. Null texts are read as empty ones and null ids as an
    empty id; both give a row. Other columns are ignored, and an empty table gives no rows.
    """
    text = whole(F.col(text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda place: F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (draw(2) % 100 >= percent), "plain")
    form = form.when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), draw(0).alias("draw1"), draw(1).alias("draw2")
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            forms, draws = batch.column(2).to_pylist(), list(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()))
            done, held, start = [], 0, 0
            for row, chunks in enumerate(text_chunks(batch.column(1))):
                done.append(_rearrange(chunks, counts, draws[row], forms[row]))
                held += len(done[-1][1])
                if held >= SLICE_BYTES or row == batch.num_rows - 1:
                    yield _output_batch(batch.slice(start, len(done)), done)
                    done, held, start = [], 0, row + 1

    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(rearrange, f"id {kind}, n long, form string, output string, prefix_chars long, middle_chars long")
    return made.withColumnRenamed("id", id_col)


def _output_batch(rows: pa.RecordBatch, done: list[tuple]) -> pa.RecordBatch:
    lines, outputs, prefix, middle = zip(*done)
    columns = [
        rows.column(0),
        pa.array(lines, pa.int64()),
        rows.column(2),
        pa.array(outputs, pa.binary()).cast(pa.string(), safe=False),
        pa.array(prefix, pa.int64()),
        pa.array(middle, pa.int64()),
    ]
    return pa.record_batch(columns, names=["id", "n", "form", "output", "prefix_chars", "middle_chars"])


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one. No part holds a marker, so the markers alone cut it into its parts."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    order = lambda *places: F.concat(*[F.get(parts, place) for place in places])
    return F.when(form == "psm", order(1, 3, 2)).when(form == "spm", order(2, 3, 1)).otherwise(output)
