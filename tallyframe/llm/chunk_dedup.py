"""Repeated passages found by content-defined chunking.

A gear hash rolls over the last 16 bytes of the text, and a chunk ends where it
falls below a threshold. Chunk ends depend on the text around them only, so a
passage is cut alike wherever it stands, and text inserted before it shifts
nothing. Chunks only say where windows of 20 words begin, and windows are compared
by a 128-bit digest.
A single chunk is a few words, which unrelated texts share by chance; a window is
long enough to be a repeated passage by itself. Repeated windows that follow one
another in a document form one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.shingles import span_hashes, text_slices, word_edges

CHUNK_BYTES = 24  # mean length of a chunk
PASSAGE_WORDS = 20  # words of a window, and so of the shortest passage

_RANDOM = np.random.Generator(np.random.PCG64(77))
_GEAR = _RANDOM.integers(0, 1 << 32, 256, dtype=np.uint32)
_DIGEST_VALUES = _RANDOM.integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_WINDOW_STEPS = (1, 2, 4, 8)  # doublings that make a window of 16 bytes
_WINDOW = 16


def chunk_ends(data: np.ndarray, bounds: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """End offsets of all chunks of a run of texts; every text's end is one. No character is cut."""
    rolling = _GEAR[data]
    for step in _WINDOW_STEPS:
        moved = np.zeros_like(rolling)
        moved[step:] = rolling[:-step] << np.uint32(step)
        rolling = rolling + moved
    is_end = (rolling & np.uint32(0xFFFF)) < 65536 // chunk_bytes
    is_end[:-1] &= (data[1:] & 0xC0) != 0x80
    lengths = np.diff(bounds)
    early = np.arange(len(data)) - np.repeat(bounds[:-1], lengths) < _WINDOW - 1
    is_end &= ~early
    is_end[bounds[1:][lengths > 0] - 1] = True
    return np.flatnonzero(is_end) + 1


def window_words(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, chunk_bytes: int, passage_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, the text it is in, and the first word of each text.

    A window begins with the first word of each chunk and, in long chunks, every
    half window after it, so that neighbours always overlap. One more window ends
    each text. ``starts`` has the offset of every word.
    """
    ends = chunk_ends(data, bounds, chunk_bytes)
    first = np.unique(np.searchsorted(starts, np.concatenate(([0], ends[:-1]))))
    half = max(1, passage_words // 2)
    counts = -(np.diff(first, append=len(starts)) // -half)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat(first, counts) + nth * half
    text_words = np.searchsorted(starts, bounds)
    last = text_words[1:] - passage_words
    last = last[last >= text_words[:-1]]
    first = np.unique(np.concatenate((first, last)))
    owner = np.searchsorted(text_words, first, side="right") - 1
    fits = first + passage_words <= text_words[owner + 1]
    return first[fits], owner[fits], text_words


def _windows(texts: DataFrame, chunk_bytes: int, passage_words: int) -> DataFrame:
    """Every window's digest and place; ``step`` is the number of words since the window before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in text_slices(batch.column(1)):
                if len(data):
                    yield window_rows(ids[first : first + len(bounds) - 1], data, bounds)

    def window_rows(ids: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        starts, ends = word_edges(data, bounds)
        first, owner, text_words = window_words(data, bounds, starts, chunk_bytes, passage_words)
        begins, stops = starts[first], ends[first + passage_words - 1]
        word = first - text_words[owner]
        step = np.minimum(np.diff(first, prepend=0), word)
        digests = [pa.array(span_hashes(data, begins, stops, values).view(np.int64)) for values in _DIGEST_VALUES]
        places = [begins - bounds[owner], stops - bounds[owner], word, step]
        return pa.record_batch(
            [*digests, pa.array(ids[owner]), *[pa.array(place.astype(np.int32)) for place in places]],
            names=["d1", "d2", "id", "start", "stop", "word", "step"],
        )

    return texts.mapInArrow(cut, "d1 long, d2 long, id long, start int, stop int, word int, step int")


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Every occurrence of a passage that at least two documents share.

    Returns the id, ``start`` and ``stop`` (byte offsets in the UTF-8 text),
    ``words``, ``first_id`` (the smallest id that holds the passage's first
    ``passage_words`` words) and ``is_copy``: false where the passage occurs first,
    true where it can be removed. Passages of one document can overlap by less than
    ``passage_words`` words. A passage begins and ends with a whole word and can be a
    few words shorter than the repeated text. Null and empty texts have none. Ids
    must be integers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    same = Window.partitionBy("d1", "d2")
    windows = _windows(texts, chunk_bytes, passage_words)
    windows = windows.withColumns({"first_id": F.min("id").over(same), "last_id": F.max("id").over(same)})
    shared = windows.where("first_id < last_id").withColumn("is_copy", F.col("id") > F.col("first_id"))
    in_text = Window.partitionBy("id").orderBy("word")
    next_one = F.lag("word").over(in_text) + F.col("step") == F.col("word")
    follows = next_one & (F.lag("is_copy").over(in_text) == F.col("is_copy"))
    shared = shared.withColumn("fresh", F.when(follows, 0).otherwise(1))
    shared = shared.withColumn("passage", F.sum("fresh").over(in_text))
    found = shared.groupBy("id", "passage", "is_copy").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        (F.max("word") - F.min("word") + passage_words).alias("words"),
        F.min_by("first_id", "word").alias("first_id"),
    )
    return found.select(F.col("id").alias(id_col), "start", "stop", "words", "first_id", "is_copy")
