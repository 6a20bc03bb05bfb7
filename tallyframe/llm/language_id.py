"""Language of texts by multinomial logistic regression on TF-IDF character n-grams.

Features are n-grams of one to three characters, hashed into buckets. A bucket's
weight in a text is its share of the text's n-grams times its inverse document
frequency, counted over all labelled texts. The model is fitted with
follow-the-regularised-leader: every weight has its own learning rate, an L1
penalty that keeps weak weights at zero, and an L2 penalty. In each round several
shards of the training rows start from the same state, and their changes are
averaged. A temperature fitted on rows kept out of the training turns scores into
probabilities.

Spark's workers cut the texts, count, train and predict; only the model itself, whose
size depends on the number of languages and buckets, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shingles import text_slices
from tallyframe.llm.text import stored

TRAIN_ROWS = 8_000  # labelled texts, about, that the weights are fitted on
UNKNOWN = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LONGEST = 3  # characters of the longest n-gram
PIECE_BYTES = 1 << 20  # text whose n-grams are hashed at a time
SHARDS = 8
ROUNDS = 5
CALIBRATION_SHARE = 10  # one training text in so many fits the temperature instead

# Follow-the-regularised-leader.
RATE, SMOOTHING = 0.5, 1.0
L1, L2 = 0.02, 0.001
SCALE = 30.0  # features are shares of a text's n-grams; this brings them near 1

_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(1 << 16))], dtype=np.uint32)
_FACTORS = [np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D)]


# Features


def text_pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-cased characters of runs of texts: (first row, code points, start of each text and the end).

    A text longer than ``size`` bytes comes in several pieces under the same row.
    """
    for first, data, bounds in text_slices(texts, size):
        start = 0
        while start < len(data):
            end = len(data)
            if len(bounds) == 2 and end - start > size:
                end = start + size
                while data[end] & 0xC0 == 0x80:  # a piece never cuts a character
                    end -= 1
            part = data[start:end]
            codes = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
            codes = np.where(codes < len(_LOWER), _LOWER[np.minimum(codes, len(_LOWER) - 1)], codes)
            begun = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
            yield first, codes, begun[np.clip(bounds - start, 0, len(part))]
            start = end


def gram_buckets(codes: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the n-gram that begins at each character, for every length; past its text's end a gram has zeros."""
    starts_text = np.zeros(len(codes) + LONGEST, dtype=bool)
    starts_text[bounds] = True
    padded = np.concatenate((codes, np.zeros(LONGEST, np.uint32)))
    hashed = np.zeros(len(codes), dtype=np.uint32)
    ended = np.zeros(len(codes), dtype=bool)
    for step in range(LONGEST):
        following = padded[step : step + len(codes)]
        if step:
            ended |= starts_text[step : step + len(codes)]
            following = np.where(ended, np.uint32(0), following)
        hashed = (hashed ^ following) * _FACTORS[step % 3] + np.uint32(step + 1)
        hashed ^= hashed >> np.uint32(15)
        yield hashed >> np.uint32(32 - BUCKET_BITS)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)  # the last place counts the texts
        last_in = np.full(BUCKETS, -1, dtype=np.int64)
        seen = 0
        for batch in batches:
            for first, codes, bounds in text_pieces(batch.column(0)):
                for row, buckets in _by_text(codes, bounds):
                    new = buckets[last_in[buckets] != seen + first + row]
                    found[new] += 1  # a bucket that is repeated here still counts once
                    last_in[new] = seen + first + row
            seen += batch.num_rows
        found[BUCKETS] = seen
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(found[held])], names=["bucket", "texts"])

    counted = texts.select("text").mapInArrow(count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts"))
    frequencies = np.zeros(BUCKETS + 1, dtype=np.int64)
    for bucket, number in counted.collect():  # at most one row per bucket
        frequencies[bucket] = number
    return frequencies[:BUCKETS], int(frequencies[BUCKETS])


def _by_text(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Place and n-gram buckets, repeats included, of every text that has characters."""
    buckets = np.stack(list(gram_buckets(codes, bounds)))
    edges = bounds.tolist()
    return ((row, buckets[:, a:b].ravel()) for row, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a)


def _features(batch: pa.RecordBatch, idf: np.ndarray) -> pa.RecordBatch:
    """Replace the text in column 0 by the buckets it holds and their weights."""
    counts: dict[int, np.ndarray] = {}
    buckets, weights = [None] * batch.num_rows, [None] * batch.num_rows

    def close(row: int) -> None:
        total = counts.pop(row)
        held = np.flatnonzero(total)
        buckets[row] = held.astype(np.int32)
        weights[row] = (SCALE * total[held] / total.sum() * idf[held]).astype(np.float32)

    for first, codes, bounds in text_pieces(batch.column(0)):
        for row, held in _by_text(codes, bounds):
            counts[first + row] = counts.get(first + row, 0) + np.bincount(held, minlength=BUCKETS)
        for row in [row for row in counts if row < first + len(bounds) - 2]:
            close(row)
    for row in list(counts):
        close(row)
    columns = [pa.array(buckets, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))]
    return pa.record_batch([*columns, *batch.columns[1:]], names=["buckets", "weights", *batch.schema.names[1:]])


# Training


class Leader:
    """Follow-the-regularised-leader state: per language and bucket, a gradient sum and a squared gradient sum."""

    def __init__(self, languages: int) -> None:
        self.gradient = np.zeros((languages, BUCKETS))
        self.squared = np.zeros((languages, BUCKETS))

    def weights(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        gradient, squared = self.gradient[:, buckets], self.squared[:, buckets]
        strength = (SMOOTHING + np.sqrt(squared)) / RATE + L2
        return -np.sign(gradient) * np.maximum(np.abs(gradient) - L1, 0.0) / strength

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(buckets)
        error = softmax(weights @ values)
        error[label] -= 1.0
        step = error[:, None] * values
        before = self.squared[:, buckets]
        after = before + step * step
        self.gradient[:, buckets] += step - (np.sqrt(after) - np.sqrt(before)) / RATE * weights
        self.squared[:, buckets] = after


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the first axis."""
    raised = np.exp(scores - scores.max(axis=0))
    return raised / raised.sum(axis=0)


def _examples(texts: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Buckets, their weights and the language's number of each text of a shard."""
    buckets, weights = texts.field("buckets"), texts.field("weights")
    for at, label in enumerate(texts.field("label").to_pylist()):
        yield buckets[at].values.to_numpy(), weights[at].values.to_numpy().astype(np.float64), label


def _train(shards: DataFrame, languages: int) -> np.ndarray:
    """Weights per language and bucket."""
    leader = Leader(languages)

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch.column(0):
                local = Leader(languages)
                local.gradient[:], local.squared[:] = leader.gradient, leader.squared
                for buckets, values, label in _examples(texts.values):
                    local.learn(buckets, values, label)
                gradient = (local.gradient - leader.gradient).ravel()
                squared = (local.squared - leader.squared).ravel()
                changed = np.flatnonzero(squared)
                columns = [pa.array(changed), pa.array(gradient[changed]), pa.array(squared[changed])]
                yield pa.record_batch(columns, names=["place", "gradient", "squared"])

    number = shards.count()
    for _ in range(ROUNDS):
        changed = shards.select("texts").mapInArrow(changes, "place long, gradient double, squared double")
        summed = changed.groupBy("place").agg(F.sum("gradient").alias("gradient"), F.sum("squared").alias("squared"))
        found = summed.toArrow()  # at most one row per weight of the model
        place = found["place"].to_numpy()
        leader.gradient.ravel()[place] += found["gradient"].to_numpy() / number
        leader.squared.ravel()[place] += found["squared"].to_numpy() / number
    return leader.weights()


def _temperature(shards: DataFrame, weights: np.ndarray) -> float:
    """The divisor of scores under which the labels of ``shards`` are likeliest."""
    choices = np.geomspace(0.05, 20.0, 61)

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(choices))
        for batch in batches:
            for texts in batch.column(0):
                for buckets, values, label in _examples(texts.values):
                    scores = weights[:, buckets] @ values
                    total -= np.log(np.maximum(softmax(scores[:, None] / choices)[label], 1e-300))
        yield pa.record_batch([pa.array(np.arange(len(choices))), pa.array(total)], names=["choice", "loss"])

    lost = shards.select("texts").mapInArrow(losses, "choice long, loss double")
    best = lost.groupBy("choice").agg(F.sum("loss").alias("loss")).orderBy(F.round("loss", 6), "choice").first()
    return float(choices[best.choice]) if best and best.loss > 0 else 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and a table of ``weights`` per language and bucket that gives calibrated scores."""

    languages: list[str]
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One column per text, one row per language; equal shares for a text without characters."""
        scores = np.zeros((len(self.languages), len(texts)))
        grams = np.zeros(len(texts))
        for first, codes, bounds in text_pieces(texts):
            filled = np.flatnonzero(np.diff(bounds))
            rows, starts = first + filled, bounds[filled]
            grams[rows] += LONGEST * np.diff(bounds)[filled]
            for buckets in gram_buckets(codes, bounds):
                for language, weights in enumerate(self.weights):
                    scores[language, rows] += np.add.reduceat(weights[buckets], starts, dtype=np.float64)
        return softmax(scores / np.maximum(grams, 1))


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", train_rows: int = TRAIN_ROWS
) -> LanguageModel | None:
    """Fit a model on texts with known languages; null if there is none.

    Rows with a null text or language are skipped. Document frequencies cover all
    rows. The weights are fitted on about ``train_rows`` of them: every language
    gives an equal number, or all it has, chosen by a hash of the id and the text.
    """
    known = labelled.select(
        F.make_valid_utf8(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("turn")
    ).where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    counts = dict(known.groupBy("lang").count().collect())  # one row per language, as in the model
    if not counts:
        return None
    languages = sorted(counts)
    frequencies, texts = _document_frequencies(known)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1

    chosen = [(name, place, min(1.0, train_rows / len(counts) / counts[name])) for place, name in enumerate(languages)]
    shares = known.sparkSession.createDataFrame(chosen, "lang string, label int, share double")
    draw = F.pmod("turn", F.lit(1 << 20)) / float(1 << 20)
    sample = known.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    rows = sample.select("text", "label", "turn").mapInArrow(
        lambda batches: (_features(batch, idf) for batch in batches),
        "buckets array<int>, weights array<float>, label int, turn long",
    )
    # A shard is one row: its size is bounded, and rounds then read the shards without a shuffle.
    part = F.pmod(F.xxhash64("turn"), F.lit(SHARDS * CALIBRATION_SHARE))
    shard = F.when(part >= SHARDS, part % SHARDS).otherwise(-1).alias("shard")
    texts_of = F.sort_array(F.collect_list(F.struct("turn", "label", "buckets", "weights"))).alias("texts")
    shards = stored(rows.groupBy(shard).agg(texts_of), "language_training")
    weights = _train(shards.where("shard >= 0"), len(languages))
    temperature = _temperature(shards.where("shard < 0"), weights)
    return LanguageModel(languages, (weights * idf * SCALE / temperature).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every text: the id, ``lang_pred`` and ``score``, its probability.

    Texts that are null or have no letter get ``und`` with a score of 0, and so does every text if there
    is no model. Equal texts get equal results. Other columns are ignored.
    """
    text = F.make_valid_utf8(text_col)
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.when(readable, text).alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = model.probabilities(batch.column(1))
            unreadable = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            best = np.where(unreadable, len(names) - 1, shares.argmax(axis=0))
            score = np.where(unreadable, 0.0, shares.max(axis=0))
            yield pa.record_batch([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
