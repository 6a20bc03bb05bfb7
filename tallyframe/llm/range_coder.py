"""A context-mixing range coder for token ids, working on many streams at once.

A block of ids is cut into lanes of ``LANE`` ids. All lanes take one step
together as numpy vectors and share one model, which starts empty for each block:

* order 2 and order 1 predict the id that last followed the same two ids or the
  same single id, each with a confidence that grows with every hit;
* the confidences select adaptive frequencies for "order 2 is right", "order 1 is
  right" and "neither";
* order 0 gives the probability of each id after a miss.

Encoder and decoder make the same integer computations in the same order, so the
ids come back exactly.
"""

from __future__ import annotations

import numpy as np

LANE = 256
CONTEXT_BITS = 18
LEVELS = 8  # confidence levels of a prediction
CHOICE_BITS = 12
ID_BITS = 20  # ids must be below 2 ** (ID_BITS - 1)

_TOP = np.uint64(1 << 48)
_BOTTOM = np.uint64(1 << 40)
_WORD = np.uint64(16)
# Trust after a miss and after a hit, for each trust before.
_NEXT_TRUST = np.array([(max(trust - 1, 0), min(trust + 1, LEVELS - 1)) for trust in range(LEVELS)], dtype=np.uint8).ravel()


class _Predictor:
    """The id that followed a context last, kept until it has failed as often as it was right."""

    def __init__(self, size: int) -> None:
        self.ids = np.full(size, -1, dtype=np.int32)
        self.trust = np.zeros(size, dtype=np.uint8)

    def look_up(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.ids.take(context), self.trust.take(context)

    def learn(self, context: np.ndarray, guess: np.ndarray, trust: np.ndarray, ids: np.ndarray) -> None:
        self.trust[context] = _NEXT_TRUST.take(2 * trust + (guess == ids))
        self.ids[context] = np.where(trust > 0, guess, ids)


class _Model:
    """Frequencies for one block; ``step`` must be given the same ids when decoding."""

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.order1 = _Predictor(vocabulary)
        self.order2 = _Predictor(1 << CONTEXT_BITS)
        self.last = np.zeros(lanes, dtype=np.int64)
        self.context2 = np.zeros(lanes, dtype=np.int64)
        self.choices = np.ones((LEVELS * LEVELS, 3), dtype=np.int64)
        self.counts = np.zeros(vocabulary, dtype=np.int64)
        self.recent: list[np.ndarray] = []
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Scale counts to frequencies that add up to a power of two; nothing gets zero."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
        room = (1 << ID_BITS) - len(self.counts)
        sizes = 1 + self.counts * room // max(1, int(self.counts.sum()))
        sizes[0] += (1 << ID_BITS) - sizes.sum()
        self.id_starts = np.concatenate(([0], np.cumsum(sizes)))
        self.id_at = None

    def decode_table(self) -> np.ndarray:
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.counts), dtype=np.int32), np.diff(self.id_starts))
        return self.id_at

    def predict(self) -> None:
        self.guess1, self.trust1 = self.order1.look_up(self.last)
        self.guess2, self.trust2 = self.order2.look_up(self.context2)
        self.level = self.trust2.astype(np.int64) * LEVELS + self.trust1
        total = self.choices.sum(axis=1)
        sizes = 1 + self.choices[:, :2] * ((1 << CHOICE_BITS) - 3) // total[:, None]
        # Per level: where "order 2", "order 1" and "neither" start, and the end.
        self.bounds = np.zeros((LEVELS * LEVELS, 4), dtype=np.uint64)
        self.bounds[:, 1:3] = np.cumsum(sizes, axis=1)
        self.bounds[:, 3] = 1 << CHOICE_BITS

    def narrow(self, low: np.ndarray, span: np.ndarray, choice: np.ndarray) -> np.ndarray:
        """Narrow every lane to its choice; returns the lanes whose id must be coded by order 0."""
        at = self.level * 4 + choice
        start = self.bounds.take(at)
        span >>= np.uint64(CHOICE_BITS)
        low += span * start
        span *= self.bounds.take(at + 1) - start
        return np.flatnonzero(choice == 2)

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        seen = np.bincount(self.level * 3 + choice, minlength=self.choices.size).reshape(self.choices.shape)
        self.choices += seen
        self.order1.learn(self.last, self.guess1, self.trust1, ids)
        self.order2.learn(self.context2, self.guess2, self.trust2, ids)
        self.context2 = ((self.last * 0x9E3779B1 + ids * 0x85EBCA77) >> 7) & ((1 << CONTEXT_BITS) - 1)
        self.last = ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps % 32 == 0 or self.steps & (self.steps - 1) == 0:
            self._refresh()


def encode(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Code ids below ``vocabulary``: 16-bit words of all lanes, and the number of words per lane."""
    lanes = -(-len(ids) // LANE)
    padded = np.zeros(lanes * LANE, dtype=np.int64)
    padded[: len(ids)] = ids
    model = _Model(vocabulary, lanes)
    low = np.zeros(lanes, dtype=np.uint64)
    span = np.full(lanes, np.iinfo(np.uint64).max, dtype=np.uint64)
    owners, outputs = [], []
    for now in np.ascontiguousarray(padded.reshape(lanes, LANE).T):
        model.predict()
        choice = np.where(model.guess2 == now, 0, np.where(model.guess1 == now, 1, 2))
        missed = model.narrow(low, span, choice)
        coded = now.take(missed)
        first = model.id_starts.take(coded)
        part = span.take(missed) >> np.uint64(ID_BITS)
        low[missed] += part * first.astype(np.uint64)
        span[missed] = part * (model.id_starts.take(coded + 1) - first).astype(np.uint64)
        for ready in _renormalised(low, span):
            owners.append(ready)
            outputs.append((low.take(ready) >> np.uint64(48)).astype(np.uint16))
        model.learn(now, choice)
    for _ in range(4):
        owners.append(np.arange(lanes))
        outputs.append((low >> np.uint64(48)).astype(np.uint16))
        low <<= _WORD
    owner = np.concatenate(owners)
    order = np.argsort(owner.astype(np.min_scalar_type(lanes)), kind="stable")  # small integers sort much faster
    return np.concatenate(outputs)[order], np.bincount(owner, minlength=lanes)


def _renormalised(low: np.ndarray, span: np.ndarray):
    """Yield the lanes that must move on by one word, and shift them afterwards, until none is left.

    A lane moves when its top word is settled, or when its span is too small; the
    span is then cut so that the top word is settled.
    """
    lanes = np.flatnonzero(((low ^ (low + span)) < _TOP) | (span < _BOTTOM))
    while len(lanes):
        at, wide = low.take(lanes), span.take(lanes)
        settled = (at ^ (at + wide)) < _TOP
        wide = np.where(settled, wide, (~at + np.uint64(1)) & (_BOTTOM - np.uint64(1)))
        yield lanes
        at, wide = at << _WORD, wide << _WORD
        low[lanes], span[lanes] = at, wide
        lanes = lanes[((at ^ (at + wide)) < _TOP) | (wide < _BOTTOM)]


def decode(words: np.ndarray, lane_words: np.ndarray, count: int, vocabulary: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` turned into these words."""
    lanes = len(lane_words)
    model = _Model(vocabulary, lanes)
    words = np.concatenate((words, np.zeros(4, np.uint16))).astype(np.uint64)
    place = np.cumsum(lane_words) - lane_words
    code = np.zeros(lanes, dtype=np.uint64)
    for _ in range(4):
        code = (code << _WORD) | words[place]
        place += 1
    low = np.zeros(lanes, dtype=np.uint64)
    span = np.full(lanes, np.iinfo(np.uint64).max, dtype=np.uint64)
    result = np.empty((LANE, lanes), dtype=np.int64)
    for step in range(LANE):
        model.predict()
        value = (code - low) // (span >> np.uint64(CHOICE_BITS))
        at = model.level * 4
        choice = (value >= model.bounds.take(at + 1)).astype(np.int64) + (value >= model.bounds.take(at + 2))
        missed = model.narrow(low, span, choice)
        now = np.where(choice == 0, model.guess2, model.guess1).astype(np.int64)
        part = span.take(missed) >> np.uint64(ID_BITS)
        start = low.take(missed)
        value = np.minimum((code.take(missed) - start) // part, np.uint64((1 << ID_BITS) - 1)).astype(np.int64)
        found = model.decode_table().take(value).astype(np.int64)
        first = model.id_starts.take(found)
        low[missed] = start + part * first.astype(np.uint64)
        span[missed] = part * (model.id_starts.take(found + 1) - first).astype(np.uint64)
        now[missed] = found
        for ready in _renormalised(low, span):
            at = place.take(ready)
            code[ready] = (code.take(ready) << _WORD) | words.take(at)
            place[ready] = at + 1
        result[step] = now
        model.learn(now, choice)
    return np.ascontiguousarray(result.T).ravel()[:count]
