"""Toxicity scores from a subsequence string-kernel support vector machine.

Insults are disguised by inserted characters ("st.upid", "s t u p i d") and by
varied endings, so words are compared by the character triples that they share
in order, gaps allowed. The kernel of two words is

    K(x, y) = sum over triples u of  phi_u(x) phi_u(y) / (g(x) g(y)),

where ``phi_u(x)`` adds ``decay ** span`` for every place where ``u`` occurs in
``x`` within ``MAX_SPAN`` characters, and ``g`` depends only on the length. The
machine is trained in the Nystroem space of landmark words. Its decision value
is linear in ``phi``, so the landmarks fold into one table of triple weights
and scoring a text costs a few array operations per character.

A label belongs to a whole text although one sentence makes it toxic. Training
therefore alternates between picking the most toxic sentence part (word) of
every toxic text and refitting against the worst words of clean texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import WHITE, text_udf

MAX_SPAN = 5
DECAY = 0.7
BITS = 17
_GAPS = [(a, b) for a in range(1, MAX_SPAN) for b in range(1, MAX_SPAN) if a + b < MAX_SPAN]
#: ASCII punctuation.
SIGNS = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Triple weights with the offset of the machine and its score calibration."""

    weights: np.ndarray
    offset: float
    slope: float
    middle: float


def _prepared(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with one marker for white space, and where the words end.

    What separates single characters, white space or any number of signs, is
    left out, so a word spelt out ("s--t--u--p--i--d") is whole again.
    """
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8).copy()
    white = WHITE[data]
    data[white] = 32
    apart = white | SIGNS[data]
    single = np.zeros(len(data), bool)
    single[1:-1] = apart[:-2] & ~apart[1:-1] & apart[2:]
    characters = np.flatnonzero(~apart)
    if not single.any():
        return data, white
    # Everything between two neighbouring characters that both stand alone.
    pairs = np.flatnonzero(single[characters[:-1]] & single[characters[1:]])
    joint = np.zeros(len(data) + 1, np.int8)
    joint[characters[pairs] + 1] = 1
    joint[characters[pairs + 1]] -= 1
    kept = np.cumsum(joint[:-1]) == 0
    return data[kept], white[kept]


def _triples(data: np.ndarray, ends: np.ndarray):
    """For every gap pattern: positions' triple codes, which of them lie in one word, and their factor."""
    a, b, c = (data.astype(np.uint32) * f for f in _FACTORS)
    n = len(data)
    for first, second in _GAPS:
        span = first + second
        if n <= span:
            continue
        code = a[: n - span] + b[first : n - second] + c[span:]
        code ^= code >> np.uint32(15)
        inside = ~ends[1 : n - span + 1]
        for k in range(2, span):
            inside &= ~ends[k : n - span + k]
        yield (code * _FACTORS[0]) >> np.uint32(32 - BITS), inside, np.float32(DECAY**span)


def _room(sizes: np.ndarray) -> np.ndarray:
    """``g`` of words of the given lengths: the norm of ``phi`` when all triples differ."""
    return np.sqrt(sum(np.maximum(sizes + 2 - a - b, 0) * DECAY ** (2 * (a + b)) for a, b in _GAPS))


def word_scores(text: bytes, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``weights . phi(word) / g(word)`` of every word, with the words' first positions and lengths."""
    data, ends = _prepared(text)
    total = np.zeros(len(data) + 1, np.float32)
    for code, inside, factor in _triples(data, ends):
        found = weights.take(code)
        found *= inside
        found *= factor
        total[1 : len(code) + 1] += found
    edges = np.diff(np.concatenate(([True], ends, [True])).astype(np.int8))
    starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if len(starts) == 0:
        return np.zeros(0), starts, starts
    sizes = stops - starts
    sums = np.add.reduceat(total[:-1] * ~ends, starts)
    return sums / _room(sizes), starts, sizes


def _features(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse ``phi / g`` of every word."""
    out = []
    for word in words:
        data, ends = _prepared(word)
        parts = [(code[inside], np.full(inside.sum(), factor)) for code, inside, factor in _triples(data, ends)]
        codes, values = (np.concatenate(x) if parts else np.zeros(0, int) for x in zip(*parts)) if parts else ([], [])
        out.append((np.asarray(codes, np.int64), np.asarray(values) / _room(np.array(len(data) - 2))))
    return out


def _worst(texts: list[bytes], weights: np.ndarray, most: int) -> list[list[bytes]]:
    """The ``most`` highest scoring words of every text."""
    out = []
    for text in texts:
        scores, starts, sizes = word_scores(text, weights)
        data = _prepared(text)[0]
        best = np.argsort(-scores, kind="stable")[:most]
        out.append([data[starts[k] : starts[k] + sizes[k]].tobytes() for k in best])
    return out


def _presence(texts: list[bytes]) -> np.ndarray:
    """In how many texts every triple occurs."""
    counts = np.zeros(1 << BITS, np.float32)
    for text in texts:
        data, ends = _prepared(text)
        seen = np.zeros(1 << BITS, bool)
        for code, inside, _ in _triples(data, ends):
            seen[code[inside]] = True
        counts += seen
    return counts


def _machine(z: np.ndarray, y: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps on its active rows."""
    z1 = np.hstack([z, np.ones((len(z), 1))])
    ridge = np.eye(z1.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(z1.shape[1])
    for _ in range(30):
        active = y * (z1 @ w) < 1
        za, ca = z1[active], cost[active]
        new = np.linalg.solve(ridge + za.T @ (za * ca[:, None]), za.T @ (ca * y[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def fit(toxic: list[bytes], clean: list[bytes], landmarks: int = 192, rounds: int = 4) -> ToxicityModel:
    """Train on the texts of both classes; without texts of either class every score is the same."""
    if not toxic or not clean:
        score = 1e3 if toxic else -1e3
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 1.0, -score)
    t, c = _presence(toxic) + 0.5, _presence(clean) + 0.5
    gain = np.log(t / len(toxic)) - np.log(c / len(clean))
    weights = np.maximum(gain / np.sqrt(1 / t + 1 / c) - 2, 0).astype(np.float32)
    offset = 0.0
    rng = np.random.default_rng(5)
    common = {word for text in clean for word in text.lower().split()}
    for _ in range(rounds):
        found = Counter(next((x for x in words if x not in common), None) for words in _worst(toxic, weights, 4))
        positive = sorted(x for x in found if x is not None)
        if not positive:
            break
        negative = {x for w in _worst(clean, weights, 6) for x in w}
        for text in clean[:: max(1, len(clean) // 300)]:
            words = text.lower().split()
            negative.update(words[k] for k in rng.integers(0, len(words), 8) if words)
        negative = sorted(negative - set(positive))
        words = positive + negative
        pick = np.concatenate(
            [rng.permutation(len(positive))[: landmarks // 2], len(positive) + rng.permutation(len(negative))[: landmarks // 2]]
        ).astype(int)
        features = _features(words)
        table = np.zeros((1 << BITS, len(pick)), np.float32)
        for column, k in enumerate(pick):
            np.add.at(table[:, column], *features[k])
        kernel = np.array([values @ table[codes] if len(codes) else np.zeros(len(pick)) for codes, values in features])
        scale, axes = np.linalg.eigh(kernel[pick] + 1e-3 * np.eye(len(pick)))
        root = axes / np.sqrt(np.maximum(scale, 1e-6))
        y = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
        cost = np.array([2.0 * found.get(x, 1) for x in words])
        w, offset = _machine(kernel @ root, y, cost)
        weights = (table @ (root @ w)).astype(np.float32)
    best = lambda texts: np.array([max(word_scores(x, weights)[0], default=-3.0) for x in texts])
    x = np.concatenate([best(toxic), best(clean)]) + offset
    y = np.concatenate([np.ones(len(toxic)), np.zeros(len(clean))])
    slope, middle = _calibration(x, y)
    return ToxicityModel(weights, offset, slope, middle)


def _calibration(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The cut between the classes with the fewest errors, and a slope for scores.

    It lies nearer to the clean texts in its gap, since disguised words score lower than plain ones.
    """
    order = np.argsort(x)
    x, y = x[order], y[order]
    errors = np.concatenate(([0], np.cumsum(y))) + np.concatenate((np.cumsum((1 - y)[::-1])[::-1], [0]))
    best = np.flatnonzero(errors == errors.min())
    padded = np.concatenate(([x[0] - 1], x, [x[-1] + 1]))
    k = max(best, key=lambda k: padded[k + 1] - padded[k])
    return 4.0, float(0.7 * padded[k] + 0.3 * padded[k + 1])


def score_text(text: bytes, model: ToxicityModel) -> float:
    scores = word_scores(text, model.weights)[0]
    if len(scores) == 0:
        return 0.0
    x = model.slope * (float(scores.max()) + model.offset - model.middle)
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from all rows of ``labelled``, a bounded sample such as ``sample_labelled`` gives.

    Rows with a null label or text are not used.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(label).cast("int").alias("y")).where("t IS NOT NULL AND y IN (0, 1)")
    picked = sorted((r.y, r.t.encode()) for r in rows.collect())
    return fit([t for y, t in picked if y == 1], [t for y, t in picked if y == 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``: 0 to 1, higher for texts whose most insulting word is likelier toxic; 0 without words.

    A null text counts as empty. A column already called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        return lambda value: (score_text(value, model),)

    score = text_udf(start, {"score": pa.float64()}, "struct<score:double>")
    return docs.withColumn(name, score(F.col(text))["score"])
