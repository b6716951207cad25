"""Text quality by the votes of similar labelled texts.

A text is a bag of hashed character triples and of its repetition level. Latent
semantic analysis of labelled texts gives a few dozen dimensions; the labelled
vectors go to every task, which multiplies them with blocks of documents and
lets the nearest ones vote, weighted by their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.text import texts_of

BITS = 12
LEVELS = 11
TERMS = (1 << BITS) + LEVELS
BLOCK = 256


@dataclass(frozen=True)
class NeighbourModel:
    """Term weights, the latent directions, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(text: bytes) -> np.ndarray:
    """Log-scaled counts of hashed character triples, and the level of repeated words."""
    counts = np.zeros(TERMS, np.float32)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) > 2:
        code = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BITS)
        counts[: 1 << BITS] = np.log1p(np.bincount(code, minlength=1 << BITS))
    words = text.split()
    if words:
        again = 1 - len(set(words)) / len(words)
        expected = 0.09 * np.log1p(len(words) / 10)
        counts[(1 << BITS) + int(min(1.0, max(0.0, again - expected)) * (LEVELS - 1))] = 1 + np.linalg.norm(counts) / 2
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(texts: list[bytes], labels: list[int], dimensions: int = 48) -> NeighbourModel:
    """Latent vectors of the labelled texts, by a randomised singular value decomposition."""
    counts = np.array([term_counts(t) for t in texts], np.float32).reshape(len(texts), TERMS)
    weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    rows = _unit(counts * weights)
    basis = np.random.default_rng(9).standard_normal((TERMS, min(dimensions + 16, max(1, len(texts))))).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    axes = basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T[:, :dimensions]
    return NeighbourModel(weights, axes.astype(np.float32), _unit(rows @ axes), np.array(labels, np.float32))


def score_block(texts: list[bytes], model: NeighbourModel, nearest: int = 15) -> np.ndarray:
    """Similarity-weighted share of label 1 among each text's nearest labelled vectors.

    A text without any term is as near to all of them, so all have an equal say.
    """
    if len(model.labels) == 0:
        return np.full(len(texts), 0.5)
    counts = np.array([term_counts(t) for t in texts], np.float32)
    near = _unit(_unit(counts * model.weights) @ model.axes) @ model.vectors.T
    k = min(nearest, near.shape[1])
    empty = ~counts.any(axis=1)
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6) ** 4
    share = (weight * model.labels[top]).sum(axis=1) / weight.sum(axis=1)
    return np.where(empty, model.labels.mean(), share)


def train_neighbours(labelled: DataFrame, text: str = "text", label: str = "quality") -> NeighbourModel:
    """Learn from all rows of ``labelled``, a bounded sample such as ``sample_labelled`` gives.

    Rows with a null label or text are not used.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(label).cast("int").alias("y")).where("t IS NOT NULL AND y IN (0, 1)")
    picked = sorted((r.y, r.t.encode()) for r in rows.collect())
    return fit([t for _, t in picked], [y for y, _ in picked])


def score_by_neighbours(docs: DataFrame, model: NeighbourModel, text: str = "text", name: str = "quality") -> DataFrame:
    """Add ``name``: 0 to 1, higher for texts more like those labelled 1. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [batch.slice(k, BLOCK) for k in range(0, len(batch), BLOCK)]
            scores = [score_block(list(texts_of(part)), shared.value) for part in parts]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.withColumn(name, F.arrow_udf(score, "double")(text))
