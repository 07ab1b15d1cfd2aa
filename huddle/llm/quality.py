"""A quality classifier on supervised subword embeddings.

Every word and character n-gram has a learned vector. A document is the average
of its vectors, and a softmax layer turns that average into the probability of
good quality (Joulin et al., 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.subwords import Subwords, WordSums, averages
from huddle.llm.texts import as_bytes, by_block, labelled_sample

#: Labelled documents of each class that the classifier learns from.
PER_CLASS = 1500
SUBWORDS = Subwords(sizes=(3, 4), bits=13)


@dataclass
class Embeddings:
    """One vector for each feature bucket, and the softmax layer over two classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, good: np.ndarray, size: int = 16, epochs: int = 40,
            rate: float = 2.0, batch: int = 32, seed: int = 1) -> Embeddings:
        """Minibatch gradient descent on the cross-entropy, with a falling rate.
        Both classes weigh the same."""
        draw = np.random.default_rng(seed)
        vectors = draw.uniform(-1 / size, 1 / size, (shares.shape[1], size)).astype(np.float32)
        output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
        if not len(good):
            return cls(vectors, output, bias)
        wanted = np.eye(2, dtype=np.float32)[good]
        weight = (len(good) / (2 * np.maximum(1, wanted.sum(axis=0))))[good][:, None].astype(np.float32)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for rows in np.array_split(draw.permutation(len(good)), -(-len(good) // batch)):
                x = shares[rows]
                hidden = x @ vectors
                slope = (_softmax(hidden @ output + bias) - wanted[rows]) * weight[rows] / len(rows)
                back = slope @ output.T
                output -= step * hidden.T @ slope
                bias -= step * slope.sum(axis=0)
                # A vector learns in proportion to its share of the text; shares are small.
                vectors -= step * 100 * (x.T @ back)
        return cls(vectors, output, bias)

    def weights(self) -> np.ndarray:
        """How much each feature adds to the log-odds of good quality."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0]))[:, None].astype(np.float64)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Embeddings:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label) with
    label 1 for good quality and 0 for bad.

    About ``per_class`` documents of each label are used; null labels are ignored.
    """
    # The sample is bounded, so the join with the texts needs no shuffle.
    sample = docs.join(F.broadcast(labelled_sample(labels, "label", per_class)), "doc_id")
    shares, good = averages(sample, "text", "label", SUBWORDS, bytes.split)
    return Embeddings.fit(shares, good.astype(int))


def score(model: Embeddings, text: Column) -> Column:
    """Probability that a text is of good quality, from 0 to 1.

    A null or empty text has no features and gets the probability that the
    output layer alone gives.
    """
    weights, bias = model.weights(), float(model.bias[1] - model.bias[0])

    def make():
        sums = WordSums(SUBWORDS, weights)
        return lambda column: pa.array(
            1 / (1 + np.exp(-np.clip(sums([t.split() for t in as_bytes(column)])[:, 0] + bias, -50, 50))), pa.float64())

    return by_block(make, "double")(text)
