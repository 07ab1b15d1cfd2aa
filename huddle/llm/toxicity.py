"""A toxicity classifier from confirmed toxic and unlabelled documents.

Nobody labels clean text in bulk, so the classifier learns from toxic examples
and from text of which an unknown part is toxic too. The risk of calling clean
text toxic is estimated as the risk on unlabelled text minus the share that the
toxic documents in it account for, and is not allowed to become negative, which
would mean overfitting (Kiryo et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.texts import alphanumeric_words, as_bytes, by_block, labelled_sample, stored

#: Documents of each kind that the classifier learns from.
TOXIC = 2000
UNLABELLED = 6000
#: A word must occur in this many of the toxic examples to be a feature, or in a
#: fifth of them where these are few, and at least in two.
LEAST = 8
#: ... and so many times more often there than in unlabelled documents.
LIFT = 2.0


@dataclass
class Words:
    """Log-odds that each word adds where a text holds it, and their start."""

    weights: dict[bytes, float]
    bias: float


def non_negative_risk(toxic: list[np.ndarray], unlabelled: list[np.ndarray], size: int, prior: float,
                      steps: int = 400, rate: float = 0.05, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with the logistic loss.

    Each document is the array of its distinct feature numbers below ``size``.
    ``prior`` is the share of toxic documents among the unlabelled ones.
    """
    documents = [*toxic, *unlabelled]
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    column = np.concatenate([np.zeros(0, np.int64), *documents]).astype(np.int64)
    known = np.arange(len(documents)) < len(toxic)
    n_toxic, n_other = max(1, len(toxic)), max(1, len(unlabelled))
    theta, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, theta[column], len(documents)) + theta[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        called_toxic = np.logaddexp(0, margin)
        clean_risk = called_toxic[~known].sum() / n_other - prior * called_toxic[known].sum() / n_toxic
        clean_slope = np.where(known, -prior / n_toxic, 1 / n_other) * chance
        if clean_risk >= 0:
            slope = clean_slope + np.where(known, prior / n_toxic * (chance - 1), 0)
        else:
            slope = -clean_slope
        gradient = np.append(np.bincount(column, slope[row], size), slope.sum()) + penalty * np.append(theta[:-1], 0) / max(1, size) ** 0.5
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(docs: DataFrame, toxic: DataFrame, prior: float, n_toxic: int = TOXIC, n_unlabelled: int = UNLABELLED) -> Words:
    """Learn from ``docs`` (doc_id, text) and the ids of confirmed toxic documents.

    About ``n_toxic`` of the confirmed documents and ``n_unlabelled`` of all
    documents are used. Features are words that occur in enough (see ``LEAST``) of
    the toxic examples, ``LIFT`` times as often as in the unlabelled ones.
    """
    known = labelled_sample(toxic.select("doc_id").distinct().withColumn("toxic", F.lit(1)), "toxic", n_toxic)
    others = labelled_sample(docs.select("doc_id").withColumn("toxic", F.lit(0)), "toxic", n_unlabelled)
    # Both samples are bounded, so the join with the texts needs no shuffle.
    sample = stored(docs.join(F.broadcast(known.unionByName(others)), "doc_id").select("toxic", "text"), "toxicity")

    def distinct_words():
        return lambda column: pa.array([sorted(set(alphanumeric_words(t))) for t in as_bytes(column)], pa.list_(pa.binary()))

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    least = max(2, min(LEAST, sizes.get(1, 0) // 5))
    share = {kind: F.count(F.when(F.col("toxic") == kind, 1)) / max(1, sizes.get(kind, 0)) for kind in (0, 1)}
    words = by_block(distinct_words, "array<binary>")("text")
    telling = sample.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("n"), F.try_divide(share[1], share[0]).alias("lift")) \
        .where((F.col("n") >= least) & (F.coalesce("lift", F.lit(LIFT)) >= LIFT))
    vocabulary = {bytes(r["word"]): k for k, r in enumerate(telling.orderBy("word").collect())}

    def known_words():
        return lambda column: pa.array(
            [[vocabulary[w] for w in vocabulary.keys() & set(alphanumeric_words(t))] for t in as_bytes(column)],
            pa.list_(pa.int32()))

    found: tuple[list, list] = ([], [])
    for r in sample.select("toxic", by_block(known_words, "array<int>")("text").alias("words")).collect():
        found[r["toxic"]].append(np.array(r["words"], np.int64))
    weights, bias = non_negative_risk(found[1], found[0], len(vocabulary), prior)
    return Words(dict(zip(vocabulary, weights.tolist())), bias)


def score(model: Words, text: Column) -> Column:
    """Probability that a text is toxic, from 0 to 1.

    Every word counts once, so length does not dilute an insult. A null or
    empty text gets the probability of a text without any known word.
    """
    def make():
        weights, vocabulary = model.weights, frozenset(model.weights)

        def apply(column: pa.Array) -> pa.Array:
            sums = [sum(weights[w] for w in vocabulary.intersection(alphanumeric_words(t))) for t in as_bytes(column)]
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -50, 50))), pa.float64())
        return apply

    return by_block(make, "double")(text)
