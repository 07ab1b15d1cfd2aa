"""Language identification in two steps: the family, then the language in it.

Languages of different families are easy to tell apart; related ones need a
boundary of their own. A linear support vector machine for each family picks
the family, and one for each pair of related languages votes within it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from huddle.llm.subwords import Subwords, WordSums, averages
from huddle.llm.texts import alphanumeric_words, as_bytes, by_block, labelled_sample

#: Documents of each language that the classifier learns from.
PER_LANGUAGE = 800
SUBWORDS = Subwords(sizes=(1, 2, 3), bits=12)

#: Families of languages by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nb nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su tl",
}
FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def _machine(shares: np.ndarray, sides: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by accelerated
    gradient steps; ``sides`` is 1 or -1. Both sides weigh the same."""
    weight = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum()))
    x = np.hstack([shares, np.ones((len(shares), 1), np.float32)])
    rate = 1 / (2 * float((weight * (x * x).sum(axis=1)).sum()) + penalty)
    pull = (weight * sides).astype(np.float32)
    now = before = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = now + np.float32(k / (k + 3)) * (now - before)
        slack = np.maximum(0, 1 - sides * (x @ ahead))
        before, now = now, ahead - np.float32(rate) * (np.float32(penalty) * ahead - 2 * (pull * slack) @ x)
    return now[:-1], float(now[-1])


@dataclass
class Identifier:
    """All machines side by side: their weights by feature bucket, and biases."""

    languages: list[str]
    families: list[str]
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray | None = None
    biases: np.ndarray | None = None

    @classmethod
    def fit(cls, shares: np.ndarray, languages: np.ndarray) -> Identifier:
        known = sorted(set(languages.tolist()))
        family = np.array([FAMILY.get(x, x) for x in languages.tolist()])
        families = sorted({FAMILY.get(x, x) for x in known})
        if not known:
            return cls([], [])
        # Rare features count as much as frequent ones.
        scale = 1 / np.sqrt((shares ** 2).mean(axis=0) + 1e-7) / np.sqrt(shares.shape[1])
        scaled = (shares * scale).astype(np.float32)
        machines = [_machine(scaled, np.where(family == f, 1, -1).astype(np.float32)) for f in families]
        pairs = [(a, b) for a, b in combinations(known, 2) if FAMILY.get(a, a) == FAMILY.get(b, b)]
        for a, b in pairs:
            own = (languages == a) | (languages == b)
            machines.append(_machine(scaled[own], np.where(languages[own] == a, 1, -1).astype(np.float32)))
        weights = np.array([w * scale for w, _ in machines]).T.reshape(shares.shape[1], -1)
        return cls(known, families, pairs, weights.astype(np.float64), np.array([b for _, b in machines]))

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Languages and confidences from the machines' outputs, one row a document."""
        chance = 1 / (1 + np.exp(-4 * np.clip(margins, -10, 10)))
        family = chance[:, :len(self.families)]
        family = family / family.sum(axis=1, keepdims=True)
        each = np.zeros((len(margins), len(self.languages)))
        for k, language in enumerate(self.languages):
            own = FAMILY.get(language, language)
            votes = [chance[:, len(self.families) + i] if a == language else 1 - chance[:, len(self.families) + i]
                     for i, (a, b) in enumerate(self.pairs) if language in (a, b)]
            inside = np.mean(votes, axis=0) if votes else 1.0
            # The family is decided first; only its languages compete.
            chosen = family.argmax(axis=1) == self.families.index(own)
            each[:, k] = np.where(chosen, family.max(axis=1) * inside, 0)
        return np.array(self.languages, object)[each.argmax(axis=1)], each.max(axis=1)


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Identifier:
    """Learn from (doc_id, text, lang), with about ``per_language`` rows of each
    language. Rows without a language are ignored."""
    sample = labelled_sample(labelled, "lang", per_language)
    shares, languages = averages(sample, "text", "lang", SUBWORDS, alphanumeric_words)
    return Identifier.fit(shares, languages)


def identify(model: Identifier, text: Column) -> Column:
    """(lang, score) of a text: a learned language and a confidence from 0 to 1.

    A text that is null, empty or without any letter is ``und`` with score 0,
    and so is every text if no language was learned.
    """
    def make():
        sums = WordSums(SUBWORDS, model.weights) if model.languages else None

        def apply(column: pa.Array) -> pa.Array:
            texts = as_bytes(column)
            readable = np.array([bool(sums) and any(map(str.isalpha, t.decode())) for t in texts], bool)
            names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            if readable.any():
                margins = sums([alphanumeric_words(t) for t, ok in zip(texts, readable) if ok]) + model.biases
                names[readable], scores[readable] = model.predict(margins)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])
        return apply

    return by_block(make, "struct<lang:string,score:double>")(text)
