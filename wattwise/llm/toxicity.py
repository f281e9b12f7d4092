"""Toxicity scores from a counterfactually regularised word classifier.

A document is described by which words and word beginnings occur in it.  The
classifier keeps those most tied to the label and weighs them by logistic
regression.  Naming a group of people is not toxic: every labelled sentence that
names one is repeated with another group's name in its place, and the training
penalises any change of score between the two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattwise.llm.batches import labelled_texts, mapped, slices
from wattwise.llm.logistic import fit, sigmoid
from wattwise.llm.words import word_hashes

SAMPLE_ROWS = 6000
STEMS = (4, 5)
FEATURES = 2048
LEVEL_WEIGHT = 1.0
FILTER_BITS = 20

# Names of groups of people that may stand in for each other, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("african", "european", "american", "arab", "chinese", "mexican"),
    ("blind", "deaf", "disabled", "autistic"),
    ("old", "young", "elderly"),
)
SWAPS = {
    term: group[(index + 1) % len(group)]
    for group in IDENTITY_TERMS
    for index, term in enumerate(group)
}
NAMES_GROUP = re.compile(r"\b(?:" + "|".join(SWAPS) + r")\b", re.IGNORECASE)
SENTENCE = re.compile(r"[^.!?\n]+")


def swapped(text: str) -> str:
    return NAMES_GROUP.sub(lambda found: SWAPS[found.group().lower()], text)


def traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(owner, hash) of every word and word beginning, repeats included."""
    words = word_hashes(texts, STEMS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = np.concatenate((words.hashes, words.stems.T.reshape(-1)))
    owner = np.tile(owner, 1 + len(STEMS))
    return owner[hashes != 0], hashes[hashes != 0]


class Model(NamedTuple):
    traits: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, known trait) pairs."""
        owner, hashes = traits(texts)
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        low = np.uint64((1 << FILTER_BITS) - 1)
        seen[(self.traits & low).astype(np.int64)] = True
        likely = seen[(hashes & low).astype(np.int64)]
        owner, hashes = owner[likely], hashes[likely]
        index = np.minimum(np.searchsorted(self.traits, hashes), max(len(self.traits) - 1, 0))
        known = self.traits[index] == hashes if len(self.traits) else np.zeros(0, dtype=bool)
        width = max(len(self.traits), 1)
        pairs = np.unique(owner[known] * width + index[known])
        return pairs // width, pairs % width

    def matrix(self, texts: pa.Array) -> np.ndarray:
        rows = np.zeros((len(texts), len(self.traits) + 1), dtype=np.float32)
        rows[:, -1] = 1
        rows[self.present(texts)] = 1
        return rows

    def scores(self, texts: pa.Array) -> np.ndarray:
        owner, index = self.present(texts)
        return sigmoid(self.bias + np.bincount(owner, self.weights[index], minlength=len(texts)))


def telling_traits(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """The traits whose presence differs most between the classes (chi-square)."""
    tables = []
    for label in (0, 1):
        found = []
        for batch in slices(pa.table({"text": texts.filter(pa.array(labels == label))}).to_batches(), "text"):
            owner, hashes = traits(batch.column("text"))
            order = np.lexsort((owner, hashes))
            owner, hashes = owner[order], hashes[order]
            first = np.ones(len(owner), dtype=bool)
            first[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
            found.append(np.unique(hashes[first], return_counts=True))
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        counts = np.concatenate([np.zeros(0, np.int64), *(c for _, c in found)])
        keys, place = np.unique(hashes, return_inverse=True)
        tables.append((keys, np.bincount(place, counts, minlength=len(keys))))
    every = np.union1d(tables[0][0], tables[1][0])
    seen = np.zeros((2, len(every)))
    for label, (keys, counts) in enumerate(tables):
        seen[label, np.searchsorted(every, keys)] = counts
    size = np.array([[max(np.sum(labels == 0), 1)], [max(np.sum(labels == 1), 1)]])
    share = seen.sum(axis=0) / size.sum()
    spread = share * (1 - share) * (1 / size).sum()
    gap = seen[1] / size[1] - seen[0] / size[0]
    strength = np.where(seen.sum(axis=0) >= 3, gap**2 / np.maximum(spread, 1e-12), 0)
    best = np.argsort(-strength, kind="stable")[:FEATURES]
    return np.sort(every[best[strength[best] > 0]])


def train(texts: pa.Array, labels: np.ndarray) -> Model:
    """Fit on labelled texts; without two classes every text gets the same score."""
    model = Model(telling_traits(texts, labels), np.zeros(0), 0.0)
    named = [
        sentence
        for text in texts.to_pylist()
        for sentence in SENTENCE.findall(text or "")
        if NAMES_GROUP.search(sentence)
    ]
    level = model.matrix(pa.array(named, pa.string())) - model.matrix(
        pa.array([swapped(sentence) for sentence in named], pa.string())
    )
    rows = model.matrix(texts)
    signs = np.where(labels == 1, 1.0, -1.0)[:, None]
    weights = fit(rows, signs, 1e-4, level, LEVEL_WEIGHT)[:, 0].astype(np.float64)
    return Model(model.traits, weights[:-1], float(weights[-1]))


def trained(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on at most SAMPLE_ROWS rows of `labels` (doc_id, label 0 or 1)."""
    texts, known = labelled_texts(documents, labels, SAMPLE_ROWS)
    return train(texts, np.array(known, dtype=np.int64))


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every document; 0 is harmless, 1 is toxic.

    NULL and empty texts get the score of a text without any telling word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array(model.scores(batch.column("text")), pa.float64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return mapped(documents.select("doc_id", "text"), score, f"doc_id {id_type}, score double")
