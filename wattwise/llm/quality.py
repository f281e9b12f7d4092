"""Quality scores learned from preferences between documents (Bradley-Terry).

A document is described by how its text is written: the mix of character kinds,
word lengths and repetition.  Each pair of a good and a bad document among all
labelled ones states a preference; the logistic loss on the difference of their
descriptions gives one worth per document.  The cut lies at the quantile of the worths that
the labels call bad, and scores are set so that the cut falls on `CUT_SCORE`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped, slices, stored
from wattwise.llm.logistic import sigmoid
from wattwise.llm.words import shingle_hashes, text_bytes, word_hashes

CUT_SCORE = 0.3
TURNS = 15
RIDGE = 1e-4  # penalty on squared weights
RANK_ERROR = 1e-4  # of quantiles, as a share of all rows
GRID = np.linspace(-40, 40, 321)  # worths at which documents are summed
BENDS = (0.5, 0.8, 0.9, 0.95)  # quantiles at which a trait's effect may change

KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".", b",", b"!?", b"|", b"\"'()-:;", b"#$%&*+/<=>@[\\]^_`{}~")
KIND_OF = np.full(256, len(KINDS), dtype=np.int64)  # the last kind: non-ASCII bytes
for number, kind in enumerate(KINDS):
    KIND_OF[list(kind)] = number


def repeats(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: items that occurred before in it, and the count of its commonest item."""
    keys = (owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    keys, counts = np.unique(keys, return_counts=True)
    owner = (keys >> np.uint64(48)).astype(np.int64)
    most = np.zeros(texts, dtype=np.int64)
    np.maximum.at(most, owner, counts)
    return np.bincount(owner, counts - 1, minlength=texts), most


def describe(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; an empty text has a row of zeros."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets) - 1
    starts = offsets[:-1]
    kinds = KIND_OF[data]
    columns = []
    for number in range(len(KINDS) + 1):
        total = np.concatenate(([0], np.cumsum(kinds == number)))
        columns.append((total[starts + size] - total[starts]) / np.maximum(size, 1))
    original = pc.utf8_length(pc.fill_null(texts, "")).to_numpy(zero_copy_only=False)
    capitals = pc.count_substring_regex(pc.fill_null(texts, ""), r"\p{Lu}")
    columns.append(capitals.to_numpy(zero_copy_only=False) / np.maximum(original, 1))

    words = word_hashes(texts)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), count)
    again, most = repeats(words.hashes, owner, len(texts))
    shingles = shingle_hashes(words)
    copied, _ = repeats(shingles.hashes, shingles.owner, len(texts))
    runs = np.maximum(np.diff(shingles.first), 1)
    filled = np.maximum(count, 1)
    columns += [again / filled, most / filled, copied / runs, count / np.maximum(size, 1), np.log1p(count)]
    return np.stack(columns, axis=1)


class Model(NamedTuple):
    bends: np.ndarray  # (features, len(BENDS)) values at which an effect may change
    middle: np.ndarray
    width: np.ndarray
    weights: np.ndarray
    cut: float
    pace: float

    def rows(self, described: np.ndarray) -> np.ndarray:
        over = np.maximum(described[:, :, None] - self.bends[None], 0)
        return np.concatenate((described, over.reshape(len(described), -1)), axis=1)

    def scaled(self, described: np.ndarray) -> np.ndarray:
        return np.clip((self.rows(described) - self.middle) / self.width, -8, 8)

    def worths(self, described: np.ndarray) -> np.ndarray:
        return self.scaled(described) @ self.weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        raised = np.log(CUT_SCORE / (1 - CUT_SCORE))
        return sigmoid((self.worths(describe(texts)) - self.cut) * self.pace + raised)


def summed(rows: DataFrame, made: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all `rows` of what `made` gives for a batch of descriptions and labels."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = made(descriptions(batch.column("traits")), batch.column("label").to_numpy(zero_copy_only=False))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"total": pa.array([total], pa.list_(pa.float64()))})

    return np.sum([row.total for row in mapped(rows, partial, "total array<double>").toLocalIterator()], axis=0)


def descriptions(traits: pa.Array) -> np.ndarray:
    return traits.flatten().to_numpy(zero_copy_only=False).reshape(len(traits), -1)


def pulls(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, bow: np.ndarray) -> np.ndarray:
    """Per label and place on GRID the count and sum of `rows`, then their products weighed by `bow`."""
    worths = np.clip(rows @ weights, GRID[0], GRID[-1])
    low = np.clip(np.searchsorted(GRID, worths, side="right") - 1, 0, len(GRID) - 2)
    share = ((worths - GRID[low]) / (GRID[1] - GRID[0]))[:, None]
    counted = np.concatenate((np.ones((len(rows), 1)), rows), axis=1)
    placed = np.zeros((2, len(GRID), counted.shape[1]))
    np.add.at(placed, (labels, low), counted * (1 - share))
    np.add.at(placed, (labels, low + 1), counted * share)
    curve = (rows * np.where(labels == 1, np.interp(worths, GRID, bow[1]), np.interp(worths, GRID, bow[0]))[:, None]).T @ rows
    return np.concatenate((placed.reshape(-1), curve.reshape(-1)))


def preferences(described: DataFrame, model: Model, bad: int, good: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights that explain best why each good document is preferred to each bad one.

    The loss of a pair depends on its two worths only.  So the documents of each label,
    summed by worth, give the slope over all pairs, in one pass per turn.  Also returns
    how many documents of each label lie at each place of GRID.
    """
    size = len(model.middle)
    weights = np.zeros(size)
    wrong = sigmoid(GRID[None, :] - GRID[:, None])  # chance that a good one (row) loses to a bad one
    bow = np.outer((0.5 / bad, 0.5 / good), np.ones(len(GRID)))
    for turn in range(TURNS + 1):
        sums = summed(described, lambda found, labels: pulls(model.scaled(found), labels, weights, bow))
        placed = sums[: -size * size].reshape(2, len(GRID), size + 1)
        counts = placed[:, :, 0] / ((bad,), (good,))
        if turn < TURNS:
            worse, better = placed[0, :, 1:] / bad, placed[1, :, 1:] / good
            slope = (counts[1] @ wrong) @ worse - (wrong @ counts[0]) @ better + RIDGE * weights
            weights = weights - np.linalg.solve(sums[-size * size :].reshape(size, size) + RIDGE * np.eye(size), slope)
            steep = wrong * (1 - wrong)  # doubled below: bounds the curvature of a pair by that of its two documents
            bow = 2 * np.stack((counts[1] @ steep / bad, steep @ counts[0] / good))
    return weights, placed[:, :, 0]


def trained(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on every document in `labels` (doc_id, label 1 good or 0 bad).

    Without both labels all worths are equal.
    """

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = describe(batch.column("text"))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "traits": pa.ListArray.from_arrays(ends, found.reshape(-1))})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    known = labels.filter("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    described = mapped(documents.select("doc_id", "text"), traits, f"doc_id {id_type}, traits array<double>")
    described = stored(described.join(known, "doc_id").select("traits", "label"), "described-documents")
    size = describe(pa.array([""])).shape[1]
    count = {row.label: row["count"] for row in described.groupBy("label").count().collect()}
    bad, good = count.get(0, 0), count.get(1, 0)
    if not bad or not good:
        return Model(np.zeros((size, len(BENDS))), np.zeros(1), np.ones(1), np.zeros(size * (1 + len(BENDS))), -1.0 if good else 1.0, 1.0)

    columns = described.select(*[F.col("traits")[place].alias(f"trait_{place}") for place in range(size)])
    model = Model(np.array(columns.approxQuantile(columns.columns, list(BENDS), RANK_ERROR)), np.zeros(1), np.ones(1), np.zeros(1), 0.0, 1.0)
    middle = summed(described, lambda found, _: model.rows(found).sum(axis=0)) / (bad + good)
    spread = summed(described, lambda found, _: ((model.rows(found) - middle) ** 2).sum(axis=0)) / (bad + good)
    model = model._replace(middle=middle, width=np.sqrt(spread) + 1e-6)
    weights, placed = preferences(described, model, bad, good)
    model = model._replace(weights=weights)

    def worths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"worth": model.worths(descriptions(batch.column("traits")))})

    share = bad / (bad + good)
    around = [share, min(share + 1 / (bad + good), 1.0)]  # the last bad and the first good worth, if they don't mix
    cut = float(np.mean(mapped(described, worths, "worth double").approxQuantile("worth", around, RANK_ERROR)))
    paces = np.geomspace(1e-3, 1e3, 601)
    raised = np.outer(paces, GRID - cut)
    loss = np.logaddexp(0, raised) @ placed[0] + np.logaddexp(0, -raised) @ placed[1]
    return model._replace(cut=cut, pace=float(paces[np.argmin(loss / (bad + good) + RIDGE / 2 * paces**2)]))


def quality_scores(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every document; a NULL text counts as empty.

    Texts written alike score alike, so copies tie.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array(model.scores(batch.column("text")), pa.float64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return mapped(documents.select("doc_id", "text"), score, f"doc_id {id_type}, score double")


def good_documents(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that score `CUT_SCORE` or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= CUT_SCORE))

    return mapped(documents, keep, documents.schema)
