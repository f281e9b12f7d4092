"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits.  For every bit one binary
classifier over letter trigrams learns to tell the languages with +1 from those
with -1.  A text gets the language whose codeword costs the least loss, summed
over the bits and weighted by how well each bit did on its training texts, so a
few wrong bits do not change the answer.  The gap to the runner-up tells how
ambiguous the answer is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattwise.llm.batches import labelled_texts, mapped, slices
from wattwise.llm.logistic import fit
from wattwise.llm.words import MULTIPLIER, text_bytes

SAMPLE_ROWS = 3000
BUCKET_BITS = 12
CODE_BITS = 15
SMALL_GAP = 0.2  # answers with a lower share of the gap are ambiguous
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"

LETTER = np.full(256, 32, dtype=np.uint64)
LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTER[128:] = np.arange(128, 256)
BLOCK = 1 << 17


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """Distinct columns of +1 and -1 that split the languages; rows lie far apart.

    Up to four languages every split is used; with more, the best of many random
    codes by the smallest distance between two rows.
    """
    if languages <= 1:
        return np.ones((languages, 1))
    if languages <= 4:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, -1.0, 1.0)
    draw = np.random.default_rng(seed)
    bits = max(CODE_BITS, int(np.ceil(10 * np.log2(languages))))
    best, far = None, -1.0
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (languages, bits))
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1
        near = (bits - (code @ code.T - 2 * bits * np.eye(languages)).max()) / 2
        if near > far:
            best, far = code, near
    return best


def trigram_blocks(texts: pa.Array):
    """(owner, bucket) of the letter trigrams of all texts, in bounded blocks."""
    data, offsets = text_bytes(texts)
    for low in range(0, len(data), BLOCK):
        part = LETTER[data[low : low + BLOCK + 2]]
        if len(part) < 3:
            return
        place = np.arange(low, low + len(part) - 2)
        owner = np.searchsorted(offsets, place, side="right") - 1
        code = (part[:-2] << np.uint64(16)) | (part[1:-1] << np.uint64(8)) | part[2:]
        kept = (place + 2 < offsets[owner + 1]) & (part[1:-1] != 32)
        code = code[kept] * np.uint64(MULTIPLIER)
        yield owner[kept], (code >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shares(texts: pa.Array) -> np.ndarray:
    """Per text, the root of each trigram bucket's share of the text."""
    counts = np.zeros((len(texts), 1 << BUCKET_BITS), dtype=np.float32)
    flat = counts.reshape(-1)
    for owner, bucket in trigram_blocks(texts):
        keys, times = np.unique((owner << BUCKET_BITS) | bucket, return_counts=True)
        flat[keys] += times
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # (languages, bits)
    weights: np.ndarray  # (buckets, bits)
    trust: np.ndarray  # per bit, adds up to 1

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, score from 0 to 1, and share of the gap to the next."""
        margins = shares(texts) @ self.weights
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        order = np.argsort(loss, axis=1, kind="stable")
        ranked = np.take_along_axis(loss, order, axis=1)
        likely = np.exp(ranked[:, :1] - ranked)
        gap = 1 - likely[:, 1] if likely.shape[1] > 1 else np.ones(len(texts))
        return order[:, 0], 1 / likely.sum(axis=1), gap


def train(rows: np.ndarray, labels: list[str]) -> Model:
    languages = sorted(set(labels))
    code = codewords(len(languages))
    if not languages:
        return Model([UNKNOWN], np.ones((1, 1)), np.zeros((1 << BUCKET_BITS, 1)), np.ones(1))
    signs = code[[languages.index(label) for label in labels]]
    weights = fit(rows, signs, 1e-5, turns=100)
    right = ((rows @ weights) * signs > 0).mean(axis=0)
    trust = np.maximum(2 * right - 1, 1e-3)
    return Model(languages, code, weights, trust / trust.sum())


def trained(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on at most SAMPLE_ROWS rows of `labels` (doc_id, label: a language)."""
    texts, known = labelled_texts(documents, labels, SAMPLE_ROWS)
    rows = [shares(part.column(0)) for part in slices(pa.table({"text": texts}).to_batches(), "text")]
    return train(np.concatenate(rows) if rows else np.zeros((0, 1 << BUCKET_BITS)), known)


def identified(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every document.

    NULL texts and texts without a letter are `und` with score 0.  A text that
    mixes languages gets the one it shows most, and is ambiguous if two are close.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, dtype=object)
        for batch in slices(batches, "text", 1 << 20):
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = pc.fill_null(part.column("text"), "")
                read = pc.match_substring_regex(texts, HAS_LETTER).to_numpy(zero_copy_only=False)
                best, score, gap = model.predict(texts)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "lang_pred": pa.array(np.where(read, names[best], UNKNOWN), pa.string()),
                        "score": pa.array(np.where(read, score, 0.0), pa.float64()),
                        "ambiguous": pa.array(~read | (gap < SMALL_GAP)),
                    }
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return mapped(
        documents.select("doc_id", "text"),
        predict,
        f"doc_id {id_type}, lang_pred string, score double, ambiguous boolean",
    )
