"""Secrets in text: known forms, and strings that look drawn at random.

Known forms are assignments to secret-sounding names, access keys and long hex
runs.  Anything else is judged by two character Markov models, one trained on
random strings and one on ordinary words and identifiers: a string that the
first explains far better than the second is reported as `random`.
"""

from __future__ import annotations

import ast
import http.client
import logging.handlers
import re
import tarfile
import unittest
import xml.dom.minidom
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped, sampled, slices

SAMPLE_ROWS = 2000
CLEAR_RATIO = 12.0  # natural log of the likelihood ratio from which a string is reported
CLEAR_MEAN = 0.45  # the same per character, so that long names do not add up to a secret
LEAN = 5.0
KINDS = ("assign", "access", "hex", "random")

# For each kind: a quick test for whole texts, the pattern, the group that must
# be long enough, and its least length.
FORMS = {
    "assign": (
        r"(?i:passw|secret|token|api_?key)",
        re.compile(
            r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        2,
        8,
    ),
    "access": (r"AKIA", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (r"[0-9a-f]{32}", re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ORDINARY = re.compile(r"[A-Za-z0-9_-]{4,}")
ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)


def known_secrets(text: str, kinds: Iterable[str] = FORMS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the known forms, by start, then in the order of KINDS."""
    spans = [
        (kind, found.start(), found.end())
        for kind in kinds
        for found in FORMS[kind][1].finditer(text)
        if len(found.group(FORMS[kind][2])) >= FORMS[kind][3]
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def transitions(strings: Iterable[str]) -> np.ndarray:
    """Log probability of each character after each other; 0 stands for the start.

    Pairs that were seen seldom lean on how frequent the second character is.
    """
    counts = np.zeros((128, 128))
    for string in strings:
        codes = np.frombuffer(b"\0" + string.encode("ascii"), dtype=np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    single = (counts.sum(axis=0) + 0.5) / (counts.sum() + 64)
    return np.log((counts + LEAN * single) / (counts.sum(axis=1, keepdims=True) + LEAN))


def random_strings(count: int = 3000, seed: int = 5) -> list[str]:
    """Labelled samples of the random class: uniform draws from usual key alphabets."""
    draw = np.random.default_rng(seed)
    return [
        "".join(draw.choice(list(ALPHABETS[index % len(ALPHABETS)]), draw.integers(16, 48)))
        for index in range(count)
    ]


def program_names() -> list[str]:
    """Identifiers that programmers chose: those of some modules of the standard library."""
    modules = (ast, http.client, logging.handlers, re, tarfile, unittest, xml.dom.minidom)
    kinds = [value for module in modules for value in vars(module).values() if isinstance(value, type)]
    return sorted({name for place in (*modules, *kinds) for name in dir(place)})


def composed_names(words: Iterable[str], count: int = 6000, seed: int = 6) -> list[str]:
    """Labelled samples of the ordinary class: words joined as in identifiers, paths, settings and file names."""
    draw, words = np.random.default_rng(seed), sorted(words)
    styles = ("_".join, "-".join, "/".join, "=".join, "+".join, "".join)
    changes = (str.lower, str.upper, str.capitalize, str)
    names = []
    for index in range(count if words else 0):
        parts = [changes[index % len(changes)](words[i]) for i in draw.integers(0, len(words), draw.integers(2, 6))]
        number = str(draw.integers(0, 3000)) if index % 5 == 0 else ""
        names.append(styles[draw.integers(0, len(styles))](parts) + number)
    return names


def train(texts: Iterable[str]) -> np.ndarray:
    """Log-likelihood ratio per character pair, from texts whose known secrets label themselves."""
    secret, ordinary = random_strings(), set()
    for text in texts:
        spans = known_secrets(text)
        secret += [text[start:end] for kind, start, end in spans if kind != "assign"]
        for kind, start, end in reversed(spans):
            text = text[:start] + " " + text[end:]
        ordinary.update(ORDINARY.findall(text))
    names = program_names()
    parts = {part for name in names for part in re.findall("[A-Z]?[a-z]{2,}|[A-Z]{2,}", name)}
    prose = sorted(word for word in ordinary if word.isalpha())[:: max(len(ordinary) // 3000, 1)]
    ordinary = [*sorted(ordinary), *names, *composed_names(parts), *composed_names(prose)]
    return transitions(s for s in secret if s.isascii()) - transitions(ordinary)


def ratio(model: np.ndarray, string: str) -> float:
    codes = np.frombuffer(b"\0" + string.encode("ascii"), dtype=np.uint8)
    return float(model[codes[:-1], codes[1:]].sum())


def looks_random(model: np.ndarray, string: str) -> bool:
    return ratio(model, string) >= max(CLEAR_RATIO, CLEAR_MEAN * len(string))


def secrets_in(text: str, model: np.ndarray, kinds: Iterable[str] = FORMS) -> list[tuple[str, int, int]]:
    """Known secrets, and random-looking strings that overlap none of them."""
    known = known_secrets(text, kinds)
    starts = [start for _, start, _ in known]
    reach = [0, *accumulate((end for _, _, end in known), max)]  # of the first 0, 1, 2... spans
    spans = list(known)
    for found in CANDIDATE.finditer(text):
        start, end = found.span()
        if reach[bisect_left(starts, end)] <= start and looks_random(model, found.group()):
            spans.append(("random", start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def trained(documents: DataFrame) -> np.ndarray:
    """Train on the texts of at most SAMPLE_ROWS documents."""
    picked = sampled(documents.select("doc_id"), "doc_id", SAMPLE_ROWS)
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi").toArrow()
    return train(sorted(text for text in rows.column("text").to_pylist() if text))


def secret_spans(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """(doc_id, spans) for every document; spans count code points, ends are exclusive.

    NULL and empty texts have no spans.
    """
    entry = "struct<kind: string, start: bigint, end: bigint>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            maybe = {
                name: pc.match_substring_regex(texts, form[0]).to_numpy(zero_copy_only=False)
                for name, form in FORMS.items()
            }
            long = pc.match_substring_regex(texts, CANDIDATE.pattern).to_numpy(zero_copy_only=False)
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            for row in np.flatnonzero(long | np.any(list(maybe.values()), axis=0)):
                names = [name for name in FORMS if maybe[name][row]]
                spans[row] = [
                    dict(zip(("kind", "start", "end"), span, strict=True))
                    for span in secrets_in(texts[int(row)].as_py(), model, names)
                ]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(kind))}
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return mapped(documents.select("doc_id", "text"), scan, f"doc_id {id_type}, spans array<{entry}>")
