"""Clean column names for raw export headers.

Exports arrive either with display headers such as
``Wind offshore [MWh] Calculated resolutions`` or with already
snake-cased ones such as ``wind_offshore_mwh_calculated_resolutions``.  Both
normalise to ``wind_offshore_mwh``.  This works on the schema, never on data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Export columns that are keys or times rather than measures.
AREA_COLUMN = "area_code"
START_COLUMN = "start_date"
END_COLUMN = "end_date"
KEY_COLUMNS = (AREA_COLUMN, START_COLUMN, END_COLUMN)
TIME_COLUMN = "interval_start_utc"

# Signs that stand for words, and the pair of words that names no measure.
SPOKEN = str.maketrans({"∅": "avg", "€": "eur"})
NOISE = ["calculated", "resolutions"]


def clean_header(raw: str) -> str:
    """Display or snake header -> clean snake_case name: its words but for the noise."""
    words = re.findall("[a-z0-9]+", raw.translate(SPOKEN).lower())
    told = [
        word
        for place, word in enumerate(words)
        if words[place : place + 2] != NOISE and words[max(place - 1, 0) : place + 1] != NOISE
    ]
    name = "_".join(told)
    return TIME_COLUMN if name == START_COLUMN else name


def header_map(columns: list[str]) -> list[tuple[str, str]]:
    """(raw, clean) for every column, in order."""
    return [(c, clean_header(c)) for c in columns]


def measure_columns(df: DataFrame) -> list[str]:
    """Raw names of every column that is neither a key nor a time."""
    return [c for c in df.columns if c not in KEY_COLUMNS]


def check_no_collision(pairs: list[tuple[str, str]]) -> None:
    """Raise when two raw headers normalise to the same clean name."""
    seen: dict[str, str] = {}
    for raw, clean in pairs:
        if clean in seen:
            raise ValueError(
                f"headers {seen[clean]!r} and {raw!r} both clean to {clean!r}"
            )
        seen[clean] = raw
