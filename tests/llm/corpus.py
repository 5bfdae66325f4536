"""Synthetic text generators and helpers for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import frame

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ing ly ou sh wh ble tion".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words text_hash n_words n_tokens slab bucket row node key count score kept profile epoch position weight "
    "block start digest payload original host path rule verdict trained label size _salt"
).split()

# Nulls, blank strings, all whitespace types, letters that must not be case-folded, and extreme ids.
EDGE_CASE_DOCS = [
    (
        -(2**63),
        "Éclair ÉCLAIR éclair K \N{KELVIN SIGN} 😀 a\N{NO-BREAK SPACE}b nul\x00in \x1f",
    ),
    (-5, None),
    (-4, ""),
    (-3, " \t\n\v\f\r "),
    (-2, "One"),
    (-1, "\none\ttwo\vthree\ffour\r\nfive "),
    (2**63 - 2, "x" * 5000),
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text that approximates the statistics of natural language."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "to", "a", "in", "is", "that"]
    pseudo_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    tokens = [
        rng.choice(stop_words) if rng.random() < 0.3 else word for word in pseudo_words
    ]
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in tokens
    )


def generate_repetitive_text(seed: int, num_words: int, vocab_size: int) -> str:
    """Generate text from a vocabulary small enough that n-grams repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice("wW") + str(rng.randrange(vocab_size)) for _ in range(num_words)
    )


def words(
    text: str | None, *, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER if lower else {}))


def runs(sequence: list[str], n: int) -> list[tuple[str, ...]]:
    return [
        tuple(sequence[start : start + n]) for start in range(len(sequence) - n + 1)
    ]


def to_intervals(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open intervals ``[start, end)``."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, adding columns that collide with internal column names."""
    return (
        frame(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )
