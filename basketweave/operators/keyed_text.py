"""Parsers for tab-separated key-value lines.

Each parser takes a DataFrame with a ``raw_line`` column and adds ``rec_key``, ``rec_value`` and an ``is_record``
validity flag. No rows are dropped, so callers can report rejected lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions import text


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Trim each line and split it at the first tab. Any further tabs are part of the value."""
    line = text.trim_padding(F.col("raw_line"))
    return _split_key_value(lines, line, accepted=line.contains(text.TAB))


def parse_strict(lines: DataFrame) -> DataFrame:
    """Accept exactly two fields. Trailing tabs are ignored, nothing is trimmed, and the key may be empty."""
    line = text.trim_trailing_tabs(F.col("raw_line"))
    return _split_key_value(lines, line, accepted=text.field_count(line) == 2)


def parse_numbered(lines: DataFrame) -> DataFrame:
    """Accept an integer key and a non-empty second field. Nothing is trimmed; extra fields are ignored."""
    line = F.col("raw_line")
    key = text.parse_int_key(text.first_field(line))
    value = text.first_field(text.after_first_field(line))
    return lines.withColumns(
        {"rec_key": key, "rec_value": F.nullif(value, F.lit(""))}
    ).withColumn(
        "is_record", F.col("rec_key").isNotNull() & F.col("rec_value").isNotNull()
    )


def _split_key_value(lines: DataFrame, line: Column, accepted: Column) -> DataFrame:
    return lines.withColumns(
        {
            "rec_key": text.first_field(line),
            "rec_value": text.after_first_field(line),
            "is_record": accepted,
        }
    )
