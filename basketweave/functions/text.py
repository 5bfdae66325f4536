"""Column expressions for tab-separated lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Characters trimmed from both ends of a line: U+0000 to U+0020. Other whitespace, such as U+00A0, is preserved.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_padding(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def trim_trailing_tabs(line: Column) -> Column:
    return F.rtrim(line, F.lit(TAB))


def first_field(line: Column) -> Column:
    """Return the text before the first tab, or the whole line if there is no tab."""
    return F.substring_index(line, TAB, 1)


def after_first_field(line: Column) -> Column:
    """Return the text after the first tab, including any later tabs, or null if there is no tab."""
    tab_pos = F.instr(line, TAB)
    return F.when(tab_pos > 0, F.substr(line, tab_pos + 1))


def field_count(line: Column) -> Column:
    """Count the fields in a line (the number of tabs plus one)."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(TAB))) + 1


def parse_bigint(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer. Return null for anything else."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_int_key(text: Column) -> Column:
    """Parse ASCII digits with an optional plus sign as a key from 0 to 2,147,483,647. Return null otherwise."""
    return F.when(text.rlike(r"\A\+?[0-9]+\z"), text.try_cast("int")).cast("bigint")
