"""Ordering of the two items within a pair.

Operators store pairs as ``low <= high`` in the item type's natural order, which is cheap to compare.
Output pairs use lexicographic order, where 10 sorts before 9. Pairs are reordered after aggregation,
so only result rows incur the cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf16_less_or_equal(left_col: str, right_col: str) -> Column:
    """Return whether ``left_col <= right_col``, comparing their values as strings by UTF-16 code unit.

    Spark compares UTF-8 bytes, which sorts characters above U+FFFF differently. The two orders agree if
    either string is ASCII, so typical ids are never re-encoded.
    """
    left = F.col(left_col).cast("string")
    right = F.col(right_col).cast("string")
    utf16_comparison = F.encode(left, "UTF-16BE") <= F.encode(right, "UTF-16BE")
    return F.when(F.octet_length(left) == F.length(left), left <= right).otherwise(
        utf16_comparison
    )


def order_pair_as_text(
    pairs: DataFrame, first_col: str = "pid1", second_col: str = "pid2"
) -> DataFrame:
    """Replace ``low`` and ``high`` with ``first_col`` and ``second_col``, in lexicographic order.

    Columns ``low_<name>`` and ``high_<name>`` are swapped with their items and become ``<name>1`` and ``<name>2``.
    """
    column_mapping = {("low", "high"): (first_col, second_col)}
    for name in (
        column.removeprefix("low_")
        for column in pairs.columns
        if column.startswith("low_")
    ):
        column_mapping[f"low_{name}", f"high_{name}"] = (f"{name}1", f"{name}2")

    in_order = utf16_less_or_equal("low", "high")
    replacements = {}
    for (low, high), (first_alias, second_alias) in column_mapping.items():
        replacements[low] = (
            F.when(in_order, F.col(low)).otherwise(F.col(high)).alias(first_alias)
        )
        replacements[high] = (
            F.when(in_order, F.col(high)).otherwise(F.col(low)).alias(second_alias)
        )
    return pairs.select(*[replacements.get(column, column) for column in pairs.columns])


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``item`` and ``partner``.

    Columns ``low_<name>`` and ``high_<name>`` become ``item_<name>`` and ``partner_<name>``.
    """
    suffixes = [""] + [
        column.removeprefix("low")
        for column in pairs.columns
        if column.startswith("low_")
    ]

    def build_directed_pair(item_prefix: str, partner_prefix: str) -> Column:
        item_cols = [
            F.col(item_prefix + suffix).alias("item" + suffix) for suffix in suffixes
        ]
        partner_cols = [
            F.col(partner_prefix + suffix).alias("partner" + suffix)
            for suffix in suffixes
        ]
        return F.struct(*item_cols, *partner_cols)

    pair_cols = [prefix + suffix for prefix in ("low", "high") for suffix in suffixes]
    directed_pairs = F.inline(
        F.array(build_directed_pair("low", "high"), build_directed_pair("high", "low"))
    )
    return pairs.select(
        directed_pairs, *[column for column in pairs.columns if column not in pair_cols]
    )
