"""Helpers for capturing a job's intermediate DataFrames and inspecting their query plans."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame


def spy_on(owner: type, method: str):
    """Return a context manager that records calls to ``owner.method`` without changing its behavior."""
    return mock.patch.object(
        owner, method, autospec=True, side_effect=getattr(owner, method)
    )


def get_pushed_filters(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Return the filters pushed down to the Parquet scan in the physical plan of ``df``."""
    df.explain("formatted")
    return " ".join(re.findall("PushedFilters: .*", capsys.readouterr().out))
