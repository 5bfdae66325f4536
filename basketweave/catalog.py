"""Registry of jobs that can be run by name, and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from basketweave import plans, streaming
from basketweave.streaming import attribution, clicks, sales, text

Job = Callable[..., DataFrame]

# Streaming jobs that watch an input folder, keyed by CLI command.
STREAMING_JOBS = {
    "watch_store_pairs": sales.StorePairStream,
    "watch_keyed_text": text.KeyedTextStream,
    "watch_viewed_with": clicks.ViewedWithStream,
    "watch_daily_top_pairs": clicks.DailyTopPairStream,
    "watch_visits": clicks.VisitStream,
    "watch_oversize_alerts": clicks.OversizeAlertStream,
    "watch_attribution": attribution.AttributionStream,
}


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir, *, options)`` functions in the job packages, keyed by name."""
    package_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module_info.ispkg
    ]
    jobs = {}
    for package in [*map(importlib.import_module, package_names), streaming]:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def load_reference_sql(job: Job) -> str | None:
    """Load the brute-force DuckDB query equivalent to the job with default options, or None if there is none.

    The query is stored next to the job as ``<job>.sql``. It is for documentation and tests; the job never runs it.
    """
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(function: Job) -> bool:
    return not function.__name__.startswith("_") and inspect.getfullargspec(
        function
    ).args == ["spark", "data_dir"]
