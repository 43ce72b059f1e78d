"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import (
    activity, alignment, bootstrap, deciles, guide, lines, loading, models, quality, recovery, regression, streams, trips, year,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [activity, guide, models, recovery, deciles, lines, regression, alignment, bootstrap, loading, quality, streams, trips, year]
_HELPERS = {"net_fares", "export_join", "read_export_points", "iterative_fit",
            "ols_two_predictors_of", "write_fare_outcomes", "load_report",
            "reload_month", "reload_months", "ingest_new_files", "read_ingested", "path_below",
            "load_delivered_files", "deliver_months", "results_to_date",
            "cleaned_ids", "reconciled_lines", "with_fare_features", "train_fare_model", "predict_net_fares",
            "quantile_lines"}


def jobs() -> dict[str, Job]:
    """Job name -> function of (spark, tables_dir), from the plan modules."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", None) == module.__name__
                    and isinstance(fn, type(jobs))):
                found[name] = fn
    return dict(sorted(found.items()))
