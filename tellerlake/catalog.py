"""Job discovery and lookup by name.

A job is a public function of a package's ``jobs`` module. It takes a SparkSession, the input data
directory and, optionally, ``settings``, and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tellerlake.settings import DEFAULTS, Settings

PACKAGES = (
    "plans",
    "sources",
    "models",
    "quality",
    "incremental",
    "identity",
    "analytics",
    "streaming",
    "learning",
    "recipes",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's jobs keyed by name, in definition order."""
    module = import_module(f"tellerlake.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def run_job(
    name: str, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the named job."""
    job = get_all_jobs()[name]
    return (
        job(spark, data_dir, settings)
        if "settings" in inspect.signature(job).parameters
        else job(spark, data_dir)
    )
