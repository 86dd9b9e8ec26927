"""Discovery of reports that can be run by name: functions from a source folder to a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stormsieve.plans.malware import experiments
from stormsieve.plans.retail import (
    effects,
    features,
    forecast,
    models,
    profiles,
    quality,
    sellers,
    study,
)
from stormsieve.plans.retail import steps as retail_steps
from stormsieve.plans.telemetry import (
    dictionary,
    lines,
    matrix,
    payloads,
    samples,
    usage,
)
from stormsieve.plans.telemetry import steps as telemetry_steps

Report = Callable[[SparkSession, str], DataFrame]

RETAIL_MODULES = (
    quality,
    sellers,
    features,
    profiles,
    effects,
    models,
    forecast,
    study,
    retail_steps,
)
TELEMETRY_MODULES = (
    lines,
    dictionary,
    samples,
    matrix,
    usage,
    payloads,
    telemetry_steps,
    experiments,
)


def discover_reports() -> dict[str, Report]:
    """Return all report functions, keyed by function name."""
    return {
        name: function
        for module in (*RETAIL_MODULES, *TELEMETRY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and inspect.signature(function).return_annotation is DataFrame
    }
