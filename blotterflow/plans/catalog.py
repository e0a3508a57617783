"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from blotterflow.plans import (
    batch_sizes,
    bayes,
    clustering,
    evaluation,
    experiments,
    ingest,
    linear,
    live,
    preparation,
    recovery,
    scoring,
    training,
)

_MODULES = (
    ingest,
    preparation,
    training,
    bayes,
    linear,
    clustering,
    scoring,
    evaluation,
    experiments,
    batch_sizes,
    live,
    recovery,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).partition("\n")[0]


def job_has_parameter(name: str, parameter: str) -> bool:
    """Return whether the job accepts a parameter, such as ``output_dir`` or ``model_dir``."""
    return parameter in inspect.signature(JOBS[name]).parameters
