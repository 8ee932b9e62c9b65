"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    application,
    commerce,
    drills,
    estimates,
    ingest,
    live,
    monitoring,
    producer,
    quality,
    serving,
)

_MODULES = (
    application,
    ingest,
    producer,
    serving,
    quality,
    monitoring,
    commerce,
    live,
    drills,
    estimates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
