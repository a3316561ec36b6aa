"""Discovery of the built-in jobs."""

import inspect
from collections.abc import Callable

from panelcast.plans import (
    cleaning,
    deliveries,
    features,
    forecasting,
    panel,
    refresh,
    scoring,
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (
            cleaning,
            deliveries,
            panel,
            features,
            forecasting,
            scoring,
            refresh,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
