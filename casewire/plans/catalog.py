"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casewire.plans import (
    areas,
    audience,
    delivery,
    models,
    reports,
    snapshots,
    steps,
    streams,
)

PLAN_MODULES = (reports, snapshots, areas, audience, delivery, streams, models, steps)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name in definition order."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
