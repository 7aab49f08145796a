"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hubbub.plans import (
    authors,
    communities,
    discussions,
    learning,
    live,
    loads,
    timelines,
    topics,
    trends,
    upkeep,
)

_MODULES = (
    trends,
    topics,
    authors,
    communities,
    discussions,
    timelines,
    loads,
    upkeep,
    live,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
