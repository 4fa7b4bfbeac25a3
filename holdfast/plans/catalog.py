"""Registry mapping query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.plans import (
    campaigns,
    customers,
    evaluation,
    explanations,
    outcomes,
    preparation,
    risk,
    rules,
    tracking,
    training,
    updates,
)

_PLAN_MODULES = (
    *(customers, preparation, training, evaluation, explanations),
    *(risk, rules, campaigns, outcomes, tracking, updates),
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
