"""Registry of queries (the public functions of the query modules) and their SQL, keyed by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlens.queries import (
    causal,
    engagement,
    funnel,
    guardrails,
    loading,
    north_star,
    reports,
    retention,
    streams,
    value,
)

_MODULES = (
    loading,
    reports,
    funnel,
    retention,
    value,
    engagement,
    north_star,
    guardrails,
    causal,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def plain_sql(name: str) -> str | None:
    """Return the SQL equivalent of a query, or None if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
