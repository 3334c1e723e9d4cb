"""Registry of plans by name, used by the CLI and by tests that iterate over every plan."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from accesswatch.plans import (
    archiving,
    clients,
    hosts,
    learning,
    monitoring,
    streams,
    volumes,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (monitoring, streams, archiving, clients, hosts, volumes, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
