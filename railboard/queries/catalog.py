"""Registry of predefined queries by name, used by the CLI."""

import inspect

from railboard.queries import (
    board,
    estimates,
    history,
    location,
    operations,
    raw,
    service,
    silver,
    streams,
)

QUERIES = {
    name: function
    for module in (
        raw,
        silver,
        location,
        board,
        history,
        operations,
        service,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
