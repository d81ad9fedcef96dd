"""Registry of all plans, keyed by name."""

import inspect

from turnout.plans import (
    evaluation,
    ingestion,
    inspection,
    live_scoring,
    online_learning,
    preparation,
    training,
    upkeep,
)

_MODULES = (
    ingestion,
    upkeep,
    inspection,
    preparation,
    training,
    evaluation,
    live_scoring,
    online_learning,
)

PLANS = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
