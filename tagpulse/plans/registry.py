"""Every named job, found by name across the ``plans`` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagpulse.plans import analytics, chain, feed, history, messages, streams

_MODULES = (feed, messages, history, chain, analytics, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the ``plans`` modules callable as ``job(spark, root)``."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "root"] and rest_optional:
                found[name] = fn
    return found
