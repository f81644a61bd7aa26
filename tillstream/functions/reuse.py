"""Caching for column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

P = ParamSpec("P")
R = TypeVar("R")


def built_once(build: Callable[P, R]) -> Callable[P, R]:
    """Cache the expressions that a function builds from hashable arguments such as column names.

    Every node of an expression costs several calls into the JVM, and a streaming job needs the same
    expressions in every micro-batch. Calls with unhashable arguments, such as columns, bypass the cache.
    """

    @lru_cache(maxsize=256)
    def build_cached(_: SparkContext, *args, **kwargs) -> R:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        try:
            hash((args, *kwargs.values()))
        except TypeError:
            return build(*args, **kwargs)
        return build_cached(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
