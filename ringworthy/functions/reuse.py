"""Memoize column expressions so they are not rebuilt for every query plan."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

_Arguments = ParamSpec("_Arguments")
_Built = TypeVar("_Built")


def built_once(build: Callable[_Arguments, _Built]) -> Callable[_Arguments, _Built]:
    """Memoize an expression builder. Arguments must be hashable; do not mutate the results.

    Each column operation makes several JVM calls, and the features need hundreds. Jobs that replan
    them repeatedly, such as a stream on every micro-batch, would spend most of their time on those
    calls. Expressions hold no data but live in the JVM, so they are cached per SparkContext.
    """

    @lru_cache(maxsize=256)
    def build_for_context(context: SparkContext, *args, **kwargs) -> _Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Built:
        return build_for_context(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
