"""Memoization for helpers that run on executors."""

from collections.abc import Callable
from functools import wraps

_MAX_CACHED_RESULTS = 64


def cached(function: Callable) -> Callable:
    """Memoize recent results by arguments. Unlike ``functools.lru_cache``, this can be pickled with a task function."""
    cache = {}

    @wraps(function)
    def wrapper(*args):
        result = cache.get(args)
        if result is None:
            if len(cache) >= _MAX_CACHED_RESULTS:
                cache.clear()
            result = cache[args] = function(*args)
        return result

    return wrapper
