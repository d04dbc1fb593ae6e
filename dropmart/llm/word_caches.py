"""Room for the words that a Python worker remembers between tasks.

A worker that runs one kind of work after another, such as the steps of a corpus
pipeline, would otherwise hold the words of all of them.
"""

from __future__ import annotations

_in_use: list[dict] = []


def only(*caches: dict) -> None:
    """Empty the caches that were in use before, except ``caches``, which are in use from now on."""
    for cache in _in_use:
        if all(cache is not kept for kept in caches):
            cache.clear()
    _in_use[:] = caches
