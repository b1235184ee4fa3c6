"""A store of bounded size for results that are asked for again and again."""

from __future__ import annotations

from collections.abc import Callable

#: Results kept in a worker's memory, and as many that were used before them.
KEPT = 200_000
#: Longer keys are worked out each time.
KEPT_CHARS = 64


class Recent(dict):
    """Results of ``make`` by key, those used lately: a full store is put aside, and what is asked for again returns."""

    def __init__(self, make: Callable):
        self.make, self.aside = make, {}

    def __missing__(self, key):
        value = self.aside.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.aside = dict(self)
                self.clear()
            self[key] = value
        return value
