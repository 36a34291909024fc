"""Small helpers for word-level text work inside tasks."""

from __future__ import annotations

from collections.abc import Callable


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of bytes other than space and the controls 0x09-0x0D (UTF-8)."""
    return (text or "").encode().split()


class Remembered(dict):
    """Results of a function by argument, kept while a task runs; emptied when it grows too large."""

    def __init__(self, compute: Callable, limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
