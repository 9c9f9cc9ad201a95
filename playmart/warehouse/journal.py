"""Durable journals of completed work, stored alongside the data they describe."""

import json
import re
from bisect import bisect_left

from playmart.storage import Folder

_SUFFIX = ".json"


class Journal:
    """A folder of small write-once entries, each written atomically."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def names(self) -> list[str]:
        return [
            name.removesuffix(_SUFFIX)
            for name in self._folder.names()
            if name.endswith(_SUFFIX)
        ]

    def get(self, name: str) -> dict | None:
        text = self._folder.read_text(_file_name(name))
        return None if text is None else json.loads(text)

    def record(self, name: str, **details: object) -> None:
        self._folder.write_text(_file_name(name), json.dumps(details))

    def __contains__(self, name: str) -> bool:
        return self._folder.holds(_file_name(name))


class SequentialJournal:
    """A journal with entries numbered consecutively from 1, so the latest can be found without a directory listing."""

    def __init__(self, journal: Journal):
        self._journal = journal

    def __len__(self) -> int:
        upper = 1
        while _entry_name(upper) in self._journal:
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: _entry_name(n) not in self._journal,
            )
            - 1
        )

    def get(self, number: int) -> dict | None:
        return self._journal.get(_entry_name(number))

    def latest(self) -> dict | None:
        return self.get(len(self))

    def add(self, **details: object) -> None:
        self.put(len(self) + 1, details)

    def put(self, number: int, details: dict) -> None:
        """Write an entry with the given sequence number. Fails if another writer has already used it."""
        self._journal.record(_entry_name(number), **details)


def _entry_name(number: int) -> str:
    return f"{number:010d}"


def _file_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"use only letters, digits, '.', '_' and '-' in the name {name!r}"
        )
    return name + _SUFFIX
