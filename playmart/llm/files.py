"""Writing and reading binary files from inside tasks, on any file system that pyarrow can reach."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa

from playmart.sources.listing import resolve_filesystem

# Reading through a gap of this size is cheaper than a second request to a disk or an object store.
MAX_GAP = 256 << 10
MAX_READ = 8 << 20


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and rename it when complete, so that a lost task leaves no torn file."""
    system, path = resolve_filesystem(uri)
    draft = posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    system, path = resolve_filesystem(uri)
    return system.open_input_file(path)


def read_ranges(folder: str, requests: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
    """Each request with its bytes. Requests have a ``file``, ``offset`` and ``length``, and should be so sorted."""
    for name, of_file in groupby(requests, itemgetter("file")):
        with open_file(f"{folder}/{name}") as file:
            for start, end, served in coalesce(of_file):
                data = file.read_at(end - start, start)
                if len(data) != end - start:
                    raise OSError(f"{folder}/{name} ends before byte {end}")
                for request in served:
                    first = request["offset"] - start
                    yield request, data[first : first + request["length"]]


def coalesce(
    requests: Iterable[dict],
    max_gap: int = MAX_GAP,
    max_read: int = MAX_READ,
    max_served: int = 8192,
) -> Iterator[tuple[int, int, list[dict]]]:
    """Merge neighbouring byte ranges of one file into reads, each as its start, its end and the requests it serves."""
    start, end, served = 0, 0, []
    for request in requests:
        first = request["offset"]
        last = request["offset"] + request["length"]
        if served and not (
            start <= first <= end + max_gap
            and last - start <= max_read
            and len(served) < max_served
        ):
            yield start, end, served
            served = []
        start, end = (start, max(end, last)) if served else (first, last)
        served.append(request)
    if served:
        yield start, end, served
