"""Atomic publishing: write to a new version folder, then commit it with a marker file.

Readers use the latest committed folder, so a failed or interrupted write is never visible and the previous
version stays intact. Assumes a single writer at a time. This module never overwrites or deletes anything.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from basketflow.sources.files import Location

MARKER = "_PUBLISHED.json"
_DIGITS = 8


@dataclass(frozen=True)
class Version:
    folder: Location
    facts: dict[str, Any]

    @property
    def number(self) -> int:
        return _parse_version_number(self.folder)


def _parse_version_number(folder: Location) -> int:
    return int(folder.name.removeprefix("v"))


def list_version_folders(parent: Location) -> Iterator[Location]:
    """List all version folders, published or not, newest first."""
    return parent.last_to_first("v" + "[0-9]" * _DIGITS)


def next_version_folder(parent: Location) -> Location:
    """Return the folder for the next version, numbered after all existing ones, including incomplete writes."""
    last_number = next(map(_parse_version_number, list_version_folders(parent)), 0)
    return parent / f"v{last_number + 1:0{_DIGITS}d}"


def publish(folder: Location, **metadata: Any) -> Version:
    """Make a fully written folder visible to readers by writing its metadata to the marker file."""
    (folder / MARKER).write_bytes(json.dumps(metadata, indent=1).encode())
    return Version(folder, metadata)


def history(parent: Location) -> Iterator[Version]:
    """Yield the published versions, newest first."""
    for folder in list_version_folders(parent):
        marker = folder / MARKER
        if marker.exists():
            yield Version(folder, json.loads(marker.read_bytes()))


def latest(parent: Location) -> Version | None:
    return next(history(parent), None)
