"""Track the batches applied to a persisted table so that writes are idempotent."""

import json
from typing import Any
from urllib.parse import quote

from tallywick.sources.filesystem import Location


class BatchLog:
    """A commit log stored as a directory with one small JSON file per completed batch.

    Each record holds the ``batch`` name and its ``items``: the inputs it processed, such as dates or files, each
    mapped to a fingerprint that later runs use to detect changes.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def record_of(self, batch: str) -> Location:
        return self.folder / f"{quote(batch, safe='')}.json"

    def items(self) -> dict[str, Any]:
        """Return the merged ``items`` of all logged batches."""
        files = (
            self.folder / name for name in self.folder.names() if name.endswith(".json")
        )
        return {
            item: value
            for file in files
            for item, value in json.loads(file.read_text())["items"].items()
        }
