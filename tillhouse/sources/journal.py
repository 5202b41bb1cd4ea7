"""Crash-safe job state: a JSON document with each version written to a new numbered file."""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.sources.files import Folder


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


class Journal:
    """A small document with atomic updates, for one writer process and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._lock = threading.RLock()
        self._version, self._text = 0, "{}"

    def read(self) -> dict:
        """Return the latest committed document, or an empty dict if there is none yet."""
        with self._lock:
            if (latest := self._latest_version()) > self._version:
                self._version, self._text = latest, self._folder.read_text(
                    _file_name(latest)
                )
            return json.loads(self._text)

    @contextmanager
    def edit(self) -> Iterator[dict]:
        """Yield the document for editing, and commit it if the block exits without an error."""
        with self._lock:
            document = self.read()
            yield document
            text = json.dumps(document, indent=1, sort_keys=True)
            self._folder.publish_text(_file_name(self._version + 1), text)
            self._version, self._text = self._version + 1, text

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the directory.
        """
        version, step = self._version, 1
        while step:
            if self._folder.has(_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
