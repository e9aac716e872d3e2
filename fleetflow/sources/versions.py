"""Atomic, versioned replacement of tables, models and reports using write-then-publish."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from fleetflow.sources import files


@dataclass(frozen=True)
class Version:
    """A version number and its commit record. Version 0 means nothing has been published yet."""

    number: int = 0
    record: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder whose current contents are defined by its latest numbered JSON commit record.

    A writer writes to a new subfolder and then publishes a record that points to it. Readers only
    resolve paths through records, so they never see partial writes, and a job that fails midway
    has no visible effect. Superseded subfolders are retained for readers that still use them.
    """

    spark: SparkSession
    location: str

    def path(self, subfolder: str) -> str:
        return f"{self.location}/{subfolder}"

    def new_subfolder(self) -> str:
        return f"data-{uuid.uuid4().hex}"

    def latest(self) -> Version:
        """Return the latest version.

        Version numbers are contiguous, so an exponential search avoids listing every record.
        """
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        first_absent = bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=self._is_absent
        )
        return self._read(first_absent - 1)

    def get(self, number: int) -> Version:
        if number and self._is_absent(number):
            raise LookupError(f"{self.location} has no complete version {number}")
        return self._read(number)

    def publish(self, record: dict[str, Any], after: Version) -> Version:
        """Commit ``record`` as the version following ``after``.

        Fails if a concurrent writer has already committed that version.
        """
        number = after.number + 1
        files.create_text_file(
            self.spark, self._record_path(number), json.dumps(record, indent=2)
        )
        return Version(number, record)

    def _read(self, number: int) -> Version:
        if not number:
            return Version()
        return Version(
            number, json.loads(files.read_text(self.spark, self._record_path(number)))
        )

    def _is_absent(self, number: int) -> bool:
        return not files.exists(self.spark, self._record_path(number))

    def _record_path(self, number: int) -> str:
        return self.path(f"_versions/{number:010d}.json")
