"""Numbered versions of what a folder holds.

A version is one small JSON file that names its data. It counts once the file is complete, so a writer
that fails half-way leaves the version before it in force, and readers never see a mix of two.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.sources.files import join, list_names, path_exists, read_text, remove_made, write_text

FOLDER = "_versions"


@dataclass(frozen=True)
class VersionLog:
    """The versions of the folder ``root``, numbered from 1."""

    root: str

    def _file(self, number: int) -> str:
        return join(self.root, FOLDER, f"{number:010d}.json")

    def _numbers(self, spark: SparkSession) -> list[int]:
        names = list_names(spark, join(self.root, FOLDER))
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def _content(self, spark: SparkSession, number: int) -> dict | None:
        """What the version names; null if its file is missing or was never finished."""
        file = self._file(number)
        try:
            return json.loads(read_text(spark, file)) if path_exists(spark, file) else None
        except ValueError:
            return None

    def all(self, spark: SparkSession) -> dict[int, dict]:
        """Every complete version and what it names, oldest first."""
        found = {number: self._content(spark, number) for number in self._numbers(spark)}
        return {number: content for number, content in found.items() if content is not None}

    def latest(self, spark: SparkSession) -> tuple[int, dict] | None:
        for number in reversed(self._numbers(spark)):
            content = self._content(spark, number)
            if content is not None:
                return number, content
        return None

    def read(self, spark: SparkSession, number: int) -> dict:
        content = self._content(spark, number)
        if content is None:
            raise LookupError(f"{self.root} has no version {number}")
        return content

    def commit(self, spark: SparkSession, content: dict) -> int:
        """Put ``content`` in force as the next version. Of two writers that finish at once, one fails."""
        number = max(self._numbers(spark), default=0) + 1
        write_text(spark, self._file(number), json.dumps(content, sort_keys=True), overwrite=False)
        return number

    def retire(self, spark: SparkSession, number: int) -> None:
        """Take back a version that this process committed."""
        remove_made(spark, self._file(number))
