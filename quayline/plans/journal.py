"""Checkpoint a load's progress in the store so that a later attempt can resume it."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.integrity import resolve_audit_time
from quayline.plans.staging import StagedTable
from quayline.schema.tables import TABLES
from quayline.sources.files import Folder
from quayline.sources.store import Snapshot, PartitionedOutput

# Spark part file names include the write job's UUID, so the path alone identifies the version.
_PART_FILE_PATTERN = re.compile(r"/part-\d+-[0-9a-f-]{36}[^/]*$")


def fingerprint(extracts: Mapping[str, DataFrame], *settings: object) -> str:
    """Hash the settings and the path, size and modification time of the extracts' input files.

    An extract with no input files uses its query plan's hash, which is only valid within a session.
    """

    def get_file_version(spark: SparkSession, path: str) -> object:
        if _PART_FILE_PATTERN.search(path):
            return path
        file = Folder(spark, unquote(path))
        return path, file.size(), file.modified()

    def get_signature(df: DataFrame) -> object:
        files = sorted(df.inputFiles())
        return [
            get_file_version(df.sparkSession, path) for path in files
        ] or df.semanticHash()

    signatures = [(table, get_signature(extracts[table])) for table in sorted(extracts)]
    return hashlib.sha256(repr((signatures, settings)).encode()).hexdigest()[:16]


class LoadJournal:
    """Track the completed tables of the load ``load_id``. Each instance starts a new attempt.

    A table is complete only once its entry exists; staged files without an entry are never read.
    Entries are scoped to the load's starting snapshot and to ``input_fingerprint``, so they are
    invalidated as soon as anything is published or any extract changes.
    """

    def __init__(
        self, snapshot: Snapshot, load_id: str, input_fingerprint: str
    ) -> None:
        self._folder = snapshot.store.folder.subfolder(
            f"loads/{load_id}/after-{snapshot.number}"
        )
        self._inputs = input_fingerprint
        self._entries = set(self._folder.names())
        self.attempt = 1 + sum(entry.startswith("attempt-") for entry in self._entries)
        self._folder.add_json(
            f"attempt-{self.attempt}.json", {"started": str(resolve_audit_time())}
        )

    def finished(self, tables: Iterable[str]) -> dict[str, StagedTable]:
        """Return the subset of ``tables`` already staged by an earlier attempt."""
        return {
            name: self._read(name)
            for name in tables
            if self._entry(name) in self._entries
        }

    def _entry(self, name: str) -> str:
        return f"{name}-{self._inputs}.json"

    def _read(self, name: str) -> StagedTable:
        entry = self._folder.read_json(self._entry(name))
        return StagedTable(
            TABLES[name], PartitionedOutput(**entry["output"]), entry["attempt"]
        )

    def record(self, staged: StagedTable) -> StagedTable:
        """Persist an entry marking the table as completed by this attempt."""
        entry = {"attempt": self.attempt, "output": asdict(staged.output)}
        self._folder.add_json(self._entry(staged.spec.name), entry)
        return replace(staged, attempt=self.attempt)
