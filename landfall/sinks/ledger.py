"""Commit log for a Parquet table, recording which writes completed and when folders were replaced.

Neither can be inferred from the data files. Only table maintenance uses this log; readers never do.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_substr, substring_index

from landfall import storage

LEDGER_FOLDER = "_ledger"

# Files from one write share the first UUID in their names. Without a UUID, the file name itself is the write ID.
_WRITE_ID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


@dataclass(frozen=True)
class Ledger:
    spark: SparkSession
    table_root: str

    @property
    def _folder(self) -> str:
        return f"{self.table_root}/{LEDGER_FOLDER}/entries"

    def exists(self) -> bool:
        return storage.exists(self.spark, self._folder)

    def note_committed(self, file_names: Iterable[str]) -> None:
        """Mark the writes that produced these files as committed."""
        write_ids = {
            match[0] if (match := re.search(_WRITE_ID_PATTERN, name)) else name
            for name in file_names
        }
        self._note({"write_id": write_id} for write_id in write_ids)

    def note_replaced(self, folders: Iterable[str], replaced_ms: int) -> None:
        self._note({"folder": folder, "replaced_ms": replaced_ms} for folder in folders)

    def uncommitted(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` whose ``file_path`` matches no committed write, or no rows if there is no ledger yet."""
        if not self.exists():
            return files.limit(0)
        file_name = substring_index("file_path", "/", -1)
        write_id = coalesce(regexp_substr(file_name, lit(_WRITE_ID_PATTERN)), file_name)
        return files.join(self._entries(), write_id == col("write_id"), "left_anti")

    def replaced_since(self, cutoff_ms: int) -> DataFrame:
        """Return each ``folder`` that was replaced after ``cutoff_ms``."""
        return self._entries().filter(col("replaced_ms") > cutoff_ms).select("folder")

    def _entries(self) -> DataFrame:
        reader = self.spark.read.schema(
            "write_id string, folder string, replaced_ms long"
        )
        return reader.json(
            [storage.literal_path(self._folder)] if self.exists() else []
        )

    def _note(self, entries: Iterable[dict]) -> None:
        storage.write_text(
            self.spark,
            f"{self._folder}/{uuid.uuid4().hex}.json",
            "\n".join(map(json.dumps, entries)),
        )
