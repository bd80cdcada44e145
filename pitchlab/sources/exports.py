"""Multi-folder exports that can be resumed after an interrupted run.

Each folder is written to a hidden staging path and then renamed, so any folder that exists is
complete. The export also records its inputs, so its folders cannot come from different inputs.
"""

import json
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pitchlab.sources.folders import Folder, OwnedFolder

_ORIGIN_FILE = "_origin.json"


def fingerprint(rows: DataFrame) -> str:
    """Compute a digest of a table's rows that is independent of row order and file layout."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    return "{} rows, {}".format(*rows.agg(F.count("*"), F.sum(row_hash)).first())


class ResumableExport:
    """An export to a new location, or to one started by an earlier run with the same inputs.

    Args:
        inputs: Values that must match for a run to resume an earlier one.
        choices: Options chosen by this run. The ``choices`` attribute always holds the values
            persisted by the first run.
    """

    def __init__(
        self, spark: SparkSession, location: str, inputs: dict[str, str], **choices: Any
    ):
        self.spark = spark
        self.location = location
        folder = Folder(spark, location)
        if not folder.is_file(_ORIGIN_FILE):
            if folder.find("[^_.]*"):
                raise FileExistsError(f"{location} holds other results")
            folder.publish_text(
                _ORIGIN_FILE, json.dumps({"inputs": inputs, "choices": choices})
            )
        metadata = json.loads(folder.read_text(_ORIGIN_FILE))
        if changed_inputs := [
            name for name in inputs if inputs[name] != metadata["inputs"].get(name)
        ]:
            raise FileExistsError(
                f"{location} was begun with other {' and '.join(changed_inputs)}"
            )
        self.choices = metadata["choices"]

    def has(self, name: str) -> bool:
        """Return whether the named folder has been fully written."""
        return Folder(self.spark, f"{self.location}/{name}").exists()

    def write(self, name: str, writer: DataFrameWriter) -> OwnedFolder | None:
        """Write and return the named folder, or return None if it is already complete."""
        if self.has(name):
            return None
        staging_folder = OwnedFolder(self.spark, self.location, "_draft")
        try:
            writer.save(staging_folder.location)
            staging_folder.rename(f"{self.location}/{name}")
        except BaseException:
            staging_folder.remove()
            raise
        return staging_folder
