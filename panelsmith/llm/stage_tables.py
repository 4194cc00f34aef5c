"""Checkpoint the output of each pipeline stage so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from panelsmith.llm.corpus import read_corpus_table
from panelsmith.sources.arrivals import fingerprint
from panelsmith.sources.filesystem import Folder
from panelsmith.sources.tables import get_table_path

logger = logging.getLogger(__name__)

_INPUT_MANIFEST = "inputs.txt"


class StageTables:
    """A directory with one ``<stage>.parquet`` table per completed stage, all built from the same input files.

    Raises ``ValueError`` if the directory was built from other inputs, since its tables are not safe to reuse or delete.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Iterable[str]):
        self._folder = Folder(spark, path)
        input_fingerprint = fingerprint(spark, inputs)
        if not self._folder.has(_INPUT_MANIFEST) and not self._folder.last_match(
            "*.parquet"
        ):
            self._folder.publish_text(_INPUT_MANIFEST, input_fingerprint)
        if (
            not self._folder.has(_INPUT_MANIFEST)
            or self._folder.read_text(_INPUT_MANIFEST) != input_fingerprint
        ):
            raise ValueError(
                f"{path} holds tables that were not made from these input files. Name a new folder."
            )

    def table(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's table, computing it if missing. It is moved out of staging only once fully written."""
        if self._folder.has(f"{stage}.parquet"):
            logger.info("The stage %s is already done.", stage)
        else:
            with self._folder.staging() as staging:
                compute().write.parquet(get_table_path(staging.path, stage))
                self._folder.move_in(
                    get_table_path(staging.path, stage), f"{stage}.parquet"
                )
        return read_corpus_table(self._folder.spark, self._folder.path, stage)
