"""Resumable pipeline that builds features, segments and summaries."""

import logging

from pyspark.sql import SparkSession

from tillscope.operators.features import customer_features
from tillscope.operators.segmentation import (
    CLUSTER_COUNT,
    SEED,
    fit_segments,
    with_clusters,
)
from tillscope.operators.value import with_churn_risk
from tillscope.plans.reports import (
    CLUSTER_SUMMARY_CSV,
    SEGMENT_SUMMARY_CSV,
    export_summaries,
)
from tillscope.sources.csv_files import is_write_complete
from tillscope.sources.files import CommitLog
from tillscope.sources.inputs import fingerprint, read_lines
from tillscope.sources.tables import ParquetTable

log = logging.getLogger(__name__)

STAGES = ("features", "segments", "summary")


class ResumableRun:
    """Pipeline from typed invoice lines to the ``features`` and ``segments`` tables and summaries.

    Each stage records its input fingerprint and settings with its output, and is skipped only if
    they still match. New lines or settings rerun the affected stage and all downstream stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        lines: str,
        output: str,
        k: int | None = CLUSTER_COUNT,
        seed: int = SEED,
    ):
        self._spark = spark
        self._lines = lines
        self._k = k
        self._seed = seed
        self.features = ParquetTable(spark, f"{output}/features")
        self.segments = ParquetTable(spark, f"{output}/segments")
        self.summaries = f"{output}/summaries"

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Start or resume the pipeline and return the names of the stages that were executed."""
        steps = dict(
            zip(STAGES, (self._build_features, self._build_segments, self._summarise))
        )
        executed = [
            stage for stage in STAGES[: STAGES.index(stop_after) + 1] if steps[stage]()
        ]
        log.info("stages run: %s", ", ".join(executed) or "none, all were finished")
        return executed

    def _build_features(self) -> bool:
        lineage = {"lines": fingerprint(self._spark, self._lines)}
        if self.features.notes() == lineage:
            return False
        self.features.replace(
            customer_features(read_lines(self._spark, self._lines)), lineage
        )
        return True

    def _build_segments(self) -> bool:
        lineage = {
            "features": self._fingerprint(self.features),
            "k": self._k,
            "seed": self._seed,
        }
        if self.segments.notes() == lineage:
            return False
        features = self.features.read()
        model = fit_segments(features, self._k, self._seed)
        self.segments.replace(with_churn_risk(with_clusters(features, model)), lineage)
        return True

    def _summarise(self) -> bool:
        lineage = {"segments": self._fingerprint(self.segments)}
        commit_log = CommitLog(self._spark, self.summaries)
        names = (CLUSTER_SUMMARY_CSV, SEGMENT_SUMMARY_CSV)
        all_written = all(
            is_write_complete(self._spark, f"{self.summaries}/{name}") for name in names
        )
        if all_written and commit_log.latest()[1] == lineage:
            return False
        export_summaries(self._spark, self.segments, self.summaries)
        commit_log.add(lineage)
        return True

    def _fingerprint(self, table: ParquetTable) -> str:
        return fingerprint(self._spark, table.path)
