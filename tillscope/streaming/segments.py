"""Streaming pipeline from raw exports to customer segments and their cluster summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.operators.stored_centres import StoredCentres
from tillscope.operators.summaries import summarise_clusters
from tillscope.schema import CLUSTERS_SCHEMA, INVOICE_LINES_SCHEMA
from tillscope.sources.inputs import stream_exports
from tillscope.sources.tables import ParquetTable, Table
from tillscope.streaming.features import LiveFeatures
from tillscope.streaming.ingest import FileIngestJob
from tillscope.streaming.runner import MicroBatch

_POLL_INTERVAL_SECONDS = 1


class CustomerSegmentsJob(LiveFeatures):
    """Updates the features, then writes the segments and ``<folder>/summary`` for each batch.

    The model is fixed. A newer purchase by any customer changes recency for all of them, which may
    change their clusters. The segments are therefore fully rebuilt, from the features table rather
    than the invoice lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: StoredCentres, segments: Table
    ):
        super().__init__(spark, folder)
        self._model = model
        self._segments = segments
        self.summary = ParquetTable(spark, f"{folder}/summary")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of invoice lines."""
        self._segments.create(
            {**CLUSTERS_SCHEMA, "churn_risk": "string"}, key="customer_id"
        )
        return super().start(lines_df, interval)

    def read(self) -> DataFrame:
        """Return the published segments."""
        return self._segments.read()

    def _store(self, batch: MicroBatch) -> None:
        super()._store(batch)
        self._segments.replace(self._model.assign(super().read()))
        self.summary.replace(summarise_clusters(self._segments.read()))


def run_streaming_segmentation(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    clusters_df: DataFrame,
    segments: Table,
    interval: str | None = None,
) -> None:
    """Update ``segments`` from raw exports, assigning customers to the clusters in ``clusters_df``.

    One query ingests the exports into the tables under ``<output_path>/ingest``, and a second
    consumes the lines table. Each resumes from its own checkpoint, so neither reprocesses files.
    Without an ``interval`` they process the available data sequentially; with one, they run
    concurrently until either stops or fails.
    """
    ingest_job = FileIngestJob(spark, f"{output_path}/ingest", exports_path)
    segments_job = CustomerSegmentsJob(
        spark, output_path, StoredCentres.from_labels(clusters_df), segments
    )
    queries = [ingest_job.start(stream_exports(spark, exports_path), interval)]
    try:
        if interval is None:
            queries.pop().awaitTermination()
        queries.append(
            segments_job.start(ingest_job.lines.follow(INVOICE_LINES_SCHEMA), interval)
        )
        while not any(
            query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
        ):
            pass
    finally:
        for query in queries:
            query.stop()
