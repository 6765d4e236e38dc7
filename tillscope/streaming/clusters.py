"""Streaming jobs that maintain the clusters table, its summary and its centres."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.labels import is_lapsed
from tillscope.functions.numbers import null_if_non_finite, safe_divide
from tillscope.operators.conversion import conform_to_schema
from tillscope.operators.reshape import drop_null_group_keys
from tillscope.operators.scaling import Scaling, complete_rows, z_score_names
from tillscope.operators.stored_centres import StoredCentres
from tillscope.operators.summaries import MEAN_ALIASES, summarise_clusters
from tillscope.operators.updates import get_latest_per_key
from tillscope.operators.value import with_churn_risk
from tillscope.schema import CLUSTERS_SCHEMA, MEASURES
from tillscope.sources.tables import ParquetTable
from tillscope.streaming.runner import MicroBatch, BatchFolderSink, start_foreach_batch


class ClusterTotals:
    """Incrementally maintained per-cluster counts and sums for a keyed table.

    Partial aggregates are stored per partition. A refresh drops those of replaced partitions and
    adds those of the new ones. Unlike subtracting individual rows, this is idempotent and does not
    accumulate rounding error.
    """

    def __init__(
        self,
        table: ParquetTable,
        path: str,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = table
        self._partial = ParquetTable(table.spark, path)
        self._counted = row_filter

    def refresh(self) -> DataFrame:
        """Update the partial aggregates and return one row per cluster.

        Each row holds ``num_customers``, ``num_high_churn_risk`` and the mean of each measure.
        """
        folders = self._table.data_folders()
        previous_folders = set(self._partial.notes().get("folders", ()))
        changed_df = self._counted(
            self._table.read_folders(set(folders) - previous_folders)
        )
        partial_df = (
            drop_null_group_keys(changed_df, ["cluster_no"])
            .groupBy("folder", "cluster_no")
            .agg(
                F.count("*").alias("num_customers"),
                F.count_if(is_lapsed()).alias("num_high_churn_risk"),
                *(
                    F.sum(null_if_non_finite(name).cast("double")).alias(f"sum_{name}")
                    for name in MEASURES
                ),
                *(
                    F.count(null_if_non_finite(name)).alias(f"count_{name}")
                    for name in MEASURES
                ),
            )
        )
        if previous_folders:
            is_stale = F.col("folder").isin(sorted(previous_folders - set(folders)))
            partial_df = self._partial.read().filter(~is_stale).unionByName(partial_df)
        self._partial.replace(partial_df, {"folders": folders})
        counts = (
            F.sum(name).alias(name) for name in ("num_customers", "num_high_churn_risk")
        )
        return (
            self._partial.read()
            .groupBy("cluster_no")
            .agg(*counts, *map(_mean, MEASURES))
        )


def _mean(measure: str) -> Column:
    return safe_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}")).alias(
        measure
    )


class ClusterUpsertJob:
    """Upserts a stream of updates into ``<folder>/clusters``, seeded from ``initial_df``.

    The streaming state holds the update with the highest ``update_id`` per customer, so
    out-of-order, duplicate and replayed updates have no effect.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_df: DataFrame):
        self._folder = folder
        self._stored = conform_to_schema(initial_df, CLUSTERS_SCHEMA)
        self.table = ParquetTable(spark, f"{folder}/clusters")

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of cluster rows with an ``update_id`` column."""
        if not self.table.exists():
            null_update_id = F.lit(None).cast("bigint")
            self.table.replace(
                self._stored.withColumn("last_update_id", null_update_id)
            )
        clusters_df = updates_df.select(
            *CLUSTERS_SCHEMA, F.col("update_id").alias("last_update_id")
        )
        latest_df = get_latest_per_key(clusters_df, "customer_id", "last_update_id")
        return start_foreach_batch(latest_df, self._apply, self._folder, interval)

    def read(self) -> DataFrame:
        """Return each customer's current row. ``last_update_id`` is null if never updated."""
        return self.table.read()

    def _apply(self, batch: MicroBatch) -> None:
        self.table.replace_keys(batch.rows, "customer_id")


class LiveSummary(ClusterUpsertJob):
    """Upserts updates and writes the cluster summary to ``<folder>/summary`` after each batch."""

    def __init__(self, spark: SparkSession, folder: str, initial_df: DataFrame):
        super().__init__(spark, folder, initial_df)
        self.summary = ParquetTable(spark, f"{folder}/summary")
        self._totals = ClusterTotals(self.table, f"{folder}/totals")

    def read(self) -> DataFrame:
        """Return the current summary, or a summary of the initial rows before the first batch."""
        return (
            self.summary.read()
            if self.summary.exists()
            else summarise_clusters(self._stored)
        )

    def _apply(self, batch: MicroBatch) -> None:
        super()._apply(batch)
        means = (F.col(measure).alias(name) for measure, name in MEAN_ALIASES.items())
        totals_df = self._totals.refresh()
        self.summary.replace(
            totals_df.select(
                "cluster_no", "num_customers", *means, "num_high_churn_risk"
            )
        )


class CentreUpdateJob(ClusterUpsertJob):
    """Updates cluster centres incrementally as customers change, without refitting the model.

    Updated customers are assigned to the nearest centre, ignoring any cluster in the update. Each
    centre is then recomputed as the mean of its members' current rows, so a customer counts once
    however often they are updated. Scaling is fitted on the initial rows and stays fixed, which
    keeps the centres comparable over time.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_df: DataFrame):
        super().__init__(spark, folder, initial_df)
        self.centres = ParquetTable(spark, f"{folder}/centres")
        self._totals = ClusterTotals(self.table, f"{folder}/totals", complete_rows)

    def start(
        self, updates_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of customer rows with an ``update_id`` column."""
        if not self.centres.exists():
            initial_model = StoredCentres.from_labels(self._stored)
            centres_df = initial_model.table.select(
                "cluster_no",
                *z_score_names(),
                "num_customers",
                F.array(*z_score_names()).alias("origin"),
            )
            self.centres.replace(centres_df, {"scaling": asdict(initial_model.scaling)})
        return super().start(updates_df, interval)

    def read(self) -> DataFrame:
        """Return each centre with its cluster size and ``distance_moved`` since initialisation."""
        squared_diffs = (
            F.pow(F.col(name) - F.col("origin")[i], 2)
            for i, name in enumerate(z_score_names())
        )
        return (
            self.centres.read()
            .withColumn("distance_moved", F.sqrt(sum(squared_diffs)))
            .drop("origin")
        )

    def model(self) -> StoredCentres:
        """Return the current centres as a model for assigning customers to clusters."""
        return StoredCentres(
            Scaling(**self.centres.notes()["scaling"]), self.centres.read()
        )

    def _apply(self, batch: MicroBatch) -> None:
        model = self.model()
        if batch.is_in(self.table):
            # Force evaluation: Spark commits a batch's state only if its rows are computed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            self.table.replace_keys(model.assign(batch.rows), "customer_id", batch.mark)
        current_df = model.scaling.transform(self._totals.refresh())
        previous_df = model.table
        # An empty cluster keeps its previous centre.
        centres_df = previous_df.join(current_df, "cluster_no", "left").select(
            "cluster_no",
            *(
                F.coalesce(current_df[name], previous_df[name]).alias(name)
                for name in z_score_names()
            ),
            F.coalesce(current_df["num_customers"], F.lit(0)).alias("num_customers"),
            "origin",
        )
        self.centres.replace(centres_df)


class ClusterAssignmentJob:
    """Adds cluster and churn labels to feature rows and appends them to ``<folder>/labelled``."""

    def __init__(self, spark: SparkSession, folder: str, model: StoredCentres):
        self._folder = folder
        self._model = model
        self.labelled = BatchFolderSink(spark, f"{folder}/labelled")

    def start(
        self, features_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of feature rows, writing each exactly once."""
        return start_foreach_batch(features_df, self._label, self._folder, interval)

    def read(self) -> DataFrame:
        """Return all rows labelled so far."""
        return self.labelled.read()

    def _label(self, batch: MicroBatch) -> None:
        self.labelled.append(batch, with_churn_risk(self._model.assign(batch.rows)))
