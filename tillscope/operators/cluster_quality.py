"""Cohesion and separation metrics for labelled clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numbers import safe_divide
from tillscope.operators.stored_centres import StoredCentres, filter_cluster_members


def cluster_quality(clusters: DataFrame) -> DataFrame:
    """Return each cluster's size, inertia, number of misplaced members and mean silhouette.

    A member is misplaced if it is closer to another centroid. Distances are squared Euclidean on
    z-scores. A point's mean distance to a cluster's members equals its distance to the centroid
    plus the cluster's variance, so the silhouette is exact without pairwise comparisons. It is
    null when there is only one cluster.
    """
    own_index = (F.array_position("centres.cluster_no", F.col("cluster_no")) - 1).cast(
        "int"
    )
    distance = F.get("distances", own_index)
    size = F.get("centres", own_index)["num_customers"]
    mean_distances = F.zip_with(
        "distances", "centres.variance", lambda dist, variance: dist + variance
    )
    distances_df = StoredCentres.from_labels(clusters).with_least(
        filter_cluster_members(clusters),
        distance=distance,
        nearest=F.array_min("distances"),
        a=safe_divide(
            (distance + F.get("centres", own_index)["variance"]) * size, size - 1
        ),
        b=F.array_min(F.filter(mean_distances, lambda _, index: index != own_index)),
    )
    silhouette = F.coalesce(
        safe_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)
    )
    return distances_df.groupBy("cluster_no").agg(
        F.count("*").alias("num_customers"),
        F.sum("distance").alias("inertia"),
        F.count_if(F.col("nearest") < F.col("distance")).alias("num_misplaced"),
        F.avg(F.when(F.col("b").isNotNull(), silhouette)).alias("silhouette"),
    )
