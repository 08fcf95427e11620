"""Customer segmentation by size and risk indicators."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden import tallies
from sitewarden.functions.draws import DEFAULT_SEED
from sitewarden.functions.ratios import ratio_or_zero
from sitewarden.model import Model
from sitewarden.operators.frames import alias_columns
from sitewarden.operators.rollup import roll_up
from sitewarden.schema import CUSTOMERS
from sitewarden.session import run_concurrently
from sitewarden.sources.workspace import materialize

# A single k-means run can converge to a poor local optimum, so keep the best of several.
_KMEANS_NUM_INITS = 4


def segment_customers(
    model: Model, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster customers that have equipment using k-means on four standardised features.

    Segments are numbered by the sum of their centroid's features, so segment 0 holds small,
    low-risk customers.
    """
    totals = roll_up(
        model,
        [
            tallies.ITEM_COUNT,
            tallies.OVERDUE_COUNT,
            tallies.INSPECTION_COUNT,
            tallies.DEFICIENCY_TOTAL,
            tallies.INCIDENT_COUNT,
        ],
        by=[CUSTOMERS["customer_id"]],
    ).where(F.col("total_equipment") > 0)
    features = {
        "log_items": F.log("total_equipment"),
        "overdue_share": ratio_or_zero("overdue_count", "total_equipment"),
        "avg_deficiencies": ratio_or_zero(
            "total_deficiencies_found", "inspection_count"
        ),
        "log_incidents": F.log1p("incident_count"),
    }
    customers = materialize(totals.select("customer_id", *alias_columns(features)))

    feature_stats = customers.agg(
        *[F.struct(F.avg(f), F.stddev_pop(f)) for f in features]
    ).first()
    scaled_features = [
        (F.col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    candidate_models = run_concurrently(
        model.spark,
        lambda run_seed: KMeans(
            k=num_segments, seed=run_seed, maxIter=100, tol=5e-3
        ).fit(features_df),
        range(seed, seed + _KMEANS_NUM_INITS),
    )
    best_model = min(
        candidate_models, key=lambda candidate: candidate.summary.trainingCost
    )
    centroid_sums = [float(centroid.sum()) for centroid in best_model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return best_model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
