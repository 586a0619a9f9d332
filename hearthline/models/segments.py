"""Cluster tax units into filer segments, to describe who is affected by a reform."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col

from hearthline.execution import materialize
from hearthline.functions.expressions import with_columns, alias_columns

FEATURES = {
    "log_income": "ln(1 + greatest(agi, 0))",
    "log_wages": "ln(1 + greatest(e00200, 0))",
    "age_head": "age_head",
    "unit_size": "unit_size",
    "n24": "n24",
}


def tax_unit_segments(
    units: DataFrame, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Run k-means on standardised features and return each unit's ``segment`` and ``squared_distance`` to its centroid."""
    features = materialize(units.select("taxid", *alias_columns(**FEATURES)))
    scaled = _standardise_features(features)
    if not scaled:
        return features.select(
            "taxid", *alias_columns(segment="0", squared_distance="0D")
        )

    vectors = with_columns(
        features, **scaled, features=array_to_vector(array(*scaled.values()))
    )
    model = KMeans(
        k=n_segments, seed=seed, maxIter=12, tol=1e-2, predictionCol="segment"
    ).fit(vectors)
    assigned = model.transform(vectors)

    # The fitted centroids lag one iteration behind the assignments, so recompute them (one row per segment).
    centroids = assigned.groupBy("segment").agg(
        *alias_columns(**{f"mean_{name}": f"avg({name})" for name in scaled})
    )
    distance = alias_columns(
        squared_distance=" + ".join(f"pow({name} - mean_{name}, 2)" for name in scaled)
    )
    return assigned.join(broadcast(centroids), "segment").select(
        "taxid", "segment", *distance
    )


def _standardise_features(df: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each non-constant feature, using the population standard deviation."""
    aggregations = {
        name: f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in FEATURES
    }
    stats = df.agg(*alias_columns(**aggregations)).first().asDict()
    return {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in stats.items()
        if has_variance
    }
