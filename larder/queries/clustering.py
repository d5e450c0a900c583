"""Queries that fit nutritional clusters and evaluate, profile and apply existing cluster labels."""

from pyspark.sql import DataFrame, SparkSession

from larder.learning import cluster_quality
from larder.learning.cluster_model import ClusterModel
from larder.learning.silhouette import silhouettes
from larder.operators import cluster_reports
from larder.operators.features import (
    Scaler,
    filter_complete_foods,
    filter_labelled_foods,
)
from larder.operators.measurements import with_derived_metrics
from larder.operators.sampling import random_draw
from larder.plans import clustering as job
from larder.queries.nutrition import nutrient_wide_table
from larder.sources.folders import Folder
from larder.sources.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from larder.sources.scratch import resolve_output_folder
from larder.sources.small_tables import create_local_df
from larder.sources.tables import read_parquet_table

_QUALITY_SCHEMA = "foods bigint, clusters int, inertia double, calinski_harabasz_score double, davies_bouldin_score double"


def read_clustered_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the foods that have a cluster label and no missing features."""
    return filter_labelled_foods(read_parquet_table(spark, data_dir, "labelled_food"))


def read_cluster_names(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Return a mapping from cluster ID to name for the existing clusters."""
    profiles_df = cluster_reports.profiles(read_clustered_foods(spark, data_dir))
    return cluster_reports.name_lookup(cluster_reports.names(profiles_df))


def load_new_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the measured foods with no missing features, as input for a saved model."""
    return filter_complete_foods(
        with_derived_metrics(nutrient_wide_table(spark, data_dir))
    )


def cluster_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recluster the foods into eight named clusters and publish the results, reports and model."""
    table_path = Folder(spark, data_dir).path_of("labelled_food.parquet")
    return job.cluster_table(
        spark, table_path, resolve_output_folder(spark, output_dir).path
    )


def cluster_foods_best_k(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recluster the foods into named clusters, using the k from 2 to 14 with the best silhouette score."""
    table_path = Folder(spark, data_dir).path_of("labelled_food.parquet")
    return job.cluster_table(
        spark,
        table_path,
        resolve_output_folder(spark, output_dir).path,
        job.ClusterSettings(None),
    )


def sweep_kmeans_k(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate k-means for every k from 2 to 14 and flag the best k for each metric."""
    foods_df, _ = job.without_outliers(
        read_parquet_table(spark, data_dir, "labelled_food")
    )
    return job.publish_sweep(foods_df, resolve_output_folder(spark, output_dir))


def refit_kmeans_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means, initialised from the existing centroids so that cluster IDs stay comparable."""
    foods_df = read_clustered_foods(spark, data_dir)
    return (
        ClusterModel.from_labels(foods_df)
        .refit(foods_df)
        .select("fdc_id", LABEL_COLUMN, "refit_cluster", "distance")
    )


def assign_new_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a model of the existing clusters, then use it to assign newly built foods."""
    output_folder = resolve_output_folder(spark, output_dir)
    ClusterModel.from_labels(read_clustered_foods(spark, data_dir)).save(output_folder)
    assigned_df = ClusterModel.load(output_folder).assign(
        load_new_foods(spark, data_dir)
    )
    return assigned_df.select("fdc_id", LABEL_COLUMN, "cluster_name", "distance")


def cluster_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the existing clustering's inertia, Calinski-Harabasz and Davies-Bouldin scores."""
    members_df, geometries = _load_cluster_members(spark, data_dir)
    rows = [
        (
            int(geometries[clustering_id].sizes.sum()),
            len(geometries[clustering_id].sizes),
            *scores,
        )
        for clustering_id, scores in cluster_quality.centre_scores(
            members_df, geometries
        ).items()
    ]
    return create_local_df(spark, rows or [(0, 0, 0.0, None, None)], _QUALITY_SCHEMA)


def compute_cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean silhouette score of the existing clustering, per cluster and overall."""
    scores_df = silhouettes(
        *_load_cluster_members(spark, data_dir), len(FEATURE_COLUMNS)
    )
    return scores_df.selectExpr(
        f"cluster AS {LABEL_COLUMN}", "foods", "cluster_silhouette", "silhouette_score"
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each cluster's size, percentage of foods and mean nutrient content."""
    return job.publish_profiles(
        read_clustered_foods(spark, data_dir),
        FEATURE_COLUMNS,
        resolve_output_folder(spark, output_dir),
    )


def cluster_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Name each cluster by comparing its nutrient means with the median across clusters."""
    profiles_df = cluster_reports.profiles(read_clustered_foods(spark, data_dir))
    return job.publish_names(profiles_df, resolve_output_folder(spark, output_dir))


def cluster_radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the clusters' nutrient means to [0, 1] for side-by-side comparison."""
    return cluster_reports.radar(
        cluster_reports.profiles(read_clustered_foods(spark, data_dir))
    )


def cluster_method_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each cluster's cooking method distribution and purity."""
    return job.publish_method_mix(
        read_clustered_foods(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def cluster_sample_foods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish up to ten sample foods per cluster, with the cluster name."""
    foods_df = cluster_reports.with_cluster_name(
        read_clustered_foods(spark, data_dir), read_cluster_names(spark, data_dir)
    )
    return job.publish_examples(foods_df, resolve_output_folder(spark, output_dir))


def _load_cluster_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[int, cluster_quality.Geometry]]:
    """Return the standardised foods with their distance to the centroid, and the geometry of their clustering."""
    foods_df = read_clustered_foods(spark, data_dir)
    members_df = foods_df.selectExpr(
        "0 AS clustering",
        f"{LABEL_COLUMN} AS cluster",
        f"{Scaler.fit(foods_df).point()} AS point",
        f"{random_draw('fdc_id', 'stand-ins')} AS draw",
    )
    geometries = cluster_quality.geometries(members_df, len(FEATURE_COLUMNS))
    return (
        cluster_quality.with_radius(members_df, geometries, len(FEATURE_COLUMNS)),
        geometries,
    )
