"""Compare every query expressible in SQL with its reference SQL, on both typical and dirty data."""

import pytest

from larder.queries import (
    advice,
    advice_sql,
    clustering,
    clustering_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    nutrition,
    nutrition_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql, run_concurrently

REFERENCE_SQL_BY_QUERY = {
    nutrition.build_restaurant_nutrition: nutrition_sql.NUTRITION_TABLE,
    nutrition.macros_export: nutrition_sql.MACROS_AS_READ_FROM_CSV,
    nutrition.metadata_export: nutrition_sql.METADATA,
    nutrition.cooking_method_summary: nutrition_sql.COOKING_METHOD_SUMMARY,
    nutrition.nutrient_units: nutrition_sql.NUTRIENT_UNITS,
    nutrition.restaurant_food_filter: nutrition_sql.RESTAURANT_FOODS,
    nutrition.food_breakdowns: nutrition_sql.FOOD_BREAKDOWNS,
    nutrition.ready_dish_keywords: nutrition_sql.DISH_KEYWORDS,
    nutrition.chain_brand_keywords: nutrition_sql.CHAIN_KEYWORDS,
    nutrition.cooking_method_labels: nutrition_sql.COOKING_METHOD_LABELS,
    nutrition.food_category_lookup: nutrition_sql.FOOD_CATEGORIES,
    nutrition.nutrient_categories: nutrition_sql.NUTRIENT_CATEGORIES,
    nutrition.core_nutrient_facts: nutrition_sql.CORE_NUTRIENT_FACTS,
    nutrition.nutrient_wide_table: nutrition_sql.WIDE_NUTRIENTS,
    nutrition.derived_nutrition_metrics: nutrition_sql.DERIVED_METRICS,
    nutrition.nutrient_unit_conflicts: nutrition_sql.UNIT_CONFLICTS,
    nutrition.portion_summary: nutrition_sql.PORTION_SUMMARY,
    nutrition.portion_units: nutrition_sql.PORTION_UNITS,
    nutrition.build_row_audit: nutrition_sql.ROWS_PER_STAGE,
    nutrition.join_key_audit: nutrition_sql.KEY_AUDIT,
    features.top_food_categories: features_sql.TOP_CATEGORIES,
    features.nutrient_coverage: features_sql.NUTRIENT_COVERAGE,
    features.calorie_statistics: features_sql.CALORIE_STATISTICS,
    features.class_balance: features_sql.CLASS_BALANCE,
    features.sequential_outlier_filter: features_sql.FOODS_WITHOUT_OUTLIERS,
    features.outlier_bounds_by_round: features_sql.OUTLIER_BOUNDS,
    features.standardize_features: features_sql.STANDARDISED_FEATURES,
    clustering.cluster_profiles: clustering_sql.CLUSTER_PROFILES,
    clustering.cluster_names: clustering_sql.CLUSTER_NAMES,
    clustering.cluster_radar_profile: clustering_sql.RADAR_PROFILE,
    clustering.cluster_method_mix: clustering_sql.METHOD_MIX,
    clustering.cluster_quality_scores: clustering_sql.QUALITY_SCORES,
    clustering.assign_new_foods: clustering_sql.NEAREST_CLUSTERS,
    scores.validation_metrics_summary: scores_sql.METRICS_SUMMARY,
    scores.per_class_report: scores_sql.CLASS_REPORT,
    scores.confusion_matrix: scores_sql.CONFUSION_MATRIX,
    scores.misclassified_pairs: scores_sql.MISCLASSIFIED_PAIRS,
    scores.top_error_patterns: scores_sql.ERROR_PATTERNS,
    scores.confidence_statistics: scores_sql.CONFIDENCE_STATISTICS,
    scores.confidence_histograms: scores_sql.CONFIDENCE_HISTOGRAMS,
    scores.low_confidence_predictions: scores_sql.LOW_CONFIDENCE,
    scores.model_leaderboard: scores_sql.LEADERBOARD,
    scores.roc_curves: scores_sql.ROC_CURVES,
    scores.suspect_logged_labels: scores_sql.SUSPECT_LABELS,
    advice.recommend_foods: advice_sql.RECOMMENDATIONS,
    deliveries.unpack_delivered_files: deliveries_sql.UNPACKED_FILES,
    streams.stream_restaurant_foods: streams_sql.PUBLISHED_RESTAURANT_FOODS,
    streams.stream_nutrient_upsert: streams_sql.FIRST_MEASUREMENTS,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
}


@pytest.fixture(scope="module")
def comparisons(spark, any_data):
    return run_concurrently(
        REFERENCE_SQL_BY_QUERY,
        lambda q: assert_matches_sql(
            q(spark, any_data), REFERENCE_SQL_BY_QUERY[q], any_data
        ),
    )


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
