"""DuckDB SQL for the queries that evaluate, profile and apply existing cluster labels."""

from larder.queries.features_sql import IS_COMPLETE, LABELLED_FOODS
from larder.queries.nutrition_sql import COOKING_METHOD, WIDE_WITH_METRICS
from larder.sources.schemas import FEATURE_COLUMNS

CLUSTER_PROFILES = f"""
    SELECT nutritional_cluster, {", ".join(f"avg({f}) AS {f}" for f in FEATURE_COLUMNS)}, count(*) AS count,
           100 * count(*) / sum(count(*)) OVER () AS percentage
    FROM ({LABELLED_FOODS}) GROUP BY nutritional_cluster"""


def _build_median_threshold(feature: str, multiplier: float) -> str:
    return f"(SELECT median({feature}) FROM means) * {multiplier}::DOUBLE"


CLUSTER_NAMES = f"""
    WITH means AS (SELECT nutritional_cluster, {", ".join(f"round_even({f} * 100, 0) / 100 AS {f}" for f in FEATURE_COLUMNS)}
                   FROM ({CLUSTER_PROFILES}))
    SELECT nutritional_cluster AS cluster_id, coalesce(nullif(concat_ws(' / ',
        CASE WHEN calories_final > {_build_median_threshold("calories_final", 1.4)} THEN 'Very High Calorie'
             WHEN calories_final > {_build_median_threshold("calories_final", 1.15)} THEN 'High Calorie'
             WHEN calories_final < {_build_median_threshold("calories_final", 0.6)} THEN 'Very Low Calorie'
             WHEN calories_final < {_build_median_threshold("calories_final", 0.85)} THEN 'Low Calorie' END,
        CASE WHEN protein > {_build_median_threshold("protein", 1.3)} THEN 'High Protein' END,
        CASE WHEN fat > {_build_median_threshold("fat", 1.3)} THEN 'High Fat' END,
        CASE WHEN carbohydrate > {_build_median_threshold("carbohydrate", 1.3)} THEN 'High Carb' END,
        CASE WHEN fiber > {_build_median_threshold("fiber", 1.4)} THEN 'High Fiber' END,
        CASE WHEN sugar > {_build_median_threshold("sugar", 1.4)} THEN 'High Sugar' END,
        CASE WHEN sodium > {_build_median_threshold("sodium", 1.4)} THEN 'High Sodium' END
    ), ''), 'Balanced / Moderate') AS cluster_name FROM means"""

RADAR_PROFILE = f"""
    SELECT nutritional_cluster, feature, mean,
           (mean - min(mean) OVER alike) / nullif(max(mean) OVER alike - min(mean) OVER alike, 0) AS scaled
    FROM (UNPIVOT ({CLUSTER_PROFILES}) ON {", ".join(FEATURE_COLUMNS)} INTO NAME feature VALUE mean)
    WINDOW alike AS (PARTITION BY feature)"""

METHOD_MIX = f"""
    WITH cooked AS (SELECT fdc_id, nutritional_cluster, {COOKING_METHOD} AS cooking_method FROM ({LABELLED_FOODS})),
         cells AS (SELECT nutritional_cluster,
                          unnest((SELECT list(DISTINCT cooking_method) FROM cooked)) AS cooking_method
                   FROM (SELECT DISTINCT nutritional_cluster FROM cooked))
    SELECT *, 100 * foods / sum(foods) OVER alike AS percentage,
           100 * max(foods) OVER alike / sum(foods) OVER alike AS purity_pct
    FROM (SELECT nutritional_cluster, cooking_method, count(fdc_id) AS foods
          FROM cells LEFT JOIN cooked USING (nutritional_cluster, cooking_method) GROUP BY ALL)
    WINDOW alike AS (PARTITION BY nutritional_cluster)"""

_Z_SCORE_TEMPLATE = "({0} - (SELECT avg({0}) FROM used)) / (SELECT coalesce(nullif(stddev_pop({0}), 0), 1) FROM used)"
_FEATURE_VECTOR_EXPR = f"[{', '.join(map(_Z_SCORE_TEMPLATE.format, FEATURE_COLUMNS))}]"
_CENTROID_EXPR = (
    f"[{', '.join(f'avg(point[{dim + 1}])' for dim in range(len(FEATURE_COLUMNS)))}]"
)

_CENTROID_CTES = f"""
    WITH used AS MATERIALIZED ({LABELLED_FOODS}),
         points AS MATERIALIZED (SELECT nutritional_cluster, {_FEATURE_VECTOR_EXPR} AS point FROM used),
         centres AS MATERIALIZED (
             SELECT nutritional_cluster, {_CENTROID_EXPR} AS centre FROM points GROUP BY nutritional_cluster)"""

QUALITY_SCORES = f"""{_CENTROID_CTES},
         shapes AS (SELECT nutritional_cluster, centre, count(*) AS size, avg(list_distance(point, centre)) AS spread,
                           sum(list_distance(point, centre) ** 2) AS squares
                    FROM points JOIN centres USING (nutritional_cluster) GROUP BY ALL),
         worst AS (SELECT max(coalesce((a.spread + b.spread)
                                       / nullif(list_distance(a.centre, b.centre), 0), 0)) AS ratio
                   FROM shapes AS a JOIN shapes AS b ON a.nutritional_cluster != b.nutritional_cluster
                   GROUP BY a.nutritional_cluster)
    SELECT foods, clusters, inertia,
           CASE WHEN 1 < clusters AND clusters < foods THEN
                CASE WHEN inertia = 0 THEN 1 ELSE apart / (clusters - 1) / (inertia / (foods - clusters)) END
           END AS calinski_harabasz_score,
           CASE WHEN 1 < clusters AND clusters < foods THEN (SELECT avg(ratio) FROM worst) END AS davies_bouldin_score
    FROM (SELECT coalesce(sum(size), 0)::BIGINT AS foods, count(*)::INT AS clusters,
                 coalesce(sum(squares), 0) AS inertia, sum(size * list_dot_product(centre, centre)) AS apart
          FROM shapes)"""

NEAREST_CLUSTERS = f"""{_CENTROID_CTES}
    SELECT fdc_id, c.nutritional_cluster AS nutritional_cluster, cluster_name,
           list_distance(point, c.centre) AS distance
    FROM (SELECT fdc_id, {_FEATURE_VECTOR_EXPR} AS point, unnest((SELECT list(centres) FROM centres)) AS c
          FROM ({WIDE_WITH_METRICS}) WHERE {IS_COMPLETE})
    JOIN ({CLUSTER_NAMES}) ON cluster_id = c.nutritional_cluster
    QUALIFY row_number() OVER (PARTITION BY fdc_id ORDER BY distance, cluster_id) = 1"""
