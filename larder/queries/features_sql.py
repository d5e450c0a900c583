"""DuckDB SQL for the queries that summarise and preprocess the labelled foods."""

from larder.sources.schemas import FEATURE_COLUMNS, MAIN_NUTRIENTS

IS_COMPLETE = " AND ".join(f"isfinite({feature})" for feature in FEATURE_COLUMNS)
COMPLETE_FOODS = f"SELECT * FROM labelled_food WHERE {IS_COMPLETE}"
LABELLED_FOODS = f"{COMPLETE_FOODS} AND nutritional_cluster IS NOT NULL"

TOP_CATEGORIES = """
    SELECT category_name, count(*) AS foods, row_number() OVER (ORDER BY count(*) DESC, category_name)::INT AS place
    FROM labelled_food WHERE category_name IS NOT NULL GROUP BY category_name QUALIFY place <= 15"""

NUTRIENT_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{nutrient}' AS nutrient, count(*) AS total_rows, count(*) FILTER (NOT isnan({nutrient})) AS filled_rows,
               100 * filled_rows / nullif(total_rows, 0) AS coverage_pct FROM labelled_food"""
    for nutrient in MAIN_NUTRIENTS
)

CALORIE_STATISTICS = """
    SELECT count(*) AS foods, avg(calories_final) AS mean_calories, median(calories_final) AS median_calories,
           min(calories_final) AS min_calories, max(calories_final) AS max_calories
    FROM labelled_food WHERE isfinite(calories_final)"""

CLASS_BALANCE = f"""
    SELECT *, 100 * foods / sum(foods) OVER () AS percentage,
           max(foods) OVER () / min(foods) OVER () AS imbalance_ratio, imbalance_ratio > 3 AS imbalanced
    FROM (SELECT nutritional_cluster, count(*) AS foods FROM ({LABELLED_FOODS}) GROUP BY nutritional_cluster)"""

_OUTLIER_CTES = f"WITH kept_0 AS MATERIALIZED ({COMPLETE_FOODS})" + "".join(
    f""",
    bounds_{step} AS MATERIALIZED (
        SELECT {step} AS round_no, '{feature}' AS feature, count(*) AS rows_in, avg({feature}) AS mean,
               stddev_samp({feature}) AS std, mean - 3 * std AS lower_bound, mean + 3 * std AS upper_bound
        FROM kept_{step - 1}),
    kept_{step} AS MATERIALIZED (
        SELECT * FROM kept_{step - 1}
        SEMI JOIN bounds_{step} ON std = 0 OR {feature} BETWEEN lower_bound AND upper_bound)"""
    for step, feature in enumerate(FEATURE_COLUMNS, 1)
)

FOODS_WITHOUT_OUTLIERS = f"{_OUTLIER_CTES} SELECT fdc_id, {', '.join(FEATURE_COLUMNS)} FROM kept_{len(FEATURE_COLUMNS)}"

OUTLIER_BOUNDS = _OUTLIER_CTES + " UNION ALL ".join(
    f" SELECT *, (SELECT count(*) FROM kept_{step}) AS rows_out FROM bounds_{step}"
    for step in range(1, len(FEATURE_COLUMNS) + 1)
)

_Z_SCORE_TEMPLATE = "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS z_{0}"

STANDARDISED_FEATURES = f"SELECT fdc_id, {', '.join(map(_Z_SCORE_TEMPLATE.format, FEATURE_COLUMNS))} FROM ({COMPLETE_FOODS})"
