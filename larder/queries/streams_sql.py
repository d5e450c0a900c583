"""DuckDB SQL for the expected contents of the streaming sinks after all input has been processed."""

from larder.queries.nutrition_sql import ELIGIBLE_PAIRS, USABLE_MEASUREMENTS
from larder.queries.scores_sql import PREDICTIONS

PUBLISHED_RESTAURANT_FOODS = f"""
    SELECT fdc_id, data_type, description, publication_date, brand_owner, cooking_method FROM ({ELIGIBLE_PAIRS})"""

FIRST_MEASUREMENTS = f"""
    SELECT fdc_id, nutrient_category, id AS measurement_id, amount FROM ({USABLE_MEASUREMENTS})
    QUALIFY row_number() OVER (PARTITION BY fdc_id, nutrient_category ORDER BY id) = 1"""

DAILY_ACCURACY = f"""
    SELECT model_name, scored_at::DATE AS score_date, count(*) AS predictions, count(*) FILTER (is_correct) AS correct,
           count(*) FILTER (confidence < 0.5) AS low_confidence, avg(is_correct::INT) AS accuracy,
           avg(confidence) AS mean_confidence
    FROM ({PREDICTIONS}) GROUP BY ALL"""
