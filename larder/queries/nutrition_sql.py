"""DuckDB reference SQL for the nutrition queries, written for clarity rather than scalability."""

from collections.abc import Iterable

from larder.functions import vocabulary
from larder.sources.schemas import (
    DERIVED_COLUMNS,
    MACROS_COLUMNS,
    METADATA_COLUMNS,
    NUTRIENTS,
    NUTRITION_TYPES,
)


def _to_string_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _to_list_literal(values: Iterable[str]) -> str:
    return f"[{', '.join(map(_to_string_literal, values))}]"


def _contains_any(column: str, keywords: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(
            f"contains(lower(coalesce({column}, '')), {_to_string_literal(keyword)})"
            for keyword in keywords
        )
        + ")"
    )


def _parse_number(column: str) -> str:
    decimal_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"TRY_CAST(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, {decimal_pattern}) AND isfinite({value}) THEN {value} END"


def _parse_id(column: str) -> str:
    value = _parse_number(column)
    return f"CASE WHEN {value} = floor({value}) AND abs({value}) < 2 ** 53 THEN TRY_CAST({value} AS BIGINT) END"


COOKING_METHOD = (
    "CASE "
    + " ".join(
        f"WHEN {_contains_any('description', keywords)} THEN '{method}'"
        for method, keywords in vocabulary.COOKING_METHODS.items()
    )
    + " ELSE 'unknown' END"
)

_NUTRIENT_CATEGORY = (
    "CASE "
    + " ".join(
        f"WHEN lower(name) LIKE '{pattern}' THEN '{category}'"
        for category, patterns in vocabulary.NUTRIENT_PATTERNS.items()
        for pattern in patterns
    )
    + " END"
)

_BRAND_PAIRS = """
    SELECT food.*, brand_owner, brand_name, branded_food_category FROM food LEFT JOIN branded_food USING (fdc_id)"""

ELIGIBLE_PAIRS = f"""
    SELECT * FROM (
        SELECT *, {COOKING_METHOD} AS cooking_method,
               CASE WHEN description IS NULL OR {_contains_any("description", vocabulary.EXCLUDED_KEYWORDS)} THEN NULL
                    WHEN {_contains_any("data_type", ["survey", "fndds"])} THEN 'survey'
                    WHEN {_contains_any("description", vocabulary.DISH_KEYWORDS)} THEN 'dish'
                    WHEN {_contains_any("data_type", ["branded"])}
                         AND ({_contains_any("description", vocabulary.CHAIN_KEYWORDS)}
                              OR {_contains_any("brand_owner", vocabulary.CHAIN_KEYWORDS)}) THEN 'chain'
               END AS reason
        FROM ({_BRAND_PAIRS}))
    WHERE reason IS NOT NULL"""

_IS_RESTAURANT_FOOD = f"fdc_id IN (SELECT fdc_id FROM ({ELIGIBLE_PAIRS}))"

RESTAURANT_FOODS = f"""
    SELECT fdc_id, data_type, description, brand_owner, brand_name, branded_food_category, reason FROM ({ELIGIBLE_PAIRS})"""

FOOD_BREAKDOWNS = f"""
    WITH kept AS ({ELIGIBLE_PAIRS})
    SELECT dimension, value, count(*) AS foods,
           row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value)::INT AS place
    FROM (SELECT 'data_type' AS dimension, data_type AS value FROM kept
          UNION ALL SELECT 'cooking_method', cooking_method FROM kept)
    WHERE value IS NOT NULL GROUP BY dimension, value"""

DISH_KEYWORDS = f"""
    SELECT fdc_id, coalesce(list(word ORDER BY word) FILTER (contains(lower(description), word)), []) AS keywords
    FROM (SELECT fdc_id, description, unnest({_to_list_literal(vocabulary.DISH_KEYWORDS)}) AS word FROM food) GROUP BY fdc_id"""

CHAIN_KEYWORDS = f"""
    SELECT fdc_id, keyword,
           coalesce(bool_or(contains(lower(description), keyword)), false) AS in_description,
           coalesce(bool_or(contains(lower(brand_owner), keyword)), false) AS in_owner
    FROM (SELECT *, unnest({_to_list_literal(vocabulary.CHAIN_KEYWORDS)}) AS keyword FROM ({_BRAND_PAIRS}))
    WHERE contains(lower(data_type), 'branded') GROUP BY fdc_id, keyword HAVING in_description OR in_owner"""

COOKING_METHOD_LABELS = f"SELECT fdc_id, {COOKING_METHOD} AS cooking_method FROM food"

_CATEGORY_JOINS = f"""
    LEFT JOIN (SELECT {_parse_id("id")} AS food_category_id, description AS category_name FROM food_category)
        USING (food_category_id)
    LEFT JOIN survey_fndds_food USING (fdc_id)
    LEFT JOIN wweia_food_category AS w ON wweia_category_code = w.wweia_food_category"""

FOOD_CATEGORIES = f"""
    SELECT fdc_id, food_category_id, category_name, wweia_food_category_description
    FROM (SELECT fdc_id, {_parse_id("food_category_id")} AS food_category_id FROM food) {_CATEGORY_JOINS}"""

NUTRIENT_CATEGORIES = f"""
    SELECT id AS nutrient_id, name, {_NUTRIENT_CATEGORY} AS nutrient_category,
           (SELECT count(*) FROM food_nutrient AS m WHERE m.nutrient_id = nutrient.id) AS measurements
    FROM nutrient"""

_STANDARD_MEASUREMENTS = f"""
    SELECT m.id, fdc_id, nutrient_id, nutrient_category, unit_name, {_parse_number("m.amount")} AS amount
    FROM food_nutrient AS m JOIN (SELECT *, {_NUTRIENT_CATEGORY} AS nutrient_category FROM nutrient) AS n
         ON nutrient_id = n.id
    WHERE nutrient_category IS NOT NULL"""

USABLE_MEASUREMENTS = f"SELECT * FROM ({_STANDARD_MEASUREMENTS}) WHERE fdc_id IS NOT NULL AND amount IS NOT NULL"

CORE_NUTRIENT_FACTS = (
    f"SELECT * FROM ({_STANDARD_MEASUREMENTS}) WHERE {_IS_RESTAURANT_FOOD}"
)

WIDE_NUTRIENTS = f"""
    SELECT fdc_id, {", ".join(f"arg_min(amount, id) FILTER (nutrient_category = '{n}') AS {n}" for n in NUTRIENTS)}
    FROM ({USABLE_MEASUREMENTS}) GROUP BY fdc_id"""

WIDE_WITH_METRICS = f"""
    SELECT *, coalesce(protein, 0) * 4 + coalesce(fat, 0) * 9 + coalesce(carbohydrate, 0) * 4 AS calculated_calories,
           coalesce(calories, calculated_calories) AS calories_final,
           round_even(coalesce(protein, 0) * 4 / nullif(calories_final, 0) * 100 * 10, 0) / 10 AS protein_pct,
           round_even(coalesce(fat, 0) * 9 / nullif(calories_final, 0) * 100 * 10, 0) / 10 AS fat_pct,
           round_even(coalesce(carbohydrate, 0) * 4 / nullif(calories_final, 0) * 100 * 10, 0) / 10 AS carb_pct,
           round_even(protein / (nullif(calories_final, 0) / 100) * 100, 0) / 100 AS protein_per_100cal,
           round_even(fiber / (nullif(calories_final, 0) / 100) * 100, 0) / 100 AS fiber_per_100cal
    FROM ({WIDE_NUTRIENTS}) WHERE coalesce(protein, fat, carbohydrate) IS NOT NULL"""

DERIVED_METRICS = (
    f"SELECT fdc_id, {', '.join(DERIVED_COLUMNS)} FROM ({WIDE_WITH_METRICS})"
)

UNIT_CONFLICTS = f"""
    SELECT nutrient_category, unit, count(*) AS foods, count(*) FILTER (amounts > 1) AS foods_with_other_amount,
           count(*) FILTER (units > 1) AS foods_with_other_unit
    FROM (SELECT nutrient_category, arg_min(coalesce(unit_name, 'unknown'), id) AS unit,
                 count(DISTINCT amount) AS amounts, count(DISTINCT coalesce(unit_name, 'unknown')) AS units
          FROM ({USABLE_MEASUREMENTS}) GROUP BY fdc_id, nutrient_category)
    GROUP BY nutrient_category, unit"""

NUTRIENT_UNITS = f"""
    SELECT nutrient_category AS nutrient, arg_min(unit_name, id) FILTER (unit_name IS NOT NULL) AS unit
    FROM ({CORE_NUTRIENT_FACTS}) GROUP BY nutrient_category"""

TYPED_AMOUNTS = f"SELECT nutrient_id, fdc_id, {_parse_number('amount')} AS amount FROM food_nutrient"

PORTION_SUMMARY = f"""
    SELECT fdc_id, serving_size_g_mean, serving_size_g_min, serving_size_g_max, portion_count,
           coalesce(listed, '') AS portion_descriptions
    FROM (SELECT fdc_id, avg(grams) AS serving_size_g_mean, min(grams) AS serving_size_g_min,
                 max(grams) AS serving_size_g_max, count(grams) AS portion_count
          FROM (SELECT fdc_id, {_parse_number("gram_weight")} AS grams FROM food_portion)
          WHERE fdc_id IS NOT NULL GROUP BY fdc_id)
    LEFT JOIN (SELECT fdc_id, string_agg(nullif(portion_description, ''), ' | ' ORDER BY first_id) AS listed
               FROM (SELECT fdc_id, portion_description, min(id) AS first_id FROM food_portion
                     WHERE portion_description IS NOT NULL GROUP BY fdc_id, portion_description
                     QUALIFY row_number() OVER (PARTITION BY fdc_id ORDER BY min(id)) <= 3)
               GROUP BY fdc_id) USING (fdc_id)"""

PORTION_UNITS = f"""
    SELECT p.id, fdc_id, measure_unit_id, u.name AS unit_name, {_parse_number("p.gram_weight")} AS gram_weight,
           portion_description
    FROM food_portion AS p LEFT JOIN measure_unit AS u ON measure_unit_id = u.id WHERE {_IS_RESTAURANT_FOOD}"""

_JOINED_FOODS = f"""
    SELECT * FROM (SELECT * REPLACE ({_parse_id("food_category_id")} AS food_category_id) FROM ({ELIGIBLE_PAIRS}))
    {_CATEGORY_JOINS}"""

NUTRITION_TABLE = f"""
    SELECT {", ".join(NUTRITION_TYPES)}
    FROM ({_JOINED_FOODS}) JOIN ({WIDE_WITH_METRICS}) USING (fdc_id) LEFT JOIN ({PORTION_SUMMARY}) USING (fdc_id)"""

MACROS_AS_READ_FROM_CSV = f"""
    SELECT {", ".join(f"nullif({c}, '') AS {c}" if NUTRITION_TYPES[c] == "string" else c for c in MACROS_COLUMNS)}
    FROM ({NUTRITION_TABLE})"""

METADATA = f"SELECT {', '.join(METADATA_COLUMNS)} FROM ({NUTRITION_TABLE})"

COOKING_METHOD_SUMMARY = f"""
    SELECT cooking_method, count(*) AS count, avg(calories_final) AS avg_calories,
           median(calories_final) AS median_calories, avg(protein) AS avg_protein_g, avg(fat) AS avg_fat_g,
           avg(carbohydrate) AS avg_carb_g, avg(sodium) AS avg_sodium_mg
    FROM ({NUTRITION_TABLE}) GROUP BY cooking_method"""

_STAGES = {
    "brand_join": ("food", "pairs"),
    "restaurant_filter": ("pairs", "kept"),
    "measurement_filter": ("food_nutrient", "kept_measurements"),
    "core_nutrients": ("kept_measurements", "core"),
    "portion_filter": ("food_portion", "kept_portions"),
    "assembly": ("kept", "assembled"),
    "quality_filter": ("assembled", "built"),
}

ROWS_PER_STAGE = f"""
    WITH pairs AS ({_BRAND_PAIRS}), kept AS ({ELIGIBLE_PAIRS}), core AS ({CORE_NUTRIENT_FACTS}),
         kept_measurements AS (SELECT * FROM food_nutrient SEMI JOIN kept USING (fdc_id)),
         kept_portions AS (SELECT * FROM food_portion SEMI JOIN kept USING (fdc_id)),
         assembled AS ({_JOINED_FOODS}), built AS ({NUTRITION_TABLE})
    """ + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, (SELECT count(*) FROM {input_table}) AS rows_in, (SELECT count(*) FROM {output_table}) AS rows_out"
    for stage, (input_table, output_table) in _STAGES.items()
)

KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
           coalesce(sum(n) FILTER (fdc_id IS NULL), 0)::BIGINT AS null_key_rows,
           (SELECT count(fdc_id) FROM {table} ANTI JOIN food USING (fdc_id)) AS orphan_rows,
           count(fdc_id) AS distinct_foods, count(fdc_id) FILTER (n > 1) AS repeated_foods,
           coalesce(max(n) FILTER (fdc_id IS NOT NULL), 0) AS max_rows_per_food,
           (SELECT count(*) FROM food ANTI JOIN {table} USING (fdc_id)) AS uncovered_foods
    FROM (SELECT fdc_id, count(*) AS n FROM {table} GROUP BY fdc_id)"""
    for table in ("food_nutrient", "food_portion", "branded_food", "survey_fndds_food")
)
