"""Schemas of the tables that Larder reads and publishes."""

from larder.functions.vocabulary import NUTRIENT_PATTERNS

LABEL_COLUMN = "nutritional_cluster"

# The sixteen standard nutrient columns of the nutrition table.
NUTRIENTS = tuple(sorted(NUTRIENT_PATTERNS))

# Nutrients (per 100 g) used as features for clustering and classification.
FEATURE_COLUMNS = (
    "calories_final",
    "protein",
    "fat",
    "carbohydrate",
    "fiber",
    "sugar",
    "sodium",
    "cholesterol",
    "saturated_fat",
    "calcium",
    "iron",
    "potassium",
)

# Nutrients included in the macros projection and the coverage report.
MAIN_NUTRIENTS = FEATURE_COLUMNS[:8]

# The nine source tables and the columns that a supplier is expected to send.
SOURCE_COLUMNS = {
    "food": (
        "fdc_id",
        "data_type",
        "description",
        "food_category_id",
        "publication_date",
    ),
    "food_nutrient": ("fdc_id", "nutrient_id", "amount"),
    "nutrient": ("id", "name", "unit_name"),
    "food_category": ("id", "description"),
    "food_portion": ("fdc_id", "measure_unit_id", "gram_weight", "portion_description"),
    "measure_unit": ("id", "name"),
    "survey_fndds_food": ("fdc_id", "food_code", "wweia_category_code"),
    "wweia_food_category": ("wweia_food_category", "wweia_food_category_description"),
    "branded_food": (
        "fdc_id",
        "brand_owner",
        "brand_name",
        "subbrand_name",
        "gtin_upc",
        "ingredients",
        "branded_food_category",
    ),
}
REQUIRED_TABLES = ("food", "food_nutrient", "nutrient")

# Tables where the first row takes precedence; an ``id`` column holds the source order.
ORDERED_TABLES = ("food_nutrient", "food_portion")

# ID and quantity columns of the source tables.
ID_COLUMNS = (
    "id",
    "fdc_id",
    "nutrient_id",
    "food_category_id",
    "measure_unit_id",
    "wweia_category_code",
    "wweia_food_category",
)
QUANTITY_COLUMNS = ("amount", "gram_weight")

# Parquet schemas of the tables in a data folder. Some numeric columns are stored as strings.
STORED_SCHEMAS = {
    "food": "fdc_id bigint, data_type string, description string, food_category_id string, publication_date string",
    "food_nutrient": "id bigint, fdc_id bigint, nutrient_id bigint, amount string",
    "nutrient": "id bigint, name string, unit_name string",
    "food_category": "id string, description string",
    "food_portion": "id bigint, fdc_id bigint, measure_unit_id bigint, gram_weight string, portion_description string",
    "measure_unit": "id bigint, name string",
    "survey_fndds_food": "fdc_id bigint, food_code string, wweia_category_code bigint",
    "wweia_food_category": "wweia_food_category bigint, wweia_food_category_description string",
    "branded_food": (
        "fdc_id bigint, brand_owner string, brand_name string, subbrand_name string, gtin_upc string, "
        "ingredients string, branded_food_category string"
    ),
    "delivered_file": "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz, file_bytes binary",
    "labelled_food": (
        "fdc_id bigint, description string, data_type string, category_name string, nutritional_cluster int, "
        + ", ".join(f"{feature} double" for feature in FEATURE_COLUMNS)
    ),
    "score_log": (
        "score_id bigint, scored_at timestamp_ntz, model_name string, fdc_id bigint, description string, "
        "data_split string, nutritional_cluster int, probabilities array<double>"
    ),
}

BRAND_COLUMNS = ("brand_owner", "brand_name", "branded_food_category")
DERIVED_COLUMNS = (
    "calculated_calories",
    "calories_final",
    "protein_pct",
    "fat_pct",
    "carb_pct",
    "protein_per_100cal",
    "fiber_per_100cal",
)

# Column types of the nutrition table, in column order.
NUTRITION_TYPES = {
    "fdc_id": "bigint",
    "data_type": "string",
    "description": "string",
    "food_category_id": "bigint",
    "publication_date": "string",
    "cooking_method": "string",
    **dict.fromkeys(BRAND_COLUMNS, "string"),
    "category_name": "string",
    **dict.fromkeys(NUTRIENTS, "double"),
    "serving_size_g_mean": "double",
    "serving_size_g_min": "double",
    "serving_size_g_max": "double",
    "portion_count": "bigint",
    "portion_descriptions": "string",
    "wweia_food_category_description": "string",
    **dict.fromkeys(DERIVED_COLUMNS, "double"),
}

# Types of all columns in the tables passed between jobs; CSV copies are read with these types.
PUBLISHED_TYPES = {**NUTRITION_TYPES, LABEL_COLUMN: "int", "cluster_name": "string"}

# The two published projections of the nutrition table.
MACROS_COLUMNS = (
    "fdc_id",
    "description",
    "data_type",
    "cooking_method",
    "category_name",
    *MAIN_NUTRIENTS,
    "protein_pct",
    "fat_pct",
    "carb_pct",
    "serving_size_g_mean",
    "portion_descriptions",
)
METADATA_COLUMNS = (
    "fdc_id",
    "description",
    "data_type",
    "cooking_method",
    "category_name",
    "publication_date",
    "portion_descriptions",
    *BRAND_COLUMNS,
    "wweia_food_category_description",
)
