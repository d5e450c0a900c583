"""Queries over the nine source tables: the nutrition pipeline, its stages and its audits."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import audits, foods, measurements, portions, summaries
from larder.operators.nutrition import nutrition_table
from larder.plans import nutrition as job
from larder.sources.schemas import (
    BRAND_COLUMNS,
    DERIVED_COLUMNS,
    MACROS_COLUMNS,
    METADATA_COLUMNS,
)
from larder.sources.scratch import resolve_output_folder, staged
from larder.sources.tables import read_source, read_sources, read_table


def _read_sources(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_source(spark, data_dir, table_name) for table_name in table_names]


def build_restaurant_nutrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide nutrition table of restaurant-style foods and publish it with all projections and reports."""
    return job.build_nutrition(
        spark, data_dir, resolve_output_folder(spark, output_dir).path
    )


def build_nutrition_from_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the source tables to CSV, then build the nutrition table and its outputs from that export alone."""
    export_dir = resolve_output_folder(spark).path
    job.export_sources(spark, data_dir, export_dir)
    return job.build_nutrition(
        spark, export_dir, resolve_output_folder(spark, output_dir).path
    )


def macros_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the macronutrient projection as Parquet and CSV, and return it as read back from the CSV."""
    output_folder = resolve_output_folder(spark, output_dir)
    job.publish_projection(
        nutrition_table(read_sources(spark, data_dir)),
        MACROS_COLUMNS,
        job.MACROS_TABLE,
        output_folder,
    )
    return read_table(spark, output_folder.path_of(f"{job.MACROS_TABLE}.csv"))


def metadata_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the metadata projection as Parquet and CSV, and return it as read back from the Parquet."""
    nutrition_df = nutrition_table(read_sources(spark, data_dir))
    return job.publish_projection(
        nutrition_df,
        METADATA_COLUMNS,
        job.METADATA_TABLE,
        resolve_output_folder(spark, output_dir),
    )


def cooking_method_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the nutrition table's calories, macronutrients and sodium by cooking method."""
    nutrition_df = nutrition_table(read_sources(spark, data_dir))
    metrics_df = nutrition_df.select(
        "cooking_method", "calories_final", "protein", "fat", "carbohydrate", "sodium"
    )
    return job.publish_method_summary(
        staged(metrics_df), resolve_output_folder(spark, output_dir)
    )


def nutrient_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the unit of each standard nutrient column, taken from its first measurement."""
    tables = read_sources(spark, data_dir)
    measurement_summary = measurements.summarise_measurements(
        tables.food_nutrient, tables.nutrient
    )
    return job.publish_units(
        tables, measurement_summary, resolve_output_folder(spark, output_dir)
    )


def restaurant_food_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant-style food and brand pairs, with the filter rule that each matched."""
    restaurant_foods_df = foods.get_restaurant_foods(
        *_read_sources(spark, data_dir, "food", "branded_food")
    )
    return restaurant_foods_df.select(
        "fdc_id", "data_type", "description", *BRAND_COLUMNS, "reason"
    )


def food_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restaurant-style foods by data type and by cooking method."""
    return summaries.breakdowns(
        foods.with_cooking_method(restaurant_food_filter(spark, data_dir))
    )


def ready_dish_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cooked-food and dish keywords from each food's description."""
    return foods.extract_dish_keywords(read_source(spark, data_dir, "food"))


def chain_brand_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the restaurant chain keywords from each branded food's description and brand owner."""
    return foods.extract_chain_keywords(
        *_read_sources(spark, data_dir, "food", "branded_food")
    )


def cooking_method_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each food with the cooking method inferred from its description."""
    return foods.with_cooking_method(read_source(spark, data_dir, "food")).select(
        "fdc_id", "cooking_method"
    )


def food_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each food's category name and dietary survey (WWEIA) category."""
    tables = _read_sources(
        spark,
        data_dir,
        "food",
        "food_category",
        "survey_fndds_food",
        "wweia_food_category",
    )
    return foods.with_categories(*tables).select(
        "fdc_id", "food_category_id", "category_name", "wweia_food_category_description"
    )


def nutrient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nutrient with its standard category and measurement count."""
    return measurements.count_measurements(
        *_read_sources(spark, data_dir, "food_nutrient", "nutrient")
    )


def core_nutrient_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard nutrient measurements of restaurant-style foods, with numeric amounts."""
    food_df, branded_df, measurements_df, nutrient_df = _read_sources(
        spark, data_dir, "food", "branded_food", "food_nutrient", "nutrient"
    )
    filtered_df = foods.filter_by_restaurant_foods(
        measurements.filter_standard_measurements(measurements_df, nutrient_df),
        food_df,
        branded_df,
    )
    return filtered_df.join(
        measurements.filter_standard_nutrients(nutrient_df), "nutrient_id"
    ).select("id", "fdc_id", "nutrient_id", "nutrient_category", "unit_name", "amount")


def nutrient_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot measurements to one row per food, taking the first amount of each of the sixteen standard nutrients."""
    return measurements.pivot_nutrients(
        *_read_sources(spark, data_dir, "food_nutrient", "nutrient")
    )


def derived_nutrition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calories, macronutrient percentages and nutrient densities for foods with at least one macronutrient."""
    return measurements.with_derived_metrics(
        nutrient_wide_table(spark, data_dir)
    ).select("fdc_id", *DERIVED_COLUMNS)


def nutrient_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units in each pivoted nutrient column and count the foods with conflicting measurements."""
    return measurements.find_unit_conflicts(
        *_read_sources(spark, data_dir, "food_nutrient", "nutrient")
    )


def estimate_nutrient_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nutrient's approximate median amount, along with its exact count, mean and range."""
    return measurements.compute_amount_statistics(
        read_source(spark, data_dir, "food_nutrient")
    )


def estimate_foods_per_nutrient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of foods measured for each nutrient."""
    return measurements.estimate_distinct_foods(
        read_source(spark, data_dir, "food_nutrient")
    )


def portion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food's serving weight statistics and first three portion descriptions."""
    return portions.summarise_portions(read_source(spark, data_dir, "food_portion"))


def portion_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portions of restaurant-style foods, with unit names and numeric weights."""
    food_df, branded_df, portion_df, unit_df = _read_sources(
        spark, data_dir, "food", "branded_food", "food_portion", "measure_unit"
    )
    return portions.with_unit_names(
        foods.filter_by_restaurant_foods(portion_df, food_df, branded_df), unit_df
    ).select(
        "id",
        "fdc_id",
        "measure_unit_id",
        "unit_name",
        "gram_weight",
        "portion_description",
    )


def build_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output rows of each join and filter in the nutrition pipeline."""
    return audits.stage_audit(read_sources(spark, data_dir))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and duplicate join keys in each table joined to the food table."""
    side_tables = {
        table_name: read_source(spark, data_dir, table_name)
        for table_name in audits.SIDE_TABLES
    }
    return audits.key_audit(read_source(spark, data_dir, "food"), side_tables)
