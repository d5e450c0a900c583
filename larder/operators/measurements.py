"""Pivot long-format nutrient measurements to one row per food, and compute measurement statistics.

Measurements have ``id`` (source order), ``fdc_id``, ``nutrient_id`` and a finite or null ``amount``.
They are by far the largest table and can be heavily skewed towards a single food, so every operator
here aggregates them map-side before shuffling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.keywords import categorize_nutrient
from larder.functions.numbers import round_half_even
from larder.functions.sql import literal, aliased_columns
from larder.operators.joins import dictionary_join
from larder.sources.schemas import NUTRIENTS

# Energy in kcal per gram of each macronutrient.
KCAL_PER_GRAM = {"protein": 4, "fat": 9, "carbohydrate": 4}

_ENERGY_SHARES = {
    "protein_pct": "protein",
    "fat_pct": "fat",
    "carb_pct": "carbohydrate",
}
_DENSITIES = {"protein_per_100cal": "protein", "fiber_per_100cal": "fiber"}

_MEDIAN_SKETCH_ACCURACY = 1_000
_DISTINCT_SKETCH_BITS = 14


def categorise_nutrients(nutrient: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the nutrient dictionary keyed by ``nutrient_id``, with each name's standard category or null."""
    category_expr = categorize_nutrient("name")
    return nutrient.selectExpr(
        *scope,
        "id AS nutrient_id",
        "name",
        "unit_name",
        f"{category_expr} AS nutrient_category",
    )


def filter_standard_nutrients(
    nutrient: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the dictionary entries that map to a standard nutrient."""
    return (
        categorise_nutrients(nutrient, scope)
        .where("nutrient_category IS NOT NULL")
        .drop("name")
    )


def filter_standard_measurements(
    measurements: DataFrame, nutrient: DataFrame
) -> DataFrame:
    """Keep the measurements of standard nutrients. No columns are added, so rows stay narrow for shuffling."""
    return measurements.join(
        filter_standard_nutrients(nutrient), "nutrient_id", "left_semi"
    )


def summarise_measurements(
    measurements: DataFrame, nutrient: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate measurements to one row per food, with everything the nutrition build needs from them.

    Each row holds the first amount of each standard nutrient, its first measurement with a unit (``firsts``), and the
    total (``measurements``) and ``standard`` counts. Categories are encoded as a bitmask so that everything comes from
    one numeric hash aggregate, from which Spark prunes unused columns; ``pivot`` would shuffle twice.
    """
    bit = f"shiftleft(1, int(array_position({literal(NUTRIENTS)}, nutrient_category)) - 1)"
    category_aggs = aliased_columns(
        means=f"bit_or({bit})",
        has_unit=f"bit_or(IF(unit_name IS NULL, 0, {bit}))",
        standard="count(*)",
    )
    join_keys = [*scope, "nutrient_id"]
    nutrient_lookup = (
        filter_standard_nutrients(nutrient, scope)
        .groupBy(join_keys)
        .agg(*category_aggs)
    )
    amount_exprs = {
        name: f"min_by(amount, id) FILTER (WHERE means & {1 << index} > 0 AND amount IS NOT NULL)"
        for index, name in enumerate(NUTRIENTS)
    }
    unit_filters = (
        f"FILTER (WHERE has_unit & {1 << index} > 0)" for index in range(len(NUTRIENTS))
    )
    first_exprs = (
        f"struct(min(id) {clause} AS id, min_by(nutrient_id, id) {clause} AS nutrient_id)"
        for clause in unit_filters
    )
    coverage_aggs = aliased_columns(
        measurements="count(*)", standard="sum(standard)", measured="bit_or(means)"
    )
    return (
        dictionary_join(measurements, nutrient_lookup, join_keys, "left")
        .groupBy(*scope, "fdc_id")
        .agg(
            *aliased_columns(**amount_exprs, firsts=f"array({', '.join(first_exprs)})"),
            *coverage_aggs,
        )
    )


def get_first_amounts(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the sixteen nutrient amounts from a measurement summary, for foods with a usable measurement."""
    wide_df = summary.where("fdc_id IS NOT NULL").select(*scope, "fdc_id", *NUTRIENTS)
    return wide_df.dropna(how="all", subset=list(NUTRIENTS))


def pivot_nutrients(measurements: DataFrame, nutrient: DataFrame) -> DataFrame:
    """Pivot to one row per food with a usable measurement, taking the first amount of each standard nutrient."""
    return get_first_amounts(summarise_measurements(measurements, nutrient))


def with_derived_metrics(wide_df: DataFrame) -> DataFrame:
    """Keep the foods with at least one macronutrient, and add calories, energy shares and densities.

    Reported calories take precedence over calculated ones. Shares and densities are null at zero calories.
    """
    energy_exprs = {
        name: f"coalesce({name}, 0) * {kcal}" for name, kcal in KCAL_PER_GRAM.items()
    }
    share_exprs = {
        column: round_half_even(
            f"try_divide({energy_exprs[nutrient]}, calories_final) * 100", 1
        )
        for column, nutrient in _ENERGY_SHARES.items()
    }
    density_exprs = {
        column: round_half_even(f"try_divide({nutrient}, calories_final / 100)", 2)
        for column, nutrient in _DENSITIES.items()
    }
    return (
        wide_df.dropna(how="all", subset=list(KCAL_PER_GRAM))
        .selectExpr("*", f"{' + '.join(energy_exprs.values())} AS calculated_calories")
        .selectExpr("*", "coalesce(calories, calculated_calories) AS calories_final")
        .select("*", *aliased_columns(**share_exprs, **density_exprs))
    )


def get_first_units(
    summary: DataFrame, nutrient: DataFrame, food_ids: DataFrame
) -> DataFrame:
    """Return the first non-null ``unit`` of each standard ``nutrient`` in the given foods' measurement summary."""
    units = filter_standard_nutrients(nutrient).selectExpr(
        "nutrient_category AS nutrient", "nutrient_id", "unit_name"
    )
    return (
        summary.join(food_ids, "fdc_id", "left_semi")
        .selectExpr("measured", "posexplode(firsts) AS (slot, first)")
        .where("bit_get(measured, slot) = 1")
        .groupBy(*aliased_columns(nutrient=f"{literal(NUTRIENTS)}[slot]"))
        .agg(*aliased_columns(nutrient_id="min_by(first.nutrient_id, first.id)"))
        .join(units, ["nutrient", "nutrient_id"], "left")
        .groupBy("nutrient")
        .agg(*aliased_columns(unit="min(unit_name)"))
    )


def find_unit_conflicts(measurements: DataFrame, nutrient: DataFrame) -> DataFrame:
    """Report the units selected for each pivoted column, and count the foods with conflicting amounts or units."""
    # Encode each unit as the lowest nutrient id that uses it, so the large aggregation stays a hash aggregate.
    units = (
        filter_standard_nutrients(nutrient)
        .selectExpr("*", "coalesce(unit_name, 'unknown') AS unit")
        .selectExpr("*", "min(nutrient_id) OVER (PARTITION BY unit) AS unit_id")
    )
    amount_filter = "FILTER (WHERE amount IS NOT NULL)"
    conflict_flags = (
        measurements.where("fdc_id IS NOT NULL")
        .join(units, "nutrient_id")
        .groupBy("fdc_id", "nutrient_category")
        .agg(
            *aliased_columns(
                unit_id=f"min_by(unit_id, id) {amount_filter}",
                other_amount="min(amount) < max(amount)",
                other_unit=f"min(unit_id) {amount_filter} < max(unit_id) {amount_filter}",
            )
        )
    )
    count_aggs = aliased_columns(
        foods="count(*)",
        foods_with_other_amount="count_if(other_amount)",
        foods_with_other_unit="count_if(other_unit)",
    )
    return (
        conflict_flags.groupBy("nutrient_category", "unit_id")
        .agg(*count_aggs)
        .join(units.selectExpr("nutrient_id AS unit_id", "unit"), "unit_id")
        .select(
            "nutrient_category",
            "unit",
            "foods",
            "foods_with_other_amount",
            "foods_with_other_unit",
        )
    )


def count_measurements(measurements: DataFrame, nutrient: DataFrame) -> DataFrame:
    """Return every dictionary entry with its standard category and its number of ``measurements``."""
    return (
        categorise_nutrients(nutrient)
        .join(measurements.groupBy("nutrient_id").count(), "nutrient_id", "left")
        .selectExpr(
            "nutrient_id",
            "name",
            "nutrient_category",
            "coalesce(count, 0) AS measurements",
        )
    )


def compute_amount_statistics(measurements: DataFrame) -> DataFrame:
    """Compute the exact count, mean and range of amounts per nutrient, and an approximate median (0.1% rank error)."""
    amount_aggs = aliased_columns(
        measurements="count(amount)",
        mean_amount="avg(amount)",
        min_amount="min(amount)",
        max_amount="max(amount)",
        median_amount=f"percentile_approx(amount, 0.5, {_MEDIAN_SKETCH_ACCURACY})",
    )
    valid_measurements = measurements.where("nutrient_id IS NOT NULL")
    return (
        valid_measurements.groupBy("nutrient_id")
        .agg(*amount_aggs)
        .where("measurements > 0")
    )


def estimate_distinct_foods(measurements: DataFrame) -> DataFrame:
    """Count each nutrient's measurements and estimate its distinct foods to within about 1%.

    A theta sketch keeps the smallest hashes, so neither duplicates nor row order affect the estimate.
    """
    estimate_expr = (
        f"theta_sketch_estimate(theta_sketch_agg(fdc_id, {_DISTINCT_SKETCH_BITS}))"
    )
    return (
        measurements.dropna(subset=["nutrient_id", "fdc_id"])
        .groupBy("nutrient_id")
        .agg(*aliased_columns(measurements="count(*)", approx_foods=estimate_expr))
    )
