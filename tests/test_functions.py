"""Tests for row-level expressions using hand-written inputs."""

import math
import random

import numpy as np
import pytest

from larder.functions import keywords, numbers
from larder.functions.sql import literal, quoted
from larder.operators.foods import get_restaurant_foods, with_cooking_method
from larder.operators.measurements import with_derived_metrics
from larder.sources.small_tables import create_local_df
from tests import plain_csv
from tests.helpers import assert_same_rows
from tests.odd_rows import EDGE_CASE_NUMBERS


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash", "${x}", "é\n", 3, -2.5e-300, math.inf, None, ["a", "b"]],
)
def test_sql_literals_round_trip(spark, value):
    assert (
        spark.range(1)
        .selectExpr(f"{literal(value)} AS {quoted('odd`name.')}")
        .first()[0]
        == value
    )


def test_number_parsing_matches_reference_parser(spark):
    rng = random.Random(1)
    random_strings = (
        "".join(rng.choices("0129.eE+- df", k=rng.randint(1, 6))) for _ in range(3000)
    )
    texts = [None, *EDGE_CASE_NUMBERS, *random_strings]
    parsed = [plain_csv.parse_number(text) for text in texts]
    finite = [None if value in (math.inf, -math.inf) else value for value in parsed]
    assert evaluate(spark, numbers.number_or_infinity("x"), texts) == parsed
    assert evaluate(spark, numbers.finite_number("x"), texts) == finite
    assert evaluate(spark, numbers.whole_number("x"), texts) == [
        plain_csv.whole(text) for text in texts
    ]


def test_round_half_even_matches_numpy(spark):
    values = [1.015, 0.125, 0.375, 2.675, -0.125, 1e15 + 0.5]
    assert (
        evaluate(spark, numbers.round_half_even("x", 2), values, "double")
        == np.round(values, 2).tolist()
    )


def test_all_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.all_finite(["x"]), values, "double") == [
        True,
        True,
        None,
        False,
        False,
        False,
    ]


def test_restaurant_rule_and_cooking_method(spark):
    cases = [
        (None, "survey_fndds_food", None, None, "unknown"),
        ("Chicken, fried", "sr_legacy_food", None, "dish", "fried"),
        ("Potato, baked and fried", None, None, "dish", "fried"),
        ("Strawberry pie, baked", "survey_fndds_food", None, None, "baked"),
        ("Egg, cooked, poached", "sr_legacy_food", None, "dish", "prepared"),
        ("Spinach, SAUTÉED", "sr_legacy_food", None, "dish", "sauteed"),
        ("Entre\u0301e", "sr_legacy_food", None, None, "unknown"),
        ("Oatmeal", "foundation_food", None, "dish", "unknown"),
        ("Milk, whole", "SURVEY (FNDDS)", None, "survey", "unknown"),
        ("Milk, whole", "foundation_food", None, None, "unknown"),
        ("Dipping sauce", "branded_food", "KFC Corporation", "chain", "unknown"),
        ("P.F. Chang's dip", "branded_food", None, "chain", "unknown"),
        ("PxFx Chang's dip", "branded_food", None, None, "unknown"),
        ("Dipping sauce", "sr_legacy_food", "KFC Corporation", None, "unknown"),
        ("Fresh fruit salad", "sr_legacy_food", None, "dish", "raw"),
        ("Pizza mix, unprepared", "branded_food", None, None, "prepared"),
        ("x" * 50_000 + "\nsoup", None, None, "dish", "unknown"),
    ]
    schema = "fdc_id bigint, description string, data_type string, brand_owner string"
    foods_df = create_local_df(
        spark, ((n, *case[:3]) for n, case in enumerate(cases)), schema
    )
    brands_df = foods_df.selectExpr(
        "fdc_id", "brand_owner", "'KFC' AS brand_name", "'' AS branded_food_category"
    )
    restaurant_df = get_restaurant_foods(foods_df.drop("brand_owner"), brands_df)
    assert_same_rows(
        restaurant_df.select("fdc_id", "reason"),
        [(n, case[3]) for n, case in enumerate(cases) if case[3]],
    )
    assert_same_rows(
        with_cooking_method(foods_df).select("fdc_id", "cooking_method"),
        enumerate(case[4] for case in cases),
    )


def test_nutrient_names_map_to_standard_nutrients(spark):
    expected = {
        "Energy": "calories",
        "Calories from saturated fat": "calories",
        "Total lipid (fat)": "fat",
        "Fatty acids, total saturated": "saturated_fat",
        "Monounsaturated fat": "saturated_fat",
        "Fatty acids, total trans-monoenoic": "trans_fat",
        "Fiber, total dietary": "fiber",
        "Sugars, total": "sugar",
        "IRON, Fe": "iron",
        "Added iron": None,
        " Sodium": None,
        "Reduced\nascorbic acid": "vitamin_c",
        "Water": None,
        None: None,
    }
    assert evaluate(spark, keywords.categorize_nutrient("x"), list(expected)) == list(
        expected.values()
    )


def test_derived_metrics_handle_nulls_and_zero_calories(spark):
    nutrients_df = create_local_df(
        spark,
        [
            (None, 10.0, 5.0, 20.0, 2.0),
            (200.0, 10.0, None, None, None),
            (200.0, None, None, None, 3.0),
            (0.0, 1.0, 0.0, 0.0, 0.0),
        ],
        "calories double, protein double, fat double, carbohydrate double, fiber double",
    )
    assert_same_rows(
        with_derived_metrics(nutrients_df).drop(*nutrients_df.columns),
        [
            (165.0, 165.0, 24.2, 27.3, 48.5, 6.06, 1.21),
            (40.0, 200.0, 20.0, 0.0, 0.0, 5.0, None),
            (4.0, 0.0, None, None, None, None, None),
        ],
    )
