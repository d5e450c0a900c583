"""Filter, label and categorise foods.

``scope_keys`` lists extra join keys, such as the delivery folder, that prevent matches across databases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions import keywords, vocabulary
from larder.functions.sql import evaluate_once, aliased_columns
from larder.operators.joins import dictionary_join, fan_out_join, semi_join
from larder.sources.schemas import BRAND_COLUMNS

IS_SERVABLE = keywords.is_servable("description")
IS_BRANDED = keywords.is_branded("data_type")
FOOD_ADMISSION_EXPR = keywords.restaurant_match_reason("description", "data_type")
IS_CHAIN_OWNED = keywords.mentions_chain("brand_owner")


def with_admission(food_df: DataFrame) -> DataFrame:
    """Add ``admission``, the eligibility reason derived from a food's text columns, unless it already exists.

    A servable food is labelled 'survey' if it comes from the dietary survey, 'dish' if its description names
    a dish, and 'chain' if it is branded and mentions a restaurant chain. Other servable branded foods get
    'owner', meaning that eligibility depends on the brand owner. All remaining foods get null.
    """
    if "admission" in food_df.columns:
        return food_df
    admission_expr = f"IF({IS_SERVABLE}, coalesce({FOOD_ADMISSION_EXPR}, IF({IS_BRANDED}, 'owner', NULL)), NULL)"
    return food_df.selectExpr("*", f"{evaluate_once(admission_expr)} AS admission")


def filter_eligible_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return the food-brand pairs that qualify by ``admission`` or chain ownership, with the ``reason``."""
    reason_expr = (
        f"IF(admission = 'owner', IF({IS_CHAIN_OWNED}, 'chain', NULL), admission)"
    )
    return pairs_df.selectExpr(
        "* EXCEPT (admission)", f"{reason_expr} AS reason"
    ).where("reason IS NOT NULL")


def get_restaurant_foods(food_df: DataFrame, branded_df: DataFrame) -> DataFrame:
    """Join foods to their brand rows and keep the restaurant-style pairs, with the ``reason`` each qualifies."""
    candidates_df = with_admission(food_df).where("admission IS NOT NULL")
    return filter_eligible_pairs(
        fan_out_join(
            candidates_df, branded_df.select("fdc_id", *BRAND_COLUMNS), ["fdc_id"]
        )
    )


def get_restaurant_food_ids(food_df: DataFrame, branded_df: DataFrame) -> DataFrame:
    """Return the distinct ``fdc_id`` values of restaurant-style foods, without fanning out on brand rows."""
    chain_owned_df = (
        branded_df.where(IS_CHAIN_OWNED)
        .select("fdc_id")
        .distinct()
        .selectExpr("*", "true AS chain_owned")
    )
    return (
        with_admission(food_df)
        .where("admission IS NOT NULL")
        .groupBy("fdc_id")
        .agg(*aliased_columns(admitted="any(admission != 'owner')"))
        .join(chain_owned_df, "fdc_id", "left")
        .where("admitted OR chain_owned")
        .select("fdc_id")
    )


def filter_by_restaurant_foods(
    df: DataFrame, food_df: DataFrame, branded_df: DataFrame
) -> DataFrame:
    """Return the rows, such as measurements or portions, that belong to a restaurant-style food."""
    return semi_join(df, get_restaurant_food_ids(food_df, branded_df), ["fdc_id"])


def with_cooking_method(food_df: DataFrame) -> DataFrame:
    """Add ``cooking_method`` from keywords in the description, unless the column already exists."""
    if "cooking_method" in food_df.columns:
        return food_df
    return food_df.selectExpr("*", "lower(description) AS _text").selectExpr(
        "* EXCEPT (_text)", f"{keywords.cooking_method('_text')} AS cooking_method"
    )


def with_category_name(
    food_df: DataFrame, food_category_df: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``category_name``. A food with multiple matches gets one row per match."""
    names_df = food_category_df.selectExpr(
        *scope_keys, "id AS food_category_id", "description AS category_name"
    )
    return dictionary_join(food_df, names_df, [*scope_keys, "food_category_id"], "left")


def join_survey_categories(
    survey_food_df: DataFrame,
    survey_category_df: DataFrame,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the food id and category description for each survey row."""
    names_df = survey_category_df.selectExpr(
        *scope_keys,
        "wweia_food_category AS wweia_category_code",
        "wweia_food_category_description",
    )
    codes_df = survey_food_df.select(*scope_keys, "fdc_id", "wweia_category_code")
    return dictionary_join(
        codes_df, names_df, [*scope_keys, "wweia_category_code"], "left"
    ).drop("wweia_category_code")


def with_categories(
    food_df: DataFrame,
    food_category_df: DataFrame,
    survey_food_df: DataFrame,
    survey_category_df: DataFrame,
) -> DataFrame:
    """Add ``category_name`` and the dietary-survey category. A food with multiple matches gets one row per match."""
    survey_df = join_survey_categories(survey_food_df, survey_category_df)
    return fan_out_join(
        with_category_name(food_df, food_category_df), survey_df, ["fdc_id"]
    )


def extract_dish_keywords(food_df: DataFrame) -> DataFrame:
    """Return each food's id with an array of the cooked-food and dish ``keywords`` in its description."""
    matches = keywords.find_keywords("text", vocabulary.DISH_KEYWORDS)
    return food_df.selectExpr("fdc_id", "lower(description) AS text").selectExpr(
        "fdc_id", f"{matches} AS keywords"
    )


def extract_chain_keywords(food_df: DataFrame, branded_df: DataFrame) -> DataFrame:
    """Return one row per branded food and restaurant chain found in its description or any of its brand owners."""
    matches = keywords.find_keywords("text", vocabulary.CHAIN_KEYWORDS)
    owner_keywords_df = (
        branded_df.selectExpr("fdc_id", "lower(brand_owner) AS text")
        .selectExpr("fdc_id", f"explode({matches}) AS keyword")
        .groupBy("fdc_id")
        .agg(*aliased_columns(by_owner="collect_set(keyword)"))
    )
    return (
        food_df.where(IS_BRANDED)
        .selectExpr("fdc_id", "lower(description) AS text")
        .selectExpr("fdc_id", f"{matches} AS by_description")
        .join(owner_keywords_df, "fdc_id", "left")
        .selectExpr(
            "fdc_id", "by_description", "coalesce(by_owner, array()) AS by_owner"
        )
        .selectExpr("*", "explode(array_union(by_description, by_owner)) AS keyword")
        .selectExpr(
            "fdc_id",
            "keyword",
            "array_contains(by_description, keyword) AS in_description",
            "array_contains(by_owner, keyword) AS in_owner",
        )
    )
