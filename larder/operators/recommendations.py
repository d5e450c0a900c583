"""Ranked lists of foods for each goal and diet.

Diets are screened by keywords, which is a first cut and no statement about allergens.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from larder.functions.keywords import contains_any
from larder.functions.sql import literal, aliased_columns, rows_of
from larder.functions.vocabulary import BANNED_BY_DIET
from larder.operators.ranking import with_running_totals
from larder.sources.schemas import LABEL_COLUMN
from larder.sources.scratch import staged


class Goal(NamedTuple):
    """The traits in a cluster's name, any of which admits its foods, and the column that ranks them."""

    traits: tuple[str, ...]
    score: str


GOALS = {
    "bulking": Goal(("High Calorie", "High Protein"), "protein"),
    "slimming": Goal(("Low Calorie",), "protein_per_100cal"),
}
ANY_DIET = "any"

# Pure fat has 900 kcal per 100 g, and protein cannot give more than all of a food's calories.
IS_PLAUSIBLE = (
    "calories_final > 0 AND calories_final <= 900 AND protein_pct BETWEEN 0 AND 100"
)

_DETAIL_COLUMNS = (
    "description",
    LABEL_COLUMN,
    "cluster_name",
    "calories_final",
    "protein",
)


def rank_recommendations(foods: DataFrame, branded_food: DataFrame) -> DataFrame:
    """One row per goal, diet and plausible food that both admit; ``place`` goes by score, and then by lowest id.

    ``foods`` has one row per food, with its cluster and its derived metrics. A diet other than 'any' admits a food
    only if some label lists its ingredients, and neither a label nor its description holds a banned keyword.
    There are only six lists, so a long one is numbered in ranges and not by one task.
    """
    # Staged, or the search for each food's cluster would be copied into every filter on its name.
    plausible = staged(
        foods.where(IS_PLAUSIBLE).select(
            "fdc_id", "protein_per_100cal", *_DETAIL_COLUMNS
        )
    )
    screened = plausible.join(_check_diet_compliance(branded_food), "fdc_id", "left")
    goals = rows_of(
        {
            "goal": literal(name),
            "score": goal.score,
            "serves_goal": contains_any("cluster_name", goal.traits),
        }
        for name, goal in GOALS.items()
    )
    fits = {
        diet: f"{diet} AND NOT {contains_any('lower(description)', ban)}"
        for diet, ban in BANNED_BY_DIET.items()
    }
    diets = rows_of(
        {"diet": literal(diet), "fits_diet": rule}
        for diet, rule in ({ANY_DIET: "true"} | fits).items()
    )
    admitted = (
        screened.selectExpr("*", goals)
        .where("serves_goal")
        .selectExpr("*", diets)
        .where("fits_diet")
    )
    listed = staged(
        admitted.select("goal", "diet", "fdc_id", "score", *_DETAIL_COLUMNS)
    )
    ranked = with_running_totals(
        listed, ["goal", "diet"], [desc("score"), "fdc_id"], place="1"
    )
    return ranked.select("goal", "diet", "fdc_id", "place", "score", *_DETAIL_COLUMNS)


def _check_diet_compliance(branded_food: DataFrame) -> DataFrame:
    """Per food with any ingredients, a column per diet: whether all its labels pass. No text is shuffled."""
    passes = {
        diet: f"NOT any({contains_any('lower(ingredients)', ban)})"
        for diet, ban in BANNED_BY_DIET.items()
    }
    return (
        branded_food.where("ingredients != ''")
        .groupBy("fdc_id")
        .agg(*aliased_columns(**passes))
    )
