"""Check the vocabulary against expected keywords defined independently of the library.

The queries and their reference SQL share one vocabulary, so comparing them cannot catch a missing or misspelt keyword.
"""

import re

import pytest

from larder.functions import vocabulary

# Keywords for excluded (non-dish) descriptions, dishes and restaurant chains.
EXCLUDED = """
    baby food; baking powder; baking soda; gelatin; infant formula; oil, pure; protein powder; raw; salt, table;
    shake mix; supplement; uncooked; unprepared; vinegar, pure; vitamin; water, bottled; water, tap; yeast
"""
DISHES = """
    baked; bisque; blanched; boiled; braised; broiled; burger; burrito; casserole; chicken nugget; chicken tender;
    chili; chimichanga; chow mein; chowder; coleslaw; combo; cooked; curry; dim sum; dumpling; egg roll; enchilada;
    entree; entrée; fajita; fettuccine; french toast; fried; fries; grilled; gumbo; gyro; hash brown; heated;
    hoagie; hot dog; kabob; katsu; kebab; lasagna; linguine; lo mein; meal; meatball; meatloaf; microwaved; nachos;
    noodle bowl; omelet; onion ring; pad thai; pancake; panini; pasta; pizza; platter; poached; poke bowl; pot pie;
    prepared; quesadilla; quiche; ravioli; rice bowl; roasted; salad; sandwich; sauteed; sautéed; scrambled;
    shawarma; simmered; soup; spaghetti; spring roll; steamed; stew; sub; taco; tater tot; tempura; teriyaki;
    toasted; waffle; wrap
"""
CHAINS = """
    applebee's; arby's; buffalo wild wings; burger king; carl's jr; cheesecake factory; chick-fil-a; chili's;
    chipotle; dairy queen; domino's; dominos; five guys; hardee's; jack in the box; kfc; little caesars; mcdonald's;
    mcdonalds; olive garden; outback; p.f. chang's; panda express; panera; papa john's; pizza hut; red lobster;
    shake shack; sonic; subway; taco bell; wendy's; wendys; whataburger; wingstop
"""

# Labels in order of precedence, each with its matching phrases; ^ anchors a phrase to the start of the text.
METHODS = """
    fried (fried), grilled (grill; barbecued; bbq), baked (bake), roasted (roast), boiled (boil), steamed (steam),
    stewed (stew; braise), prepared (prepared; cooked; ready-to-eat; ready to eat), sauteed (saute; sauté),
    broiled (broil), poached (poach), microwaved (microwave), toasted (toast), raw (raw; fresh)
"""
NUTRIENTS = """
    calories (energy; calori), protein (protein), fat (total lipid; fat, total),
    saturated_fat (fatty acids, total saturated; saturated fat), trans_fat (fatty acids, total trans; trans fat),
    carbohydrate (carbohydrate), fiber (fiber, total dietary; dietary fiber), sugar (sugars, total; total sugars),
    sodium (^sodium), calcium (^calcium), iron (^iron), potassium (^potassium), cholesterol (cholesterol),
    vitamin_c (vitamin c; ascorbic acid), vitamin_a (vitamin a), vitamin_d (vitamin d)
"""


def parse_phrases(text):
    return sorted(phrase.strip() for phrase in text.split(";"))


def parse_labels(text):
    return [
        (label, parse_phrases(phrases))
        for label, phrases in re.findall(r"(\w+) \((.*?)\)", text)
    ]


@pytest.mark.parametrize(
    "keywords, agreed",
    [
        (vocabulary.EXCLUDED_KEYWORDS, EXCLUDED),
        (vocabulary.SURVEY_TYPE_KEYWORDS, "survey; fndds"),
        (vocabulary.DISH_KEYWORDS, DISHES),
        (vocabulary.CHAIN_KEYWORDS, CHAINS),
    ],
    ids=["excluded", "survey", "dishes", "chains"],
)
def test_food_keywords_match_expected(keywords, agreed):
    assert sorted(keywords) == parse_phrases(agreed)


def test_cooking_methods_match_expected_phrases_and_precedence():
    assert [
        (method, sorted(phrases))
        for method, phrases in vocabulary.COOKING_METHODS.items()
    ] == parse_labels(METHODS)


def test_nutrients_match_expected_patterns_and_precedence():
    expected = [
        (nutrient, {f"%{phrase}%".removeprefix("%^") for phrase in phrases})
        for nutrient, phrases in parse_labels(NUTRIENTS)
    ]
    assert [
        (nutrient, set(patterns))
        for nutrient, patterns in vocabulary.NUTRIENT_PATTERNS.items()
    ] == expected
