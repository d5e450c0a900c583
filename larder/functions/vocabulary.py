"""Keyword lists for classifying foods and nutrients. All are matched within lowercase text."""

# Keywords for ingredients, supplements and other items that are not served as a dish.
EXCLUDED_KEYWORDS = (
    "baby food",
    "baking powder",
    "baking soda",
    "gelatin",
    "infant formula",
    "oil, pure",
    "protein powder",
    "raw",
    "salt, table",
    "shake mix",
    "supplement",
    "uncooked",
    "unprepared",
    "vinegar, pure",
    "vitamin",
    "water, bottled",
    "water, tap",
    "yeast",
)

# Data types of the dietary survey, which records foods as consumed.
SURVEY_TYPE_KEYWORDS = ("survey", "fndds")

# Keywords for cooked foods and prepared dishes.
DISH_KEYWORDS = (
    "baked",
    "bisque",
    "blanched",
    "boiled",
    "braised",
    "broiled",
    "burger",
    "burrito",
    "casserole",
    "chicken nugget",
    "chicken tender",
    "chili",
    "chimichanga",
    "chow mein",
    "chowder",
    "coleslaw",
    "combo",
    "cooked",
    "curry",
    "dim sum",
    "dumpling",
    "egg roll",
    "enchilada",
    "entree",
    "entrée",
    "fajita",
    "fettuccine",
    "french toast",
    "fried",
    "fries",
    "grilled",
    "gumbo",
    "gyro",
    "hash brown",
    "heated",
    "hoagie",
    "hot dog",
    "kabob",
    "katsu",
    "kebab",
    "lasagna",
    "linguine",
    "lo mein",
    "meal",
    "meatball",
    "meatloaf",
    "microwaved",
    "nachos",
    "noodle bowl",
    "omelet",
    "onion ring",
    "pad thai",
    "pancake",
    "panini",
    "pasta",
    "pizza",
    "platter",
    "poached",
    "poke bowl",
    "pot pie",
    "prepared",
    "quesadilla",
    "quiche",
    "ravioli",
    "rice bowl",
    "roasted",
    "salad",
    "sandwich",
    "sauteed",
    "sautéed",
    "scrambled",
    "shawarma",
    "simmered",
    "soup",
    "spaghetti",
    "spring roll",
    "steamed",
    "stew",
    "sub",
    "taco",
    "tater tot",
    "tempura",
    "teriyaki",
    "toasted",
    "waffle",
    "wrap",
)

# Restaurant chain names as they appear in a description or brand owner.
CHAIN_KEYWORDS = (
    "applebee's",
    "arby's",
    "buffalo wild wings",
    "burger king",
    "carl's jr",
    "cheesecake factory",
    "chick-fil-a",
    "chili's",
    "chipotle",
    "dairy queen",
    "domino's",
    "dominos",
    "five guys",
    "hardee's",
    "jack in the box",
    "kfc",
    "little caesars",
    "mcdonald's",
    "mcdonalds",
    "olive garden",
    "outback",
    "p.f. chang's",
    "panda express",
    "panera",
    "papa john's",
    "pizza hut",
    "red lobster",
    "shake shack",
    "sonic",
    "subway",
    "taco bell",
    "wendy's",
    "wendys",
    "whataburger",
    "wingstop",
)

# Cooking methods and their keywords, in order of precedence.
COOKING_METHODS = {
    "fried": ("fried",),
    "grilled": ("grill", "barbecued", "bbq"),
    "baked": ("bake",),
    "roasted": ("roast",),
    "boiled": ("boil",),
    "steamed": ("steam",),
    "stewed": ("stew", "braise"),
    "prepared": ("prepared", "cooked", "ready-to-eat", "ready to eat"),
    "sauteed": ("saute", "sauté"),
    "broiled": ("broil",),
    "poached": ("poach",),
    "microwaved": ("microwave",),
    "toasted": ("toast",),
    "raw": ("raw", "fresh"),
}
UNKNOWN_METHOD = "unknown"

# Standard nutrients and the LIKE patterns that match their names, in order of precedence.
NUTRIENT_PATTERNS = {
    "calories": ("%energy%", "%calori%"),
    "protein": ("%protein%",),
    "fat": ("%total lipid%", "%fat, total%"),
    "saturated_fat": ("%fatty acids, total saturated%", "%saturated fat%"),
    "trans_fat": ("%fatty acids, total trans%", "%trans fat%"),
    "carbohydrate": ("%carbohydrate%",),
    "fiber": ("%fiber, total dietary%", "%dietary fiber%"),
    "sugar": ("%sugars, total%", "%total sugars%"),
    "sodium": ("sodium%",),
    "calcium": ("calcium%",),
    "iron": ("iron%",),
    "potassium": ("potassium%",),
    "cholesterol": ("%cholesterol%",),
    "vitamin_c": ("%vitamin c%", "%ascorbic acid%"),
    "vitamin_a": ("%vitamin a%",),
    "vitamin_d": ("%vitamin d%",),
}

# Keywords that exclude a food from a diet when found in its description or ingredients.
BANNED_BY_DIET = {
    "gluten_free": ("barley", "malt", "rye", "spelt", "wheat"),
    "vegan": (
        "anchovy",
        "bacon",
        "beef",
        "butter",
        "cheddar",
        "cheese",
        "chicken",
        "cod",
        "cream",
        "crème",
        "duck",
        "egg",
        "fish",
        "gruyère",
        "halloumi",
        "honey",
        "lamb",
        "meat",
        "milk",
        "pork",
        "salami",
        "shrimp",
        "trout",
        "turkey",
        "venison",
        "whey",
    ),
}
