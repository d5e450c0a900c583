"""Build a dirty copy of a data directory. All corruption and edge-case rows here are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from larder.sources.schemas import FEATURE_COLUMNS, STORED_SCHEMAS
from tests.helpers import store, read_parquet_rows

# The columns that are never null.
_NON_NULL_COLUMNS = {
    "food": ["fdc_id"],
    "survey_fndds_food": ["fdc_id"],
    "branded_food": ["fdc_id"],
    "labelled_food": ["fdc_id"],
    "wweia_food_category": ["wweia_food_category"],
    "delivered_file": ["file_id", "folder", "file_name", "arrived_at", "file_bytes"],
    "score_log": ["score_id", "scored_at", "model_name", "fdc_id"],
}
_TABLES_ALLOWING_DUPLICATES = (
    "food_nutrient",
    "food_portion",
    "survey_fndds_food",
    "branded_food",
    "score_log",
)

EDGE_CASE_NUMBERS = (
    "12.0",
    " 12 ",
    "+3",
    ".5",
    "5.",
    "007",
    "1e3",
    "-0.25",
    "1E-2",
    "0",
    "9007199254740991",
    "9007199254740992",
    "1e999",
    "",
    " ",
    ".",
    "-",
    "1e",
    "e1",
    "1 2",
    "+-1",
    "1.2.3",
    "NA",
    "NaN",
    "inf",
    "-Infinity",
    "trace",
    "<0.1",
    "1,5",
    "12 g",
    "1.0d",
    "1f",
    "0x1A",
    "0x1p3",
    "1_000",
    "12\n",
    "\t12",
    "١٢",
)

_NOON = datetime(2025, 3, 9, 12)

_NUTRIENT_CSV = b'id,name,unit_name\n1,Protein,G\n1,"Total lipid",G\n2.0,Energy,KCAL\n2,Energy,kJ\nx,Sodium,MG\n'
EDGE_CASE_DELIVERIES = {
    "repeats": {
        "food.csv": (
            'description,fdc_id,description,data_type,food_category_id\r\n\r\n"Café ""soup"",\r\nhot",1,other,NA,3\r\n'
            'Stew,1.0,,x,3e0\r\n"null",2\r\nDip 5" wide,3,,branded\r\nTaco,none\r\n"Wrap"s "x",4'
        ).encode("latin-1"),
        "food_nutrient.csv": (
            b"id,amount,nutrient_id,fdc_id\n9,inf,1,1\n8,5,1,1\n1,6,1,1\n2,0,2,1\n3,2,1, 3 \n4,1,,4\n5,1,1\n"
        ),
        "nutrient.csv": b"\xef\xbb\xbf" + _NUTRIENT_CSV,
        "food_category.csv": b"id,description\n3,Soups\n3.0,Stews\n,Nothing\n",
        "branded_food.csv": b"fdc_id,brand_owner\n3,KFC\n3,KFC\n3,Acme\n,KFC\n",
        "survey_fndds_food.csv": b"fdc_id\n1\n1\n",
        "food_portion.csv": b'fdc_id,gram_weight,portion_description\n1,10,b\n1,x,""\n1,20,a\n1,30,b\n1,,d\n1,,c\n3,1',
    },
    "cut off": {
        "food.csv": b'fdc_id,description\n1,"Soup',
        "food_nutrient.csv": b"fdc_id\n",
        "nutrient.csv": b"",
    },
    "too long": {
        "food.csv": b"fdc_id,description\n1,Soup\n",
        "food_nutrient.csv": b"fdc_id,nutrient_id,amount\n"
        + b"1,1,1\n" * 5
        + b"1,1,1,\n",
        "nutrient.csv": _NUTRIENT_CSV,
        "measure_unit.csv": b'\n\n"id,name\n1,cup\n',
    },
    "strays": {
        "notes.tsv": b'\n a\t"b\tc"\t\t a\n1,2\t"x\ny"\n""\n \n',
        "notes.txt": b'""\nNA\n',
        "only.header.csv": b"\xef\xbb\xbfa,b",
        "old/food.csv": b"fdc_id\n1\n",
        "FOOD.CSV": b"fdc_id\n1\n",
    },
    "no tables": {"readme.md": b"\xff\xfe"},
}


def write_dirty_tables(data_dir: str, output_dir: Path) -> str:
    """Copy all tables, injecting nulls, duplicates and edge-case rows."""
    rng = random.Random(7)
    tables = {table: read_parquet_rows(data_dir, table) for table in STORED_SCHEMAS}
    for table, rows in tables.items():
        non_null_columns = _NON_NULL_COLUMNS.get(table, ["id"])
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_null_columns and rng.random() < 0.015
                }
            )
        if table in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
    for table, rows in _make_edge_case_rows().items():
        tables[table] += rows
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            store(output_dir, table, rows[part::3], part=f"part-{part}")
    return str(output_dir)


def _make_edge_case_rows() -> dict[str, list]:
    descriptions = [
        "",
        "NA",
        " SAUTÉED \\",
        "saute\u0301ed",
        'soup\r\n"a",b\rc\n',
        "#İ STEW",
    ]
    descriptions += ["\ufeffsoup\x00\t", "Dip"]
    files = [
        (folder, *file)
        for folder, files in EDGE_CASE_DELIVERIES.items()
        for file in files.items()
    ]
    probabilities = [
        [],
        None,
        [0.5, 0.5],
        [0.0] * 11 + [0.4],
        *([0.2, invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    servings = ["", None, "a", "A", "a ", "x | y"]
    return {
        "food": [
            (n, "Branded", text, EDGE_CASE_NUMBERS[n], "3/4/2021")
            for n, text in enumerate(descriptions)
        ]
        + [(20, "SURVEY", "", "1e1", None), (21, "fndds", "None", "10", "")],
        "nutrient": [(1, "PROTEIN", None), (2, "Energy", "kcal")],
        "food_category": [("10", "Twin"), ("1.5", "Fraction")],
        "food_nutrient": [
            (-n, n % 22, 1 + n % 3 // 2, EDGE_CASE_NUMBERS[n % len(EDGE_CASE_NUMBERS)])
            for n in range(1, 500)
        ]
        + [(-1000 - n, 7, 1, "4") for n in range(5000)],
        "food_portion": [
            (-n, n % 5, 1, text, servings[n % 6])
            for n, text in enumerate(EDGE_CASE_NUMBERS, 1)
        ],
        "branded_food": [
            (7, "KFC" if n % 2 else "Acme", f"brand {n % 50}", None, None, None, "")
            for n in range(200)
        ],
        "survey_fndds_food": [(7, "1", None)] * 3,
        "delivered_file": [
            (-n, folder, name, _NOON - timedelta(seconds=59.5 * n), content)
            for n, (folder, name, content) in enumerate(files, 1)
        ],
        "labelled_food": [
            {
                "fdc_id": -n,
                "nutritional_cluster": 3,
                **dict.fromkeys(FEATURE_COLUMNS, 1.0),
                FEATURE_COLUMNS[n - 1]: value,
            }
            for n, value in enumerate([math.inf, -math.inf, math.nan, -5.0], 1)
        ],
        "score_log": [
            (-n, _NOON, "odd", 1, None, "validation", 1, values)
            for n, values in enumerate(probabilities, 1)
        ]
        + [
            (-20 - n, _NOON, "flawless", 1, None, "validation", 0, [0.7, 0.3])
            for n in range(3)
        ],
    }
