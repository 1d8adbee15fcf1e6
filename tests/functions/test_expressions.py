import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from stockloom.functions import brands, dates, numbers, products, text
from stockloom.functions.measures import measure
from stockloom.functions.segments import score_code, segment_name
from stockloom.sources.scratch import create_local_df
from tests import brute_force
from tests.support import evaluate

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

TEXT_EXAMPLES = {
    brands.brand_from_title: {
        "Tarn Wold boxy gilet": "Tarn Wold",
        "abc Originals tee": "abc",
        "Abc T-shirt in red": "Abc T-shirt",
        "& Co dress": "&",
        f"\tÉlan{NO_BREAK_SPACE} Βρελ\ncoat": "Élan Βρελ",
        " \t": "Unknown",
        "": None,
        None: None,
    },
    brands.normal_form: {
        "ABC": "abc",
        "Tarn&Wold": "tarnwold",
        "Élan": "lan",
        "& Co": " co",
        f"{NO_BREAK_SPACE}A \t& B\n": "a b",
        "&": "",
        None: "",
    },
    brands.short_brand: {
        "Tarn Wold": "Tarn",
        " Since 1990,  Mr. Abc": "Mr",
        "Kriv’s\tshop now": "Krivs\tshop",
        "Abc,": "Unknown",
        "...": "Unknown",
        None: "Unknown",
    },
    products.clean_price: {
        "£1,299.00": 1299,
        "-5": 5,
        "5.": 5,
        "10.00 - 20.00": None,
        ".": None,
        "free": None,
    },
    products.size_labels: {
        "": [""],
        "S,,M": ["S", "", "M"],
        f" S{NO_BREAK_SPACE},\tS": ["S", "S"],
        None: [],
    },
    products.size_count: {"": 1, "S,,M,": 4, None: 0},
    products.size_region: {
        "UK 4.5": "UK",
        "US 6 / UK 10": "UK",
        "PLUS 2": "US",
        "uk 8": "Other",
    },
    products.size_number: {"UK 4.5": 4, "US 6 / UK 10": 6, "XL": None},
    products.main_material: {
        "Wool , 20% nylon": "Wool ",
        "Silk": "Silk",
        ",": "",
        "": None,
    },
    products.category_group: {
        "Sweatshirt": "Sweats & Knitwear",
        "Shirt dress": "Tops",
        "DENIM SKIRT": "Bottoms",
        "Denim jacket": "Outerwear",
        "Gilet": "Other",
        None: None,
    },
    products.is_neutral_color: {
        "Off-WHITE": True,
        "Blackcurrant": True,
        "Gray": False,
        None: False,
    },
    products.color_family: {
        " BLACK\t": "Black",
        "Gray": "Grey",
        "Dusty pink, green floral": "Pink",
        "Light navy": "Blue",
        "Weathered": "Other",
        "Dark": "Other",
        "": "Other",
        None: None,
    },
    text.uppercase_count: {"ÉlAn Β": 3, "abc": 0},
}


@pytest.mark.parametrize(
    "function", TEXT_EXAMPLES, ids=lambda function: function.__name__
)
def test_text_examples(spark, function):
    examples = TEXT_EXAMPLES[function]
    assert evaluate(spark, function, examples) == list(examples.values())


def test_color_family_ignores_modifiers_on_base_colors(spark):
    colors = [
        "Black",
        "White",
        "Grey",
        "Blue",
        "Green",
        "Red",
        "Pink",
        "Brown",
        "Yellow",
    ]
    modifiers = ["", "Light ", "Dark ", "Washed ", "Dusty ", "Bright "]
    names = [modifier + color.lower() for modifier in modifiers for color in colors]
    assert evaluate(spark, products.color_family, names) == colors * len(modifiers)
    assert len(products.COLOR_FAMILIES) < 20


def test_brand_from_title_handles_very_long_titles(spark):
    title = "Word " * 50_000 + "coat"
    assert evaluate(spark, brands.brand_from_title, [title]) == [
        title.removesuffix(" coat")
    ]


def test_common_subsequence_matches_dynamic_programming(spark):
    rng = random.Random(1)
    alphabet = "ab c\N{SPOOL OF THREAD}"
    pairs = [
        ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2)]
        for _ in range(1500)
    ]
    lengths = evaluate(
        spark,
        lambda pair: text.common_subsequence_length(pair[0], pair[1]),
        pairs,
        "array<string>",
    )
    assert lengths == [brute_force.common_length(*pair) for pair in pairs]


def test_similarity_counts_deleted_space_as_one_edit(spark):
    pairs = [["abc defg", "abcdefg"], ["abcd", "abcx"], ["", ""]]
    scores = evaluate(
        spark,
        lambda pair: text.similarity_score(pair[0], pair[1]),
        pairs,
        "array<string>",
    )
    assert scores == pytest.approx([1400 / 15, 75, 100])


def test_numeric_binning_and_formatting(spark):
    amounts = [
        Decimal("9.99"),
        Decimal("10"),
        Decimal("-0.01"),
        Decimal("1234.5"),
        None,
    ]
    assert evaluate(spark, numbers.fixed_bin, amounts, "decimal(18,2)") == [
        0,
        10,
        -10,
        1230,
        None,
    ]
    formatted = evaluate(spark, numbers.format_money, amounts, "decimal(18,2)")
    assert formatted == ["£9.99", "£10.00", "£-0.01", "£1,234.50", None]
    assert evaluate(spark, numbers.format_percent, [12.34, 0.0, None], "double") == [
        "12.3%",
        "0.0%",
        None,
    ]


def test_full_days_between_ignores_dst_transitions(spark):
    start = lit("2025-03-08 02:30:00").cast("timestamp_ntz")
    ends = [
        datetime(2025, 3, 9, 2, 29, 59, 999999),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 3, 2),
    ]
    days = evaluate(
        spark, lambda end: dates.full_days_between(start, end), ends, "timestamp_ntz"
    )
    assert days == [0, 1, 239]


def test_date_range_includes_entire_end_date(spark):
    timestamps = map(
        datetime.fromisoformat,
        ["2024-09-30 23:59", "2024-10-01", "2024-12-31 23:59", "2025-01-01"],
    )
    quarter = (date(2024, 10, 1), date(2024, 12, 31))
    in_range = evaluate(
        spark,
        lambda ts: dates.is_in_date_range(ts, *quarter),
        timestamps,
        "timestamp_ntz",
    )
    assert in_range == [False, True, True, False]


def test_every_rfm_score_combination_maps_to_a_segment(spark):
    combinations = create_local_df(
        spark, list(product(range(1, 6), repeat=3)), "r int, f int, m int"
    )
    scores = [col(name) for name in combinations.columns]
    segments = dict(
        combinations.select(score_code(*scores), segment_name(*scores)).collect()
    )
    assert Counter(segments.values()) == {
        "Champions": 8,
        "Loyal Customers": 10,
        "Potential Loyalists": 20,
        "New Customers": 10,
        "Promising": 10,
        "Need Attention": 20,
        "At Risk": 25,
        "Lost": 2,
        "Hibernating": 8,
        "Others": 12,
    }
    assert [segments[code] for code in ("112", "113", "542")] == [
        "Lost",
        "Hibernating",
        "Others",
    ]


def test_unknown_measure_or_period_raises(spark):
    with pytest.raises(KeyError, match="Known measures: revenue"):
        measure("turnover")
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("order_date", "fortnight")
