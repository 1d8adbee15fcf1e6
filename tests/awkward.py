"""A small synthetic retail dataset with as many edge cases as its key constraints allow.

Covers nulls in every nullable column, unknown and negative IDs, IDs beyond double precision, duplicate rows,
frequent ties, refunds, DST transitions, one hot key per fact table, and deliberately corrupted text.
"""

import itertools
import random
from datetime import date, datetime, timedelta

LARGE_ID = 2**62

BRANDS = (
    "OLVEXA",
    "Olvexa",
    "OLVEXA STUDIO",
    "Olvexa\tStudio ",
    "OLVEXA STUDIO Petite",
    "Olvexas",
    "Abcdefghij",
    "Abcdefghix",
    "Abcdefghxy",
    "Abcdefgxyz",
    "Tarn Wold",
    "TarnWold",
    "a" * 20,
    "A" * 24,
    "&",
    "",
    "& Co",
    "Élan",
    "LAN",
    "Βρελ",
    'Since 1990, Mr. "Abc"\r\nmakes coats',
    "...",
    "Kriv’s",
)

DESCRIPTIONS = (
    None,
    "",
    "[]",
    "nan",
    "junk(",
    "[{'Brand': 'Tarn Wold'}, {'About Me': '100% Cotton'}]",
    "[{'Product Details': 'Soft knit, soft cuffs'}, {'About Me': 'Wool , 20% nylon'}, {'Brand': \"Kriv's\"}]",
    '[{"Brand":"OLVEXA"},{"About Me":""}]',
    "[{'Brand': \"Olvexa\"}]",
    "[{'Brand': None}, {'Brand': 'Ghost'}]",
    "[{'Brand': 7, 'About Me': 'Silk'}]",
    "[{'Brand': 'First', 'Brand': 'Last'}]",
    "['Brand', {'Rating': 4.50, 1: True, 'Tags': ['new', 7]}, {'Brand': 'Late'}]",
    "{'Brand': 'Bare dict'}",
    "({'Brand': 'Tuple'},)",
    "[\n  {'Brand': 'Multi' 'line'},\n]",
    " [{'Brand': 'Padded'}]\n",
    r"""[{'Brand': 'A\xa0b\tc\\d \'e\' "f" \q'}]""",
    "[{'Brand': 'No\N{NO-BREAK SPACE}break \N{SPOOL OF THREAD} soft\N{SOFT HYPHEN}hyphen'}]",
    "[{'Product Details': \"says {'Brand': 'Decoy'}\"}, {'Brand': 'Crème \"brûlée\"'}]",
    "[{'Brand': 'Broken\nline'}]",
    "[{'Brand': 'Cut of",
    "[{[]: 1}]",
)

IMAGES = (
    None,
    "",
    "[]",
    "['a.jpg']",
    "['a.jpg', None, 'a.jpg', 3]",
    '["b.jpg",\n"it\'s"]',
    "c.jpg",
    "'d'",
    "['e",
)
PRICE_TEXTS = (
    None,
    "",
    ".",
    "5.",
    ".5",
    "£1,299.00",
    "Now 20.00",
    "10.00 - 20.00",
    "-5",
    "1.005",
    "9" * 17,
    "٣",
)
SIZE_LISTS = (
    None,
    "",
    "UK 4.5, UK 6",
    "S,,M,S",
    "\N{NO-BREAK SPACE}EU 36\t,PLUS 2",
    "US 6 / UK 10",
    "uk 8",
)
CATEGORIES = (
    "Dresses",
    "Dresses ",
    "DRESSES",
    "Shirt dress",
    "Denim jacket",
    "Boots",
    "Écharpes",
    "Unused",
)
COLORS = ("Black", " Off-White ", "Gray", "Light blue", "N/A", "")
PRICES = (
    None,
    0,
    9.99,
    10,
    10,
    11.11,
    19.99,
    25,
    25,
    40,
    299.99,
    300,
    499.99,
    500,
    1200,
)
TITLES = (None, "", " \t", "& Co dress", "tarn Wold tee", "Élan T-shirt in red")

# All short combinations of characters that text formats commonly mishandle.
TEXT_FRAGMENTS = [
    "",
    "a",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "#",
    "\0",
    "\N{BYTE ORDER MARK}\x85",
    "é\N{SPOOL OF THREAD}",
]
EDGE_TEXTS = sorted(
    {"".join(fragments) for fragments in itertools.product(TEXT_FRAGMENTS, repeat=3)}
    | {"name", "null", "\\N"}
)

STORES = (
    (1, "Olvexa Web Shop", "Everywhere", "Online"),
    (2, "Kiosk", "North", "Physical"),
    (LARGE_ID, "Kiosk", "South", "Physical"),
    (-4, None, "North", "Physical"),
    (5, "Pop-up", None, None),
    (6, "Never traded", "South", "physical"),
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = [-3, 0, *range(10, 50), *range(LARGE_ID, LARGE_ID + 30)]
    customer_ids = [-LARGE_ID, *range(1, 20), *range(LARGE_ID, LARGE_ID + 25)]
    titles = [*TITLES, *[f"{brand} coat" for brand in BRANDS]]

    def make_product(product_id: int) -> tuple:
        keys = [
            choice([None, 99, *range(len(members) - 1)])
            for members in (BRANDS, CATEGORIES, COLORS)
        ]
        counts = [choice([None, 0, 1, 4]), choice([None, 0, 2, 9])]
        return (
            product_id,
            f"S{product_id}",
            choice(titles),
            None,
            *keys,
            choice(PRICES),
            *counts,
            choice(DESCRIPTIONS),
        )

    def make_scraped_row(id_raw: int) -> tuple:
        sku = choice(
            [
                None,
                None,
                "",
                "TBC",
                " TBC",
                "12",
                f"S{choice(product_ids)}",
                f"N{id_raw}",
                f"N{id_raw}",
            ]
        )
        lookups = (
            choice([None, "", *CATEGORIES]),
            choice(PRICE_TEXTS),
            choice([None, *COLORS]),
        )
        return (
            id_raw,
            None,
            choice(titles),
            choice(SIZE_LISTS),
            *lookups,
            sku,
            choice(DESCRIPTIONS),
            choice(IMAGES),
        )

    def make_customer(customer_id: int) -> tuple:
        region = choice(
            [None, "Harrowmere", "Harrowmere", "Harrowmere", "harrowmere", ""]
        )
        joined_at = choice(
            [None, "2023-01-31 23:59:59", "2023-02-01", "2025-03-09 02:30"]
        )
        return (
            customer_id,
            choice([None, "", "F"]),
            choice([None, 0, 31, 62, 124]),
            region,
            joined_at,
            50,
        )

    def make_timestamp() -> datetime:
        edge_cases = (
            "2024-12-31 23:59:59.999999",
            "2024-10-01",
            "2025-03-09 02:30",
            "2025-03-30 01:30",
        )
        typical = datetime(2024, 9, 20) + timedelta(
            days=choice([*range(90), *range(140, 200)]), hours=choice([0, 13])
        )
        return (
            datetime.fromisoformat(choice(edge_cases))
            if rng.random() < 0.1
            else typical
        )

    def make_sale(transaction_id: int) -> tuple:
        sold_at = make_timestamp()
        order_id = choice(
            [None, "", "hot", "hot", *[f"o{rng.randrange(90)}" for _ in range(6)]]
        )
        keys = (
            choice([None, 77, 1, 1, 1, 2, 2, LARGE_ID, -4, 5]),
            choice([None, 777, 1, *rng.sample(customer_ids, 6)]),
            choice([None, 777, 10, 10, 10, *rng.sample(product_ids, 7)]),
        )
        amounts = [choice([None, -0.01, -20, 0, 9.99, 10, 10, 35.5]) for _ in range(5)]
        quantity = choice([None, -1, 0, 1, 1, 2, 30])
        method = choice([None, "Card", "card", "Cash"])
        return (
            transaction_id,
            order_id,
            sold_at,
            choice([None, sold_at, sold_at]),
            *keys,
            quantity,
            *amounts,
            method,
        )

    def make_inventory_snapshot(inventory_id: int) -> tuple:
        store_id = choice([1, 1, 2, LARGE_ID, -4, 5, 77])
        snapshot_date = choice(
            [
                date(2024, 12, 31),
                date(2025, 1, 30),
                date(2025, 3, 1 if store_id == 5 else 31),
            ]
        )
        restocked_at = choice([None, "2024-12-01 23:00", "2025-04-02 01:00"])
        levels = (choice([None, -2, 0, 5, 5, 60]), choice([None, 5, 5, 8]))
        return (
            inventory_id,
            snapshot_date,
            store_id,
            choice([777, 10, *product_ids[::3]]),
            *levels,
            restocked_at,
        )

    sales = [make_sale(LARGE_ID + 3 * i) for i in range(700)]
    return {
        "raw_catalog": [
            *map(make_scraped_row, rng.sample(range(-5, 300), 160)),
            (LARGE_ID,),
        ],
        "dim_brand": list(enumerate(BRANDS)),
        "dim_category": list(enumerate(CATEGORIES)),
        "dim_color": list(enumerate(COLORS)),
        "dim_size": [(1, "S"), (2, ""), (3, "M - sold out")],
        "dim_product": list(map(make_product, product_ids)),
        "bridge_product_size": sorted(
            {(choice([777, *product_ids]), choice([1, 2, 3, 9])) for _ in range(120)}
        ),
        "dim_store": list(STORES),
        "dim_customer": list(map(make_customer, customer_ids)),
        "fact_sales": sales + rng.sample(sales, 20) + [sales[0]] * 40,
        "fact_inventory": [make_inventory_snapshot(LARGE_ID - i) for i in range(400)],
    }
