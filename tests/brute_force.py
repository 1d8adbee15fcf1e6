"""Naive single-machine reference implementations, used as test oracles for logic that SQL cannot express."""

import ast
import re
import string
import warnings
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import cache
from itertools import takewhile


@cache
def common_length(first: str, second: str) -> int:
    lengths = [0] * (len(second) + 1)
    for char in first:
        prev_lengths, lengths = lengths, [0]
        for i, other_char in enumerate(second):
            lengths.append(
                prev_lengths[i] + 1
                if char == other_char
                else max(prev_lengths[i + 1], lengths[i])
            )
    return lengths[-1]


def is_similar(first: str, second: str, threshold: int = 90) -> bool:
    return 200 * common_length(first, second) >= threshold * (len(first) + len(second))


def leaders_of(
    nodes: Sequence[Hashable], are_linked: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to its cluster leader: the first earlier leader it is linked to, or itself if there is none."""
    leader_by_node = {}
    for node in nodes:
        earlier_leaders = (
            other for other, leader in leader_by_node.items() if other == leader
        )
        leader_by_node[node] = next(
            (leader for leader in earlier_leaders if are_linked(leader, node)), node
        )
    return leader_by_node


def normalize_name(name: str) -> str:
    allowed = string.ascii_lowercase + string.digits
    chars = (" " if char.isspace() else char for char in name.lower().strip())
    return re.sub(" +", " ", "".join(char for char in chars if char in allowed + " "))


def extract_title_brand(title: str | None) -> str | None:
    if not title:
        return None
    words = title.split() or ["Unknown"]
    return " ".join(takewhile(lambda word: word[0].isupper(), words)) or words[0]


def resolve_brand_masters(names: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Map each spelling to its master brand ID and canonical name, skipping those that normalize to empty."""
    forms = {name: normalize_name(name) for name in names if normalize_name(name)}
    leaders = leaders_of(
        sorted(set(forms.values())),
        lambda a, b: abs(len(a) - len(b)) <= 3 and is_similar(a, b),
    )
    clusters = defaultdict(list)
    for name, form in forms.items():
        clusters[leaders[form]].append((sum(map(str.isupper, name)), name))
    ids = assign_ids(sorted(clusters))
    return {
        name: (ids[leaders[form]], max(clusters[leaders[form]])[1])
        for name, form in forms.items()
    }


def assign_ids(values: Iterable) -> dict:
    """Assign sequential IDs, starting at 1, to the distinct non-null values in order of first appearance."""
    distinct = dict.fromkeys(value for value in values if value is not None)
    return {value: index for index, value in enumerate(distinct, 1)}


def literal(text: str | None) -> object:
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            return ast.literal_eval(text)
    except (SyntaxError, ValueError, TypeError):
        return []


def parse_list(text: str | None) -> list:
    return value if isinstance(value := literal(text), list) else []


def parse_scraped_rows(raw_rows: list[dict]) -> list[dict]:
    """Return the scraped rows sorted by ``id_raw``, adding ``sku``, ``price`` and the four dimension values."""

    def get_section(row: dict, key: str) -> str | None:
        matches = [
            entry
            for entry in parse_list(row["description_raw"])
            if isinstance(entry, dict) and key in entry
        ]
        return matches[0][key] if matches and isinstance(matches[0][key], str) else None

    def parse_price(row: dict) -> float | None:
        digits = "".join(
            char for char in row["price_raw"] or "" if char in string.digits + "."
        )
        return float(digits) if digits.count(".") <= 1 and digits.strip(".") else None

    return [
        {
            **row,
            "sku": str(row["id_raw"]) if row["sku_raw"] is None else row["sku_raw"],
            "price": parse_price(row),
            "brand": get_section(row, "Brand"),
            "category": row["category_raw"],
            "color": row["color_raw"],
            "material": get_section(row, "About Me"),
        }
        for row in sorted(raw_rows, key=lambda row: row["id_raw"])
    ]


def scraped_products(raw_rows: list[dict]) -> dict[int, dict]:
    """Return the first row per SKU from ``parse_scraped_rows``, keyed by product ID."""
    first_by_sku = {}
    for row in parse_scraped_rows(raw_rows):
        first_by_sku.setdefault(row["sku"], row)
    return dict(enumerate(first_by_sku.values(), 1))


def extract_material(description: str | None) -> str | None:
    null_fields = dict.fromkeys(["sku_raw", "price_raw", "category_raw", "color_raw"])
    return parse_scraped_rows(
        [{"id_raw": 0, "description_raw": description, **null_fields}]
    )[0]["material"]
