"""Product expressions for cleaning scraped SKUs, prices and sizes, and for grouping categories and colours."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    str_to_map,
    substring_index,
    transform,
    try_element_at,
    when,
)

from stockloom.functions.text import contains_any, label_by_keyword, strip

# Regional size systems, in match priority order.
SIZE_REGIONS = ("UK", "US", "EU")

# Keywords per category group. The first group with a keyword in the category name takes precedence.
CATEGORY_GROUPS = {
    "Outerwear": ("coat", "jacket", "trench", "puffer"),
    "Sweats & Knitwear": ("hoodie", "sweat", "jumper", "knit"),
    "Tops": ("shirt", "tee", "top"),
    "Bottoms": ("jean", "denim", "trouser", "pant"),
    "Dresses & Skirts": ("dress", "skirt"),
    "Footwear": ("shoe", "trainer", "boot", "sneaker"),
}

# A colour is neutral if its name contains one of these.
NEUTRAL_COLORS = ("black", "white", "grey", "beige")

# Shade names per colour family, matched as whole words.
COLOR_FAMILIES = {
    "Black": ("black", "jet", "onyx"),
    "White": ("white", "ivory", "cream", "crème", "ecru"),
    "Grey": ("grey", "gray", "charcoal", "slate"),
    "Beige": ("beige", "greige", "stone", "sand", "camel", "taupe", "oatmeal"),
    "Brown": ("brown", "tan", "chocolate", "mocha"),
    "Red": ("red", "burgundy", "maroon", "wine", "crimson"),
    "Pink": ("pink", "rose", "blush", "fuchsia", "magenta"),
    "Orange": ("orange", "rust", "coral", "peach", "terracotta"),
    "Yellow": ("yellow", "mustard", "lemon"),
    "Green": ("green", "khaki", "olive", "sage", "mint", "lime", "emerald"),
    "Blue": ("blue", "navy", "teal", "turquoise", "aqua", "cobalt", "indigo"),
    "Purple": (
        "purple",
        "lilac",
        "lavender",
        "violet",
        "mauve",
        "plum",
        "blackcurrant",
    ),
    "Metallic": ("silver", "gold", "bronze", "copper"),
    "Multi": ("multi", "multicolour", "multicolor", "rainbow"),
}


def sku_or_row_id(sku: Column, row_id: Column) -> Column:
    """Return the SKU, falling back to the row id as a string so that rows without a SKU remain distinct products."""
    return coalesce(sku, row_id.cast("string"))


def clean_price(text: Column, data_type: str = "double") -> Column:
    """Parse a price from the text's digits and dots, e.g. 1299 for 'Now £1,299.00'. Return null if invalid."""
    return regexp_replace(text, "[^0-9.]", "").try_cast(data_type)


def size_labels(sizes: Column) -> Column:
    """Split sizes on commas into trimmed labels, keeping blanks and duplicates. Null yields an empty array."""
    return coalesce(transform(split(sizes, ","), strip), array().cast("array<string>"))


def size_count(sizes: Column) -> Column:
    """Count the labels returned by ``size_labels``."""
    return coalesce(array_size(split(sizes, ",")), lit(0)).cast("long")


def size_region(label: Column) -> Column:
    """Return the first of ``SIZE_REGIONS`` found anywhere in the label (case-sensitive), or Other."""
    return label_by_keyword(
        label, {region: (region,) for region in SIZE_REGIONS}, "Other"
    )


def size_number(label: Column) -> Column:
    """Extract the label's first sequence of digits, e.g. 4 for 'UK 4.5' and null for 'XL'."""
    return regexp_extract(label, "[0-9]+", 0).try_cast("double")


def main_material(material: Column) -> Column:
    """Return the text before the first comma, or null for an empty string."""
    return when(material != "", substring_index(material, ",", 1))


def category_group(category: Column) -> Column:
    """Map a category to its first match in ``CATEGORY_GROUPS``, or Other. For example, 'Shirt dress' maps to Tops."""
    return label_by_keyword(lower(category), CATEGORY_GROUPS, "Other")


def is_neutral_color(color: Column) -> Column:
    """Check whether the name contains a neutral colour (case-insensitive). Null input returns false."""
    return coalesce(contains_any(lower(color), NEUTRAL_COLORS), lit(False))


def color_family(color: Column) -> Column:
    """The family of the first shade named, or Other: 'Dusty pink, green floral' is Pink."""
    shade_pattern = "|".join(
        shade for shades in COLOR_FAMILIES.values() for shade in shades
    )
    first_shade = regexp_extract(
        lower(color), rf"(?<!\p{{L}})(?:{shade_pattern})(?!\p{{L}})", 0
    )
    map_entries = ",".join(
        f"{shade}:{name}" for name, shades in COLOR_FAMILIES.items() for shade in shades
    )
    family = try_element_at(str_to_map(lit(map_entries)), first_shade)
    return when(color.isNotNull(), coalesce(family, lit("Other")))
