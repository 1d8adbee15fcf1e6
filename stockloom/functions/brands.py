"""Extract brand names from product titles and normalise them for matching and display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from stockloom.functions.text import collapse_spaces, strip

UNKNOWN_BRAND = "Unknown"
SHORT_NAME_SEARCH_CHARS = 200

_CAPITALISED_WORD = r"\p{IsUppercase}[^ ]*+"


def brand_from_title(title: Column) -> Column:
    """Extract the brand as the title's leading capitalised words, falling back to its first word.

    'Abc T-shirt in red' returns 'Abc T-shirt'. A null or empty title returns null, and a whitespace-only
    title returns Unknown.
    """
    clean_title = trim(collapse_spaces(title))
    brand = regexp_extract(
        clean_title, rf"\A(?:{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD})*+|[^ ]*+)", 0
    )
    return when(title != "", _fill_unknown_brand(brand))


def normal_form(name: Column) -> Column:
    """Normalise a brand name to its match key: lowercase, with only a-z, 0-9 and single spaces.

    Trimming happens before characters are removed, so '& Co' becomes ' co'. Null becomes an empty string.
    """
    stripped = strip(lower(coalesce(name, lit(""))))
    return collapse_spaces(regexp_replace(stripped, r"(?U)[^a-z0-9\s]", ""))


def short_brand(name: Column) -> Column:
    """Return a chart legend label: the first word (after the first comma, if any), without dots, commas or ’.

    Scraped brands can be whole sentences. For example, 'Since 1990, Mr. Abc makes coats' returns 'Mr'.
    """
    comma_pos = instr(name, ",")
    search_text = when(
        comma_pos > 0, substring(name, comma_pos + 1, SHORT_NAME_SEARCH_CHARS)
    ).otherwise(name)
    return _fill_unknown_brand(
        translate(substring_index(trim(search_text), " ", 1), ".,’", "")
    )


def _fill_unknown_brand(name: Column) -> Column:
    return coalesce(nullif(name, lit("")), lit(UNKNOWN_BRAND))
