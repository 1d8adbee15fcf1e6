"""Column expressions that generate format-preserving surrogates for PII entities deterministically from a seed."""

import hmac
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    initcap,
    left,
    length,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    str_to_map,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from stockloom.llm.entities import (
    CASE_INSENSITIVE_TYPES,
    GIVEN_NAMES,
    GROUPED_TYPES,
    strip_non_alphanumeric,
    iban_remainder,
    luhn_sum,
)

# Each entry is a regex character class and the first and last characters of its replacement range.
ALPHABETS = (
    (r"\p{N}", "0", "9"),
    (r"[\p{IsCyrillic}&&\p{Lu}]", "А", "Я"),
    (r"\p{IsCyrillic}", "а", "я"),
    (r"[\p{IsGreek}&&\p{Lu}]", "Α", "Ρ"),
    (r"\p{IsGreek}", "α", "ω"),
    (r"\p{IsHebrew}", "א", "ת"),
    (r"\p{IsArabic}", "ا", "غ"),
    (r"\p{IsDevanagari}", "क", "ह"),
    (r"\p{IsHiragana}", "あ", "ん"),
    (r"\p{IsKatakana}", "ア", "ン"),
    (r"\p{IsHan}", "一", "龥"),
    (r"\p{IsHangul}", "가", "힣"),
    (r"\p{Lu}", "A", "Z"),
    (r"\p{L}", "a", "z"),
)

# Consonants and vowels used to generate names in each script.
SYLLABLE_LETTERS = {
    "Latin": ("bdfghklmnprstvw", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτ", "αειο"),
}

# Each entry is a script, a surname suffix pattern and the allowed surrogate suffixes. Some suffixes indicate gender.
SURNAME_ENDINGS = (
    ("Cyrillic", "[ая]", ["рова", "лина", "нская"]),
    ("Cyrillic", ".", ["ров", "лин", "нский"]),
    ("Greek", "ς", ["δάκης", "νόπουλος", "ρίδης"]),
    ("Greek", ".", ["δάκη", "νοπούλου", "ρίδου"]),
    ("Latin", ".", ["ford", "ley", "mann", "mont", "ner", "rez", "son", "ton"]),
)

# Suffixes for generated given names, by script and gender.
GIVEN_NAME_ENDINGS = {
    "Cyrillic": {
        "female": ["на", "ла", "рия"],
        "male": ["н", "мир", "слав"],
        "unknown": ["ша", "ня"],
    },
    "Greek": {
        "female": ["να", "λη", "ρία"],
        "male": ["νος", "λης", "ρας"],
        "unknown": ["λι", "ν"],
    },
    "Latin": {
        "female": ["na", "lia", "bella"],
        "male": ["rik", "mund", "nio"],
        "unknown": ["n", "ri", "sey"],
    },
}

# Generated names have two to five syllables before the suffix, so the pool of names is never exhausted.
SYLLABLE_COUNTS = range(2, 6)

# Number of attempts to preserve an IP address's octet widths before falling back to any valid address.
SAME_WIDTH_ATTEMPTS = 100

# Initials are permuted within each of these alphabets.
INITIALS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)


def surrogate(
    entity_type: Column, original: Column, attempt: Column, secret: str
) -> Column:
    """Generate a surrogate of the same entity type, script and format. It cannot be recomputed without ``secret``."""
    inner_hash = sha2(concat_ws("\n", lit(secret), entity_type, attempt, original), 256)
    permuted_name = _next_in_ring(
        original,
        [[name.lower() for name in names] for names in GIVEN_NAMES.values()],
        secret,
    )

    def generate(seed: Column) -> Column:
        return (
            when(
                entity_type.endswith("given_name"),
                coalesce(permuted_name, _given_name(entity_type, original, seed)),
            )
            .when(entity_type == "surname", _surrogate_surname(original, seed))
            .when(entity_type == "email", _surrogate_email(original, seed))
            .when(
                entity_type == "ip_address",
                _surrogate_ip_address(original, seed, attempt < SAME_WIDTH_ATTEMPTS),
            )
            .when(entity_type == "card", _surrogate_card(original, seed))
            .when(entity_type == "iban", _surrogate_iban(original, seed))
            .otherwise(_scramble(original, seed))
        )

    # Bind the seed to a lambda variable so it is computed once rather than once per character.
    return transform(array(sha2(concat(lit(secret), inner_hash), 256)), generate)[0]


def substitute_initial(initial: Column, secret: str) -> Column:
    """Replace an initial with another letter of the same alphabet.

    Initials outside ``INITIALS`` may collide, which is acceptable because an initial does not identify anyone.
    """
    return coalesce(
        _next_in_ring(initial, INITIALS, secret),
        _scramble(initial, concat(lit(secret), initial)),
    )


def match_formatting(
    entity_type: Column, replacement: Column, mention: Column
) -> Column:
    """Apply the separators and letter case of the original ``mention`` to ``replacement``."""

    def apply_grouping(character: Column, index: Column) -> Column:
        position = length(strip_non_alphanumeric(left(mention, index + 1)))
        return when(strip_non_alphanumeric(character) == "", character).otherwise(
            substr(replacement, position, lit(1))
        )

    def apply_case(character: Column, index: Column) -> Column:
        return when(
            substr(mention, index + 1, lit(1)).rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character)

    with_separators = array_join(transform(split(mention, ""), apply_grouping), "")
    formatted = when(entity_type.isin(GROUPED_TYPES), with_separators).otherwise(
        replacement
    )
    case_matched = array_join(transform(split(formatted, ""), apply_case), "")
    name_cased = when(mention == upper(mention), upper(replacement)).otherwise(
        initcap(replacement)
    )
    return (
        when(entity_type.isin(CASE_INSENSITIVE_TYPES), case_matched)
        .when(entity_type.endswith("name"), name_cased)
        .otherwise(formatted)
    )


def _next_in_ring(
    value: Column, groups: Sequence[Sequence[str]], secret: str
) -> Column:
    """Return the successor of ``value`` in a keyed cyclic permutation of its group, or null if it is in no group."""
    rings = [
        sorted(
            group,
            key=lambda item: hmac.digest(secret.encode(), item.encode(), "sha256"),
        )
        for group in groups
    ]
    map_entries = ",".join(
        f"{ring[index - 1]}:{member}"
        for ring in rings
        for index, member in enumerate(ring)
    )
    return str_to_map(lit(map_entries))[value]


def _seeded_index(
    n_choices: Column | int, seed: Column, *salts: Column | int
) -> Column:
    return pmod(xxhash64(seed, *map(lit, salts)), lit(n_choices)).cast("int")


def _seeded_choice(options: Column, seed: Column, *salts: Column | int) -> Column:
    return options[_seeded_index(size(options), seed, *salts)]


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with one of the same script and case. Hexadecimal text stays hexadecimal."""
    is_hexadecimal = left(text, lit(256)).rlike(r"\A[0-9a-f:]++\z")

    def replace_character(character: Column, index: Column) -> Column:
        code_point = when(
            character.rlike("[a-f]") & is_hexadecimal,
            ord("a") + _seeded_index(6, seed, index),
        )
        for pattern, first, last in ALPHABETS:
            code_point = code_point.when(
                character.rlike(pattern),
                ord(first) + _seeded_index(ord(last) - ord(first) + 1, seed, index),
            )
        return coalesce(
            decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE"), character
        )

    return array_join(transform(split(text, ""), replace_character), "")


def _surrogate_email(address: Column, seed: Column) -> Column:
    tld = substring_index(address, ".", -1)
    return concat(_scramble(left(address, length(address) - length(tld)), seed), tld)


def _surrogate_ip_address(
    address: Column, seed: Column, preserve_widths: Column
) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        width = when(preserve_widths, length(octet))
        return (
            when(width == 1, 1 + _seeded_index(9, seed, index))
            .when(width == 2, 10 + _seeded_index(90, seed, index))
            .when(width == 3, 100 + _seeded_index(155, seed, index))
            .otherwise(1 + _seeded_index(254, seed, index))
            .cast("string")
        )

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _surrogate_card(number: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    body = concat(left(number, lit(1)), _scramble(substr(number, lit(3)), seed))
    return concat(body, pmod(-luhn_sum(concat(body, lit("0"))), lit(10)).cast("string"))


def _surrogate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(number, lit(2))
    account = _scramble(substr(number, lit(5)), seed)
    check_digits = 98 - iban_remainder(concat(country, lit("00"), account))
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _given_name(entity_type: Column, name: Column, seed: Column) -> Column:
    styles = [
        (
            entity_type.startswith(gender)
            & (name.rlike(rf"\A\p{{Is{script}}}") | (script == "Latin")),
            script,
            suffixes,
        )
        for script, by_gender in GIVEN_NAME_ENDINGS.items()
        for gender, suffixes in by_gender.items()
    ]
    # Names in GIVEN_NAMES are already surrogates for each other, so reject generated names that collide with them.
    reserved_names = "|".join(
        name.lower() for names in GIVEN_NAMES.values() for name in names
    )
    return nullif(
        regexp_replace(_generate_name(styles, seed), rf"\A(?:{reserved_names})\z", ""),
        lit(""),
    )


def _surrogate_surname(name: Column, seed: Column) -> Column:
    styles = [
        (
            name.rlike(rf"\A\p{{Is{script}}}.*{suffix_pattern}\z")
            | (script == "Latin"),
            script,
            suffixes,
        )
        for script, suffix_pattern, suffixes in SURNAME_ENDINGS
    ]
    return _generate_name(styles, seed)


def _generate_name(
    styles: Sequence[tuple[Column, str, list[str]]], seed: Column
) -> Column:
    """Generate a name from the first matching style's script and suffixes. Unsupported scripts fall back to Latin."""
    options = [
        when(condition, lit([*SYLLABLE_LETTERS[script], " ".join(style_suffixes)]))
        for condition, script, style_suffixes in styles
    ]
    style = coalesce(*options)
    consonants = split(style[0], "")
    vowels = split(style[1], "")
    suffixes = split(style[2], " ")
    syllables = transform(
        sequence(
            lit(1), SYLLABLE_COUNTS.start + _seeded_index(len(SYLLABLE_COUNTS), seed, 0)
        ),
        lambda index: concat(
            _seeded_choice(consonants, seed, index, 0),
            _seeded_choice(vowels, seed, index, 1),
        ),
    )
    return concat_ws("", syllables, _seeded_choice(suffixes, seed))
