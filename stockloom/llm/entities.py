"""Column expressions for detecting personally identifiable information (PII) and credentials in text.

Most entity types can be identified by format alone. Account numbers and names cannot, so all candidate mentions are
extracted, including overlapping ones. Validated candidates are then matched literally, alongside the unambiguous types.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma Hannah "
        "Isabel Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David Diego François Hans Henry Jacques James Javier John José Joseph "
        "Juan Jürgen Klaus Louis Lucas Luis Michael Miguel Oliver Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a name, by implied gender.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
    "unknown": "Dr Prof".split(),
}
ALL_TITLES = [title for titles in TITLES.values() for title in titles]

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_BYTE, _HEXTET = f"{_HEX}{{2}}", f"{_HEX}{{1,4}}+"
_TITLE = f"(?:{'|'.join(ALL_TITLES)})"
_NAME_PART = r"\p{Lu}(?:\p{Ll}{1,40}+|\p{Lu}{1,40}+)"
_NAME = rf"(?:[OD]['’]|Ma?c(?=\p{{Lu}}))?{_NAME_PART}(?:-{_NAME_PART}){{0,3}}"
_PARTICLE = "(?:al|bin|da|de|del|der|di|du|la|le|van|von)"
_KEY_PREFIX = r"(?:gh[pousr]_|xox[abp]-|sk_live_|sk-)"
_PEM_LABEL = r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----"
_SECRET_LABEL = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?[ \t]{0,3}(?:=|:(?=[ \t]{0,3}\S{0,64}?\d))"""
    r"""[ \t]{0,3}["']?"""
)


class EntityType(NamedTuple):
    """An entity type and its regex. ``label`` matches a mention's identifying prefix, which is left unchanged."""

    name: str
    pattern: str
    label: str = ""


ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    EntityType("secret", _SECRET_LABEL + r"""[^\s"']{5,}[\p{L}\p{N}]""", _SECRET_LABEL),
    EntityType(
        "access_key",
        rf"A[KS]IA[0-9A-Z]{{16}}|{_KEY_PREFIX}[\w-]{{20,}}+",
        f"A[KS]IA|{_KEY_PREFIX}",
    ),
    EntityType(
        "web_token",
        r"(?<![_-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+",
        r"eyJ[\w-]++\.eyJ",
    ),
    EntityType(
        "private_key",
        _PEM_LABEL
        + r"(?:\s++[A-Za-z0-9+/=]{16,}+)++(?:\s++[A-Za-z0-9+/=]++(?=\s*+(?:-----|\z)))?",
        _PEM_LABEL,
    ),
    EntityType("ssn", r"\d{3}-\d{2}-\d{4}"),
    EntityType("ip_address", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType(
        "ipv6_address",
        rf"(?={_HEX}{{4}}:)(?=\D{{0,3}}\d)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
        f"{_HEXTET}:",
    ),
    EntityType(
        "mac_address",
        rf"(?={_BYTE}[:-])(?<![:-]{_BYTE}[:-])(?![\d:-]{{17}})(?:{_BYTE}[:-]){{5}}{_BYTE}(?![:-]{_BYTE})",
    ),
    EntityType(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
        r"|0[1-9](?:\d[ -]\d{4}[ -]\d{4}|\d\d[ -]\d{3}[ -]\d{4}|\d{3}[ -]\d{6})"
        r"|(?<!\d[ .])0[1-9](?:[ .]\d\d){4}(?![ .]\d\d)",
        r"\+(?:\d{1,3}(?=\D)|[17]|\d\d)|0(?!\d\d\D\d{3}\D)",
    ),
)

# Entity types that require checksum validation or surrounding context.
_IBANS = [
    rf"(?:{'|'.join(codes.split())})\d\d(?: ?[A-Z0-9]){{{size - 4}}}"
    for size, codes in IBAN_COUNTRIES.items()
]
IBAN = EntityType("iban", rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_IBANS)})")
CARD = EntityType("card", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}")
NAME_TYPES = (EntityType("initial", r"\p{Lu}"), EntityType("surname", _NAME))

# Entity types whose separators are ignored when comparing values.
GROUPED_TYPES = ["iban", "card", "ssn", "phone", "mac_address"]

# Address types that are compared case-insensitively.
CASE_INSENSITIVE_TYPES = ["email", "ipv6_address", "mac_address"]

_UNAMBIGUOUS = "|".join(kind.pattern for kind in ENTITY_TYPES)
UNAMBIGUOUS_MENTION = f"{_WORD_START}(?:{_UNAMBIGUOUS}){_WORD_END}"

# A title or capitalised word, then up to three capitalised words, each optionally preceded by initials or particles.
_NEXT_NAME = (
    rf"(?: ?\p{{Lu}}\.| {_PARTICLE}){{0,3}} (?!{_TITLE}{_WORD_END}){_NAME}{_WORD_END}"
)
_PHRASE = rf"(?:{_TITLE}\.|{_NAME})(?:{_NEXT_NAME}){{1,3}}"
_CANDIDATE_MENTION = rf"(?=[\p{{Lu}}\d]){_WORD_START}(?=({IBAN.pattern}|{CARD.pattern}|{_PHRASE}){_WORD_END})"


def clues(text: Column) -> Column:
    """Extract distinct candidate mentions: account numbers with valid checksums, and possible names.

    Names must still be validated by their first word.
    """

    def is_plausible(candidate: Column) -> Column:
        stripped = strip_non_alphanumeric(candidate)
        card_check = when(candidate.rlike(r"\A\d"), luhn_sum(stripped) % 10 == 0)
        return card_check.when(
            contains_digit(candidate), iban_remainder(stripped) == 1
        ).otherwise(True)

    return F.filter(
        array_distinct(regexp_extract_all(text, lit(_CANDIDATE_MENTION), 1)),
        is_plausible,
    )


def contains_digit(candidate: Column) -> Column:
    return candidate.rlike(r"\d")


def first_word(phrase: Column) -> Column:
    return regexp_extract(phrase, r"\A[^ .]*+", 0)


def given_name_after_title(phrase: Column) -> Column:
    """Return the first name word after a title, or null if there is no title or only one name word."""
    return nullif(
        regexp_extract(phrase, rf"\A{_TITLE}\.? (?=.\p{{Ll}})({_NAME}) ", 1), lit("")
    )


def literals(candidate: Column) -> Column:
    """Return search patterns for a validated candidate: the whole number, or each word and initial of a name."""
    words = regexp_extract_all(
        candidate,
        lit(rf"{_WORD_START}(?!{_TITLE}{_WORD_END})(?:{_NAME}|\p{{Lu}}\.)"),
        0,
    )
    patterns = transform(
        words, lambda word: replace(word, lit("."), lit(r"(?=\. ?\p{Lu})"))
    )
    return when(contains_digit(candidate), array(candidate)).otherwise(patterns)


def mention_pattern(literal_patterns: Column) -> Column:
    """Build a regex for the unambiguous types and a text's own ``literals``, including their standalone occurrences."""
    return concat(
        lit(f"{_WORD_START}(?:"),
        concat_ws("|", lit(_UNAMBIGUOUS), literal_patterns),
        lit(f"){_WORD_END}"),
    )


def classify_mentions(mentions: Column) -> Column:
    """Return a mention's ``kind`` and ``label``. Name words all get ``surname``, as format cannot distinguish them."""
    classification = when(lit(False), None)
    for kind in (*ENTITY_TYPES, IBAN, CARD, *NAME_TYPES):
        label = regexp_extract(mentions, rf"\A(?:{kind.label})", 0)
        kind_and_label = struct(lit(kind.name).alias("kind"), label.alias("label"))
        classification = classification.when(
            mentions.rlike(rf"\A(?:{kind.pattern})\z"), kind_and_label
        )
    return classification


def normalize_entity(kind: Column, value: Column) -> Column:
    """Return the canonical form of an entity value, so that formatting variants compare equal."""
    stripped = when(kind.isin(GROUPED_TYPES), strip_non_alphanumeric(value)).otherwise(
        value
    )
    return when(
        kind.isin(*CASE_INSENSITIVE_TYPES, "surname"), lower(stripped)
    ).otherwise(stripped)


def strip_non_alphanumeric(text: Column) -> Column:
    return regexp_replace(text, "[^0-9A-Za-z]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, doubling every second digit from the right. A valid card number gives a multiple of ten."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.try_cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).try_cast("int")
            % 97
        )

    return aggregate(
        split(concat(substr(iban, lit(5)), left(iban, lit(4))), ""),
        lit(0),
        update_remainder,
    )
