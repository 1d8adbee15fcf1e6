"""Tests for the Python literal, JSON and CSV parsers. All records are synthetic; many are deliberately malformed."""

import csv
import io
import random

from stockloom.functions.literals import (
    parse_description,
    parse_string_list,
    get_section_value,
)
from stockloom.functions.records import parse_csv_record, parse_json_record
from tests import brute_force
from tests.awkward import DESCRIPTIONS, IMAGES
from tests.support import evaluate

SPECIAL_CHARACTERS = "aé '\"\\,:{}[]\n\t\x7f\xa0\xad\N{SPOOL OF THREAD}"


def random_literals(count: int) -> list[str]:
    """Generate list literals of strings and dicts, mutating one character in about a third of them."""
    rng = random.Random(3)

    def make_word() -> str:
        return "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(3)))

    texts = []
    for _ in range(count):
        make_entry = rng.choice(
            [make_word, lambda: {rng.choice(["Brand", make_word()]): make_word()}]
        )
        text = repr([make_entry() for _ in range(rng.randrange(4))])
        index = rng.randrange(len(text))
        texts.append(
            rng.choice(
                [
                    text,
                    text,
                    text[:index] + rng.choice(SPECIAL_CHARACTERS) + text[index + 1 :],
                ]
            )
        )
    return texts


def test_parse_description_matches_literal_eval(spark):
    texts = [*DESCRIPTIONS, *random_literals(3000)]
    for text, parsed in zip(
        texts, evaluate(spark, parse_description, texts), strict=True
    ):
        sections = [
            {
                key: value if isinstance(value, str) else None
                for key, value in entry.items()
                if isinstance(key, str)
            }
            for entry in brute_force.parse_list(text)
            if isinstance(entry, dict)
        ]
        value = brute_force.literal(text)
        assert parsed.sections == sections, text
        if any(isinstance(entry, set) for entry in brute_force.parse_list(text)):
            # The element order in a set's repr depends on the process's hash seed.
            assert (brute_force.literal(parsed.clean), sorted(parsed.clean)) == (
                value,
                sorted(repr(value)),
            ), text
        else:
            assert parsed.clean == repr(value), text


def test_parse_string_list_matches_literal_eval(spark):
    texts = [*IMAGES, *random_literals(3000)]
    expected = [
        [
            item if isinstance(item, str) else None
            for item in brute_force.parse_list(text)
        ]
        for text in texts
    ]
    assert evaluate(spark, parse_string_list, texts) == expected


def test_large_and_malicious_literals_do_not_fail_the_job(spark):
    large = repr([{"Details": "word " * 40_000}] + [{"Brand": "Abc"}] * 20_000)
    texts = [
        large,
        "[" * 100_000,
        "__import__('os').getcwd()",
        "[0x" + "f" * 9000 + "]",
    ]
    assert evaluate(spark, lambda text: parse_description(text)["clean"], texts) == [
        large,
        "[]",
        "[]",
        "[]",
    ]


def test_parses_input_with_only_simple_literals(spark):
    assert evaluate(spark, parse_string_list, ["['a']", "[]"]) == [["a"], []]
    assert evaluate(spark, parse_description, ["[{'a': 'b'}]"]) == [
        ("[{'a': 'b'}]", [{"a": "b"}])
    ]


def test_get_section_value_uses_first_section_with_key(spark):
    texts = [
        "[{'Brand': None}, {'Brand': 'x'}]",
        "['Brand', {'Care': 'a'}, {'Brand': 'x'}]",
        "{'Brand': 'x'}",
    ]
    brands = evaluate(
        spark,
        lambda text: get_section_value(parse_description(text)["sections"], "Brand"),
        texts,
    )
    assert brands == [None, "x", None]


def test_json_values_preserve_source_text(spark):
    examples = {
        '{"a": 19.90, "b": 1E3}': ["19.90", "1E3"],
        ' {"b": " x\\n", "other": {"a": 1}}\n': [None, " x\n"],
        '{"a": {"x":  1.50, "}": [true]}, "b" : false}': [
            '{"x":  1.50, "}": [true]}',
            "false",
        ],
        '{"a": "first", "a": "last", "b": null}': ["last", None],
        '{"A": "x", "b": ""}': [None, ""],
        "{}": [None, None],
    }
    assert evaluate(
        spark, lambda record: parse_json_record(record, ["a", "b"]), examples
    ) == list(examples.values())


def test_malformed_or_non_object_json_records_are_rejected(spark):
    records = [
        None,
        "",
        "[]",
        "null",
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\n"}',
        '{"a": 1,}',
    ]
    assert evaluate(
        spark, lambda record: parse_json_record(record, ["a"]), records
    ) == [None] * len(records)


def test_csv_values_round_trip_through_csv_writer(spark):
    rng = random.Random(5)
    rows = [
        [
            "".join(rng.choices(SPECIAL_CHARACTERS + "\r", k=rng.randrange(4)))
            for _ in range(3)
        ]
        for _ in range(999)
    ]
    records = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        records.append(
            rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix("\r\n")])
        )
    expected = [[value or None for value in row] for row in rows]
    assert (
        evaluate(spark, lambda record: parse_csv_record(record, 3), records) == expected
    )


def test_malformed_csv_records_are_rejected(spark):
    records = [
        None,
        "",
        "a,b",
        "a,b,c,d",
        'a,b,"c',
        'a,"b"x,c',
        'a,b,c"',
        "a,b,c\nd,e,f",
        "a,b,c\n\n",
    ]
    assert evaluate(spark, lambda record: parse_csv_record(record, 3), records) == [
        None
    ] * len(records)
    assert evaluate(
        spark, lambda record: parse_csv_record(record, 3), [',"",""""']
    ) == [[None, None, '"']]
