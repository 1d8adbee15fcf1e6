import re
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from stockloom.llm import infilling, queries, sql
from stockloom.llm.boundary_set import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from stockloom.llm.infilling import Sentinels
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_rows, plan_of

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}
EDGE_TEXTS = [
    "\n",
    "\n" * 200_000,
    "a\n" * 70_000,
    "a\r\nb\rc",
    "has <S> in\nit",
    "<\nP>\n<S\n<\nM>",
    "é\n🙂\n" * 9,
]


def reference_example(doc_id, text, unit, percent=100, sentinels=Sentinels()):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"7:{text if doc_id is None else doc_id}".encode()).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hashes[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "psm"
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    if hashes[3] % 100 < 50:
        form, context = "spm", context[::-1]
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(context) + sentinels.middle + middle,
        text,
    )


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(1)
    densities = np.repeat([0.01, 0, 0.5, 1, 0.999, 0, 0, 0.3], CONTAINER_SPAN)[:-99]
    is_member = rng.random(len(densities)) < densities
    boundaries = BoundarySet.of(is_member)
    members = np.flatnonzero(is_member)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types

    ranks = rng.permutation(len(members))
    offsets = rng.permutation(len(densities) + 2 * CONTAINER_SPAN)
    assert np.array_equal(boundaries.select(ranks), members[ranks])
    assert np.array_equal(boundaries.rank(offsets), np.searchsorted(members, offsets))
    with pytest.raises(IndexError):
        boundaries.select(np.array([len(members)]))


@pytest.mark.parametrize(
    ("unit", "percent", "marks"),
    [
        ("line", 100, Sentinels()),
        ("word", 60, Sentinels()),
        ("character", 100, Sentinels("[é]", "[suf]", "[mid]")),
    ],
)
def test_examples_match_reference_and_are_reversible(spark, unit, percent, marks):
    documents = EDGE_DOCUMENTS + list(
        enumerate(EDGE_TEXTS * 4 + [generate_text(1, 900_000)], start=100)
    )
    examples_df = infilling.fill_in_middle(
        create_documents_df(spark, documents), unit, percent, sentinels=marks
    )
    actual = examples_df.withColumn(
        "text", infilling.restore_text(col("output"), col("form"), marks)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_example(*doc, unit, percent, marks) for doc in documents
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("|p|", "|s|", "|m|"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(no_documents, marks):
    with pytest.raises(ValueError, match="sentinel"):
        infilling.fill_in_middle(no_documents, sentinels=Sentinels(*marks))


def test_empty_input_returns_no_examples(no_documents):
    assert infilling.fill_in_middle(no_documents).collect() == []


def test_infilling_query_matches_sql_in_one_pass_without_shuffle(spark, generated_dir):
    expected = duckdb.read_parquet(f"{generated_dir}/documents.parquet").query(
        "documents", sql.INFILLING_EXAMPLES
    )
    examples_df = queries.infilling_examples(spark, generated_dir)
    assert (
        "Exchange" not in plan_of(examples_df)
        and len(re.findall(r"\) ArrowEvalPython", plan_of(examples_df))) == 1
    )
    assert examples_df.columns == expected.columns
    assert_rows(examples_df, expected.fetchall())
