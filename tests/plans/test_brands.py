from collections import defaultdict
from itertools import combinations

from stockloom.plans import brands
from stockloom.plans.brands.audit import check_master
from stockloom.plans.maintenance.setup import load_tables
from stockloom.plans.model_sql import ENRICHED_SALES
from stockloom.sources.scratch import create_local_df
from stockloom.sources.warehouse import open_tables
from tests import brute_force
from tests.brute_force import normalize_name
from tests.support import assert_rows, read_table, rows_of, run_sql, write_tables


def names_by_id(data_dir: str) -> dict[int, str]:
    return dict(
        sorted(
            (row["brand_id"], row["brand_name"])
            for row in read_table(data_dir, "dim_brand")
        )
    )


def product_masters(data_dir: str) -> dict[int, tuple]:
    """Map each product ID to its brand ID, master ID and canonical brand name."""
    names = names_by_id(data_dir)
    masters = brute_force.resolve_brand_masters(names.values())
    return {
        row["product_id"]: (
            row["brand_id"],
            *masters.get(names.get(row["brand_id"]), (None, None)),
        )
        for row in read_table(data_dir, "dim_product")
    }


def expected_parent_brands(data_dir: str) -> dict[tuple[int, str], str]:
    masters = set(
        brute_force.resolve_brand_masters(names_by_id(data_dir).values()).values()
    )
    shortest_first = sorted(
        (name for _, name in masters), key=lambda name: len(normalize_name(name))
    )
    return {
        (key, name): next(
            (
                parent
                for parent in shortest_first
                if normalize_name(name).startswith(normalize_name(parent) + " ")
            ),
            name,
        )
        for key, name in masters
    }


def test_build_writes_masters_aliases_and_product_links(spark, data_dir, warehouse):
    masters = brute_force.resolve_brand_masters(names_by_id(data_dir).values())
    aliases_df = brands.brand_master_build(spark, data_dir, warehouse.root)
    assert_rows(
        aliases_df,
        [(name, *master, "dim_brand", 1) for name, master in masters.items()],
    )

    tables = open_tables(spark, warehouse.root)
    assert_rows(
        tables.read("brand_master"),
        {(*master, None, False, True) for master in masters.values()},
    )
    assert rows_of(tables.read("brand_alias"), "alias_id") == [
        (key,) for key in range(1, len(masters) + 1)
    ]
    links = [
        (product_id, master_id)
        for product_id, (_, master_id, _) in product_masters(data_dir).items()
    ]
    assert_rows(
        tables.read("dim_product").select("product_id", "brand_master_id"), links
    )

    coverage = 100 * sum(master_id is not None for _, master_id in links) / len(links)
    family_brands = {name for _, name in masters.values() if "OLVEXA" in name.upper()}
    assert_rows(
        brands.brand_master_verify(spark, warehouse.root),
        [
            ("normalized_duplicates", 0, "PASS"),
            ("family_distinct", len(family_brands), "PASS"),
            ("link_coverage", coverage, "PASS" if coverage >= 95 else "FAIL"),
        ],
    )


def test_brand_matching_is_not_transitive_and_limits_length_difference(
    spark, at_scale, awkward_dir
):
    canonical = dict(
        brands.brand_master_build(spark, awkward_dir)
        .select("alias_text", "brand_canonical")
        .collect()
    )
    assert canonical["Olvexa"] == canonical["Olvexas"] == "OLVEXA"
    assert canonical["Tarn Wold"] == "TarnWold"
    assert canonical["Abcdefghij"] == canonical["Abcdefghix"] != canonical["Abcdefghxy"]
    assert canonical["a" * 20] != canonical["A" * 24]
    assert "&" not in canonical


def test_products_are_linked_through_their_brand(spark, awkward_dir):
    expected = [
        (product_id, *master)
        for product_id, master in product_masters(awkward_dir).items()
    ]
    assert_rows(brands.brand_master_link(spark, awkward_dir), expected)


def test_parent_brand_is_shortest_whole_word_prefix(spark, awkward_dir):
    expected = [
        (key, name, parent, parent != name)
        for (key, name), parent in expected_parent_brands(awkward_dir).items()
    ]
    assert ("OLVEXA STUDIO Petite", "OLVEXA", True) in [row[1:] for row in expected]
    assert_rows(brands.brand_parents(spark, awkward_dir), expected)


def test_house_brand_revenue_rolls_up_to_family(spark, generated_dir):
    masters = product_masters(generated_dir)
    brand_revenue = {}
    for row in read_table(generated_dir, "fact_sales"):
        if row["product_id"] in masters and row["total_amount"] is not None:
            name = masters[row["product_id"]][2]
            brand_revenue[name] = brand_revenue.get(name, 0) + row["total_amount"]
    parents = {
        name: parent
        for (_, name), parent in expected_parent_brands(generated_dir).items()
    }
    family_total = sum(
        brand_revenue.get(name, 0)
        for name, parent in parents.items()
        if parent == "OLVEXA"
    )
    rollups = {
        name: family_total if parent == "OLVEXA" else brand_revenue.get(name)
        for name, parent in parents.items()
    }
    expected = [
        (name, parent, brand_revenue.get(name), rollups[name])
        for name, parent in parents.items()
    ]
    assert_rows(brands.brand_family_revenue(spark, generated_dir), expected)


def test_canonical_revenue_matches_for_stored_and_recomputed_masters(
    spark, awkward_dir, warehouse
):
    masters = product_masters(awkward_dir)
    amounts_by_group = {}
    _, order_lines = run_sql(
        awkward_dir,
        f"SELECT category_name, product_id, total_amount FROM {ENRICHED_SALES}",
    )
    for category, product_id, amount in order_lines:
        amounts = amounts_by_group.setdefault(
            (category, masters.get(product_id, [None])[-1]), []
        )
        amounts += [] if amount is None else [amount]
    expected = [
        (*group_key, sum(amounts) if amounts else None)
        for group_key, amounts in amounts_by_group.items()
    ]
    assert_rows(brands.canonical_brand_revenue(spark, awkward_dir), expected)

    modes = dict.fromkeys(["dim_brand", "dim_category", "fact_sales"], "replace")
    load_tables(open_tables(spark, awkward_dir), warehouse, modes)
    brands.brand_master_build(spark, awkward_dir, warehouse.root)
    assert_rows(brands.canonical_brand_revenue(spark, warehouse.root), expected)


def test_similar_pairs(spark, data_dir):
    normalized_names = sorted(
        {normalize_name(name) for name in names_by_id(data_dir).values()} - {""}
    )
    expected = [
        (
            a,
            b,
            200 * brute_force.common_length(a, b) / (len(a) + len(b)),
            abs(len(a) - len(b)),
        )
        for a, b in combinations(normalized_names, 2)
        if brute_force.is_similar(a, b)
    ]
    assert_rows(brands.brand_similar_pairs(spark, data_dir), expected)


def test_fuzzy_audit_clusters_in_first_seen_order(spark, data_dir):
    aliases = defaultdict(list)
    for name in names_by_id(data_dir).values():
        aliases[normalize_name(name)].append(name)
    clusters = defaultdict(list)
    candidates = [normalized for normalized in aliases if len(normalized) >= 3]
    for normalized, leader in brute_force.leaders_of(
        candidates, brute_force.is_similar
    ).items():
        clusters[leader].append(normalized)
    expected = [
        (
            leader,
            len(members),
            sorted(name for normalized in members for name in aliases[normalized]),
        )
        for leader, members in clusters.items()
        if len(members) > 1
    ]
    assert_rows(brands.brand_fuzzy_audit(spark, data_dir), expected)


def test_all_checks_run_even_when_none_pass(spark):
    masters_df = create_local_df(
        spark, [("OLVEXA",), ("Olvexa!",), ("Abc",)], "brand_canonical string"
    )
    products_df = create_local_df(spark, [(1,), (None,)], "brand_master_id long")
    expected = [
        ("normalized_duplicates", 1, "FAIL"),
        ("family_distinct", 2, "WARNING"),
        ("link_coverage", 50, "FAIL"),
    ]
    assert_rows(check_master(masters_df, products_df), expected)


def test_empty_input_writes_no_tables(spark, empty_dir, warehouse):
    assert brands.brand_rebuild(spark, empty_dir, warehouse.root).isEmpty()
    assert brands.brand_master_build(spark, empty_dir, warehouse.root).isEmpty()
    assert open_tables(spark, warehouse.root).names() == []
    expected = [
        ("normalized_duplicates", 0, "PASS"),
        ("family_distinct", 0, "WARNING"),
        ("link_coverage", 0, "FAIL"),
    ]
    assert_rows(brands.brand_master_verify(spark, empty_dir), expected)


def test_preview_falls_back_to_raw_catalog(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_catalog=[{"id_raw": key, "product_name": "Abc coat"} for key in range(25)],
    )
    assert_rows(
        brands.brand_preview(spark, data_dir),
        [(key, "raw_catalog", "Abc coat", "Abc") for key in range(20)],
    )
