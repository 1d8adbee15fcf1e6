import math
from collections import Counter

from stockloom.plans import customers
from stockloom.plans.customers.promotions import DISCOUNT_SHARES
from stockloom.plans.customers.sql import RFM_SEGMENTATION
from stockloom.sources.warehouse import open_tables
from tests.support import assert_rows, run_sql, write_tables


def test_rfm_segments_are_persisted_and_not_overwritten_by_guest_only_run(
    spark, tmp_path, warehouse
):
    sales = [
        {
            "transaction_id": 10 * customer_id + order_index,
            "order_id": f"{customer_id}-{order_index}",
            "order_date": f"2024-01-{2 * customer_id:02}",
            "customer_id": customer_id,
            "total_amount": 10,
        }
        for customer_id in range(1, 6)
        for order_index in range(customer_id)
    ]
    guest_sale = {"transaction_id": 99, "order_date": "2025-01-01"}
    expected = [
        (1, 9, 1, 10, "111", "Lost"),
        (2, 7, 2, 20, "222", "Hibernating"),
        (3, 5, 3, 30, "333", "Need Attention"),
        (4, 3, 4, 40, "444", "Champions"),
        (5, 1, 5, 50, "555", "Champions"),
    ]
    customers_dir = write_tables(
        tmp_path / "customers", fact_sales=[*sales, guest_sale]
    )
    assert_rows(
        customers.rfm_segmentation(spark, customers_dir, warehouse.root), expected
    )

    guests_dir = write_tables(tmp_path / "guests", fact_sales=[guest_sale])
    assert customers.rfm_segmentation(spark, guests_dir, warehouse.root).isEmpty()
    assert_rows(
        open_tables(spark, warehouse.root).read("analysis_rfm_segments"), expected
    )


def test_approx_rfm_score_boundaries_are_close_to_quintiles(spark, data_dir):
    scores_df = customers.approx_rfm_scores(spark, data_dir)
    assert_rows(
        scores_df.select(*scores_df.columns[:4]),
        [row[:4] for row in run_sql(data_dir, RFM_SEGMENTATION)[1]],
    )

    rows = scores_df.collect()
    for value_scores in (
        [(row.recency, 6 - row.r_score) for row in rows],
        [((row.frequency, row.customer_id), row.f_score) for row in rows],
        [(row.monetary, row.m_score) for row in rows],
    ):
        assert len(set(value_scores)) == len(dict(value_scores))
        assert [score for _, score in sorted(value_scores)] == sorted(
            score for _, score in value_scores
        )
        for quintile in range(1, 5):
            boundary = max(value for value, score in value_scores if score <= quintile)
            assert (
                sum(value < boundary for value, _ in value_scores)
                <= (quintile / 5 + 0.01) * len(rows) + 1
            )
            assert (
                sum(value <= boundary for value, _ in value_scores)
                >= (quintile / 5 - 0.01) * len(rows) - 1
            )


def test_discount_distribution_matches_weights_in_every_region(spark, generated_dir):
    rows = customers.weighted_discount_draw(spark, generated_dir).collect()
    regions = {row.customer_region for row in rows}
    for group in [
        rows,
        *[[row for row in rows if row.customer_region == region] for region in regions],
    ]:
        counts = Counter(row.discount_pct for row in group)
        assert set(counts) <= set(DISCOUNT_SHARES)
        for discount, share in DISCOUNT_SHARES.items():
            assert (
                abs(counts[discount] - len(group) * share)
                <= 5 * math.sqrt(len(group) * share * (1 - share)) + 2
            )


def test_discount_is_independent_of_other_customers(spark, generated_dir, tmp_path):
    all_discounts = dict(
        customers.weighted_discount_draw(spark, generated_dir)
        .drop("customer_region")
        .collect()
    )
    subset = sorted(all_discounts, reverse=True)[::7]
    subset_df = customers.weighted_discount_draw(
        spark, write_tables(tmp_path, dim_customer=[(key,) for key in subset])
    )
    assert_rows(subset_df, [(key, None, all_discounts[key]) for key in subset])
