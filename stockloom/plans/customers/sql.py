"""DuckDB SQL equivalents of the customer reports."""

from stockloom.plans.model_sql import ENRICHED_SALES

_SCORED_CUSTOMERS = """(
    WITH sales AS (SELECT * FROM fact_sales WHERE customer_id IS NOT NULL),
    customers AS (
        SELECT customer_id,
            1 + date_sub('day', max(order_date), (SELECT max(order_date) FROM sales)) AS recency,
            count(DISTINCT order_id) AS frequency, coalesce(sum(total_amount), 0) AS monetary,
            (monetary * 100)::BIGINT AS pence, row_number() OVER (ORDER BY frequency, customer_id) AS place
        FROM sales GROUP BY customer_id
    ),
    edges AS (
        SELECT *,
            quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) OVER () AS r_edges,
            quantile_cont(place, [0.2, 0.4, 0.6, 0.8]) OVER () AS f_edges,
            quantile_cont(pence, [0.2, 0.4, 0.6, 0.8]) OVER () AS m_edges
        FROM customers
    ),
    scores AS (
        SELECT customer_id, recency, frequency, monetary,
            5 - len([edge FOR edge IN r_edges IF round(edge, 3) < recency]) AS r,
            1 + len([edge FOR edge IN f_edges IF round(edge, 3) < place]) AS f,
            1 + len([edge FOR edge IN m_edges IF round(edge, 3) < pence]) AS m
        FROM edges
    )
    SELECT *, CASE
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN r >= 3 AND f >= 4 AND m >= 3 THEN 'Loyal Customers'
        WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists'
        WHEN r >= 4 AND f = 1 THEN 'New Customers'
        WHEN r = 3 AND f <= 2 THEN 'Promising'
        WHEN r = 3 AND f = 3 OR r IN (2, 3) AND m >= 3 THEN 'Need Attention'
        WHEN r <= 2 AND (f >= 3 OR m >= 4) THEN 'At Risk'
        WHEN r = 1 AND f = 1 AND m <= 2 THEN 'Lost'
        WHEN r <= 2 AND f <= 2 AND m <= 3 THEN 'Hibernating'
        ELSE 'Others' END AS customer_segment
    FROM scores
)"""

RFM_SEGMENTATION = f"""
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, concat(r, f, m) AS rfm_segment,
    customer_segment
FROM {_SCORED_CUSTOMERS}
"""

SEGMENT_SHARES = f"""
SELECT customer_segment, count(*) AS customer_count, sum(monetary)::DOUBLE AS revenue,
    customer_count / sum(count(*)) OVER () AS customer_share,
    revenue / nullif(sum(sum(monetary)) OVER (), 0) AS revenue_share,
    row_number() OVER (ORDER BY customer_count DESC, customer_segment)::INT AS list_order
FROM {_SCORED_CUSTOMERS} GROUP BY customer_segment
"""

SEGMENT_CATEGORY_MATRIX = f"""
SELECT customer_segment, grouping(category_group) = 1 AS all_groups, category_group,
    sum(total_amount)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count,
    revenue / nullif(order_count, 0) AS aov
FROM {ENRICHED_SALES} JOIN {_SCORED_CUSTOMERS} USING (customer_id)
GROUP BY customer_segment, ROLLUP (category_group)
"""

CHAMPION_INFLUENCERS = f"""
WITH preferences AS (
    SELECT customer_id, category_name FROM {ENRICHED_SALES} WHERE category_name IS NOT NULL
    GROUP BY customer_id, category_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category_name) = 1
),
cases AS (
    SELECT (customer_segment = 'Champions')::INT AS hit,
        unnest(['f_score', 'm_score', 'customer_region', 'preferred_category']) AS attribute_name,
        unnest([f::VARCHAR, m::VARCHAR, customer_region, category_name]) AS attribute_value
    FROM {_SCORED_CUSTOMERS}
    LEFT JOIN dim_customer USING (customer_id) LEFT JOIN preferences USING (customer_id)
)
SELECT attribute_name, attribute_value, count(*) AS customer_count, sum(hit)::BIGINT AS hit_count,
    avg(hit) AS hit_rate, hit_rate / nullif((SELECT avg(hit) FROM cases), 0) AS lift
FROM cases GROUP BY attribute_name, attribute_value
"""

CUSTOMER_PARETO = """
SELECT customer_id, amount::DOUBLE AS revenue, row_number() OVER best AS list_order,
    (sum(amount) OVER best)::DOUBLE AS cumulative_revenue,
    cumulative_revenue / nullif(sum(amount) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, coalesce(sum(total_amount), 0) AS amount
    FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
WINDOW best AS (ORDER BY amount DESC, customer_id)
"""

JOIN_MONTH_REVENUE = """
SELECT date_trunc('month', join_date)::DATE AS join_month, sum(total_amount)::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS customer_count
FROM fact_sales LEFT JOIN dim_customer USING (customer_id) GROUP BY join_month
"""

REGION_REVENUE = """
SELECT customer_region, sum(total_amount)::DOUBLE AS revenue,
    CASE WHEN revenue IS NOT NULL THEN rank() OVER (ORDER BY revenue DESC NULLS LAST) END::INT AS revenue_rank
FROM fact_sales LEFT JOIN dim_customer USING (customer_id) GROUP BY customer_region
"""

COHORT_RETENTION = """
WITH lines AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM fact_sales),
firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM lines WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY 1
),
grid AS (
    SELECT cohort_month, count(*) AS cohort_size,
        unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(month) FROM lines)))) AS months_since
    FROM firsts GROUP BY cohort_month
),
cells AS (
    SELECT cohort_month, datediff('month', cohort_month, month) AS months_since,
        count(DISTINCT customer_id) FILTER (quantity > 0) AS buyers, sum(total_amount) AS spent
    FROM lines JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size, coalesce(buyers, 0) AS active_customers,
    active_customers / cohort_size AS retention_rate, coalesce(spent, 0)::DOUBLE AS revenue,
    sum(coalesce(spent, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size AS revenue_per_customer
FROM grid LEFT JOIN cells USING (cohort_month, months_since)"""
