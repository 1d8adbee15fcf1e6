"""DuckDB SQL versions of the product reports."""

from stockloom.plans.model_sql import ENRICHED_PRODUCTS

PREMIUM_BRANDS = """
SELECT *, round(avg_price, 9) >= round(quantile_cont(avg_price, 0.75) OVER (), 9) AS is_premium_brand
FROM (
    SELECT brand_id, brand_name, count(*) AS priced_products, avg(base_price) AS avg_price
    FROM dim_product JOIN dim_brand USING (brand_id) WHERE base_price IS NOT NULL GROUP BY ALL
)
"""

CATALOG_MEASURES = """
SELECT category_name, avg(base_price) AS avg_price, min(base_price)::DOUBLE AS min_price,
    max(base_price)::DOUBLE AS max_price, count(product_id) AS product_count,
    count(*) FILTER (num_sizes > 0) AS products_with_sizes,
    if(product_count = 0, 'No Products', format('{:,}', product_count)) AS selection_text
FROM dim_product FULL JOIN dim_category USING (category_id) GROUP BY category_name
"""

PRICE_BUCKET_SHARE = f"""
SELECT category_name, price_bucket, count(*) AS product_count,
    product_count / sum(count(*)) OVER (PARTITION BY category_name) AS bucket_share
FROM {ENRICHED_PRODUCTS} GROUP BY category_name, price_bucket
"""

SIZE_AVAILABILITY = f"""
SELECT category_name, size_label, count(*) AS pair_count
FROM bridge_product_size LEFT JOIN {ENRICHED_PRODUCTS} USING (product_id) LEFT JOIN dim_size USING (size_id)
GROUP BY ALL
"""

TOP_PRODUCT_COUNTS = f"""
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, member_name)::INT AS top_rank,
    member_name, count(*) AS product_count
FROM (
    SELECT unnest(['brand', 'category']) AS dimension, unnest([brand_name, category_name]) AS member_name
    FROM {ENRICHED_PRODUCTS}
)
WHERE member_name IS NOT NULL GROUP BY dimension, member_name QUALIFY top_rank <= 20
"""

VALUE_HISTOGRAMS = f"""
WITH cents (series, bins, amount) AS (
    SELECT 'price', 30, (base_price * 100)::HUGEINT FROM {ENRICHED_PRODUCTS}
    WHERE brand_name IS NOT NULL AND category_name IS NOT NULL AND base_price IS NOT NULL
    UNION ALL SELECT 'price_under_500', 50, (base_price * 100)::HUGEINT FROM dim_product WHERE base_price < 500
    UNION ALL SELECT 'age', 20, age * 100 FROM dim_customer WHERE age IS NOT NULL
),
ranges AS (
    SELECT series, bins, if(min(amount) = max(amount), 50, 0) AS padding, min(amount) - padding AS low,
        max(amount) + padding - low AS width
    FROM cents GROUP BY series, bins
),
counts AS (
    SELECT series, least((amount - low) * bins // width + 1, bins) AS bin_no, count(*) AS found
    FROM cents JOIN ranges USING (series, bins) GROUP BY ALL
)
SELECT series, bin_no::INT AS bin_no, (low + width * (bin_no - 1) / bins) / 100 AS bin_low,
    (low + width * bin_no / bins) / 100 AS bin_high, coalesce(found, 0) AS value_count
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin_no FROM ranges) LEFT JOIN counts USING (series, bin_no)
"""

_DENSITY = """
WITH spread AS (
    SELECT amount, min(amount) OVER () AS low, max(amount) OVER () AS high,
        stddev_samp(amount) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM ({amounts}) given (amount)
)
SELECT point_no::INT AS point_no, low + (high - low) * (point_no - 1) / 199 AS {name},
    avg(exp(-pow((low + (high - low) * (point_no - 1) / 199 - amount) / bandwidth, 2) / 2) / bandwidth)
        / sqrt(2 * pi()) AS density
FROM (SELECT *, unnest(range(1, 201)) AS point_no FROM spread WHERE low < high) GROUP BY ALL
"""

PRICE_DENSITY = _DENSITY.format(
    name="price",
    amounts="SELECT base_price::DOUBLE FROM dim_product WHERE base_price < 500",
)

AGE_DENSITY = _DENSITY.format(
    name="age", amounts="SELECT age::DOUBLE FROM dim_customer WHERE age IS NOT NULL"
)

PRICE_BOX_STATS = """
WITH products AS (SELECT * FROM dim_product JOIN dim_category USING (category_id)),
largest AS (
    SELECT category_name FROM products GROUP BY category_name ORDER BY count(*) DESC, category_name LIMIT 10
),
boxed AS (
    SELECT category_name, (base_price * 100)::BIGINT AS pence,
        quantile_cont(pence, [0.25, 0.5, 0.75]) OVER (PARTITION BY category_name) AS box,
        pence BETWEEN box[1] - 1.5 * (box[3] - box[1]) AND box[3] + 1.5 * (box[3] - box[1]) AS inside
    FROM products JOIN largest USING (category_name) WHERE base_price < 300
)
SELECT category_name, count(*) AS product_count, box[1] / 100 AS q1, box[2] / 100 AS median_price,
    box[3] / 100 AS q3, min(pence) FILTER (inside) / 100 AS whisker_low,
    max(pence) FILTER (inside) / 100 AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM boxed GROUP BY category_name, box
"""

DESCRIPTION_TFIDF = r"""
WITH texts AS (
    SELECT product_id, lower(description_clean) AS body
    FROM dim_product JOIN dim_category USING (category_id) WHERE base_price IS NOT NULL
),
counts AS (
    SELECT product_id, term, count(*) AS term_count
    FROM (SELECT product_id, unnest(regexp_extract_all(body, '[\p{L}\p{N}_]{2,}')) AS term FROM texts)
    WHERE term NOT IN (
        'about', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is',
        'it', 'me', 'no', 'of', 'on', 'once', 'or', 'out', 'since', 'the', 'to', 'with'
    )
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS rarity
    FROM counts GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 500
)
SELECT product_id, term, term_count,
    term_count * rarity / sqrt(sum(pow(term_count * rarity, 2)) OVER (PARTITION BY product_id)) AS weight
FROM counts JOIN vocabulary USING (term)
"""
