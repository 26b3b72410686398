"""Summary business reports and campaign product recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cross_sell, products, reports, rfm
from tillwise.plans import campaign
from tillwise.queries import REPORT_DATE
from tillwise.queries import sql_parts as sql
from tillwise.queries.customers import RFM_SEGMENTS_SQL
from tillwise.sources.dataset import read_shop
from tillwise.sources.warehouse import Warehouse


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with row counts, revenue, order value, completion rate and average rating."""
    return reports.business_summary(read_shop(spark, data_dir))


_MEAN_RATING_EXPR = f"{sql.rounded_mean('rating', half_even=False)}::DECIMAL(12, 2)"

BUSINESS_SUMMARY_SQL = f"""
WITH counts AS (SELECT
    (SELECT count(*) FROM shop_products) AS product_count,
    (SELECT count(*) FROM shop_customers) AS customer_count,
    (SELECT count(*) FROM shop_sales) AS sale_count,
    (SELECT count(*) FROM shop_reviews) AS review_count,
    (SELECT count(*) FROM {sql.COMPLETED_SALES}) AS completed)
SELECT * EXCLUDE (completed),
    product_count + customer_count + sale_count + review_count AS total_records,
    (SELECT sum(total_amount)::DECIMAL(22, 2) FROM {sql.COMPLETED_SALES}) AS total_revenue,
    (SELECT {sql.rounded_mean("total_amount", half_even=False)} FROM {sql.COMPLETED_SALES})
        AS avg_order_value,
    {sql.divide_and_round("100 * completed", "sale_count", 1, False)}::DECIMAL(4, 1) AS completion_pct,
    (SELECT {_MEAN_RATING_EXPR} FROM shop_reviews) AS avg_rating
FROM counts"""


def analytics_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with customer counts, per-customer orders and spend, and review metrics."""
    return reports.analytics_preview(read_shop(spark, data_dir))


ANALYTICS_PREVIEW_SQL = f"""
SELECT (SELECT count(*) FROM shop_customers) AS total_customers,
    (SELECT count(*) FROM shop_customers SEMI JOIN shop_sales USING (customer_id))
        AS purchasing_customers,
    {sql.rounded_mean("total_orders", 1, half_even=False)} AS avg_orders_per_customer,
    {sql.rounded_mean("total_revenue", half_even=False)} AS avg_customer_value,
    (SELECT count(*) FROM shop_reviews) AS total_reviews,
    (SELECT count(*) FROM shop_reviews WHERE verified_purchase) AS verified_reviews,
    (SELECT {_MEAN_RATING_EXPR} FROM shop_reviews) AS avg_rating
FROM {sql.active_customers()}"""


def category_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by sale count, with product count and average price."""
    shop = read_shop(spark, data_dir)
    return reports.category_preview(shop.products, shop.sales)


CATEGORY_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_sales DESC, category NULLS LAST))::INT AS category_rank, *
FROM (
    SELECT category, count(*) AS product_count,
        {sql.rounded_mean("price", half_even=False)}::DECIMAL(12, 2) AS avg_price,
        (SELECT count(DISTINCT sale_id) FROM shop_sales JOIN shop_products sold USING (product_id)
         WHERE sold.category IS NOT DISTINCT FROM p.category) AS total_sales
    FROM shop_products p GROUP BY category)
QUALIFY category_rank <= 5"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue from completed sales, with average rating."""
    shop = read_shop(spark, data_dir)
    return reports.top_categories(shop.products, shop.sales, shop.reviews)


TOP_CATEGORIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, category NULLS LAST))::INT AS category_rank, *
FROM (
    SELECT category, count(*) AS total_sales, {sql.total("total_amount")} AS revenue,
        (SELECT avg(rating) FROM shop_reviews JOIN shop_products rated USING (product_id)
         WHERE rated.category IS NOT DISTINCT FROM p.category) AS avg_rating
    FROM {sql.COMPLETED_SALES} JOIN shop_products p USING (product_id) GROUP BY category)
QUALIFY category_rank <= 5"""


def verified_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each product's reviews against purchases and average the ratings of actual buyers."""
    shop = read_shop(spark, data_dir)
    return products.verified_review_audit(shop.reviews, shop.sales)


VERIFIED_REVIEW_AUDIT_SQL = f"""
SELECT product_id, count(*) AS review_count,
    count(*) FILTER (verified_purchase) AS verified_reviews,
    count(*) FILTER (backed) AS backed_reviews,
    count(*) FILTER (verified_purchase AND NOT backed) AS verified_unbacked,
    avg(rating) AS avg_rating, avg(rating) FILTER (backed) AS backed_avg_rating
FROM (
    SELECT *, EXISTS (
        FROM {sql.COMPLETED_SALES} s WHERE s.customer_id = r.customer_id
            AND s.product_id = r.product_id AND order_date <= review_date) AS backed
    FROM shop_reviews r)
WHERE product_id IS NOT NULL GROUP BY product_id"""


def segment_top_products(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the top ten products in each RFM segment by number of distinct buyers."""
    shop = read_shop(spark, data_dir)
    segments_df = rfm.rfm_customers(shop.customers, shop.sales, as_of)
    return products.segment_top_products(segments_df, shop.sales, shop.products)


SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY rfm_segment) AS size FROM ({RFM_SEGMENTS_SQL})),
bought AS (
    SELECT rfm_segment, product_id, category, count(DISTINCT customer_id) AS buyers,
        {sql.total("total_amount")} AS revenue, 100 * buyers / max(size) AS buyer_pct
    FROM {sql.COMPLETED_SALES} JOIN members USING (customer_id) JOIN shop_products USING (product_id)
    GROUP BY rfm_segment, product_id, category)
SELECT rfm_segment,
    (row_number() OVER (PARTITION BY rfm_segment ORDER BY buyers DESC, revenue DESC, product_id)
    )::INT AS product_rank,
    product_id, category, buyers, revenue, buyer_pct
FROM bought QUALIFY product_rank <= 10"""


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by number of shared buyers."""
    return cross_sell.cross_sell_pairs(read_shop(spark, data_dir))


CROSS_SELL_PAIRS_SQL = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM (
        SELECT DISTINCT customer_id, product_id FROM {sql.COMPLETED_SALES}
        JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id))),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, a.buyers, b.buyers AS other_buyers,
        count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY ALL)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id))::INT
        AS pair_rank,
    other_product_id, shared_buyers, shared_buyers / buyers AS confidence,
    confidence * (SELECT count(DISTINCT customer_id) FROM bought) / other_buyers AS lift
FROM pairs QUALIFY pair_rank <= 5"""


def campaign_offers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return up to three email offers per active customer, excluding products already bought."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return campaign.publish_campaign(
        warehouse, as_of, f"{warehouse.root}/_lists/campaign"
    )


CAMPAIGN_OFFERS_SQL = f"""
WITH members AS (SELECT customer_id, rfm_segment FROM ({RFM_SEGMENTS_SQL})),
owned AS (
    SELECT DISTINCT customer_id, rfm_segment, product_id
    FROM {sql.COMPLETED_SALES} JOIN members USING (customer_id) JOIN shop_products USING (product_id)),
related AS (
    SELECT customer_id, other_product_id AS product_id, sum(shared_buyers)::BIGINT AS shared
    FROM owned JOIN ({CROSS_SELL_PAIRS_SQL}) USING (product_id) GROUP BY 1, 2),
popular AS (
    SELECT customer_id, product_id, buyers FROM members JOIN (
        SELECT rfm_segment, product_id, count(*) AS buyers FROM owned GROUP BY ALL
    ) USING (rfm_segment)),
candidates AS (FROM related FULL JOIN popular USING (customer_id, product_id))
SELECT customer_id, email, rfm_segment,
    (row_number() OVER (PARTITION BY customer_id ORDER BY shared DESC, buyers DESC, product_id)
    )::INT AS offer_rank,
    product_id, coalesce(shared, 0) AS affinity, coalesce(buyers, 0) AS segment_buyers
FROM candidates ANTI JOIN owned USING (customer_id, product_id)
JOIN members USING (customer_id) JOIN shop_customers USING (customer_id)
WHERE contains(email, '@') QUALIFY offer_rank <= 3"""
