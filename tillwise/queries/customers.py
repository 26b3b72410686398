"""Customer features, RFM segments, lifetime value and the customer lifecycle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import features, lifecycle, lifetime_value, profiling, rfm
from tillwise.operators.quantiles import approx_quantiles
from tillwise.queries import REPORT_DATE
from tillwise.queries import sql_parts as sql
from tillwise.scratch import materialize
from tillwise.sources.dataset import read_shop, read_table

SIX_MONTHS_EARLIER = date(2025, 1, 1)
ONE_YEAR_EARLIER = date(2024, 7, 1)


def _read_customers_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "customers"), read_table(
        spark, data_dir, "sales"
    )


def _load_active_customers(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return features.active_customers(*_read_customers_and_sales(spark, data_dir), as_of)


def customer_sales_stats(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute completed orders, revenue and recency per customer ID, including orphan IDs."""
    return features.customer_sales_stats(read_table(spark, data_dir, "sales"), as_of)


CUSTOMER_SALES_STATS_SQL = f"""
SELECT customer_id, count(*) AS total_orders, {sql.total("total_amount")} AS total_revenue,
    coalesce(avg(total_amount), 0) AS avg_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(DATE '{REPORT_DATE}' - last_order_date, 9999)::INT AS days_since_last_order
FROM {sql.COMPLETED_SALES} WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and average rating per customer ID, including orphan IDs."""
    return features.customer_review_stats(read_table(spark, data_dir, "reviews"))


CUSTOMER_REVIEW_STATS_SQL = """
SELECT customer_id, count(*) AS total_reviews, avg(rating) AS avg_rating_given
FROM shop_reviews WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_product_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct categories and brands purchased per customer ID, including orphan IDs."""
    shop = read_shop(spark, data_dir)
    return features.customer_product_diversity(shop.sales, shop.products)


CUSTOMER_PRODUCT_DIVERSITY_SQL = f"""
SELECT customer_id, count(DISTINCT category) AS categories_purchased,
    count(DISTINCT brand) AS brands_purchased
FROM {sql.COMPLETED_SALES} JOIN shop_products USING (product_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build spend, review, product diversity and purchase frequency features per customer."""
    features_df = features.customer_features(read_shop(spark, data_dir), as_of)
    return features_df.select(*features.PROFILE_COLUMNS, *features.MEASURE_COLUMNS)


CUSTOMER_FEATURES_SQL = f"""
SELECT *, (last_order_date - first_order_date + 1)::INT AS customer_lifetime_days,
    coalesce(total_orders * 30 / customer_lifetime_days, 0) AS purchase_frequency
FROM (
    SELECT customer_id, customer_code, first_name, last_name, email, country, age_group, gender,
        registration_date,
        coalesce(total_orders, 0) AS total_orders,
        coalesce(total_revenue, 0) AS total_revenue,
        coalesce(avg_order_value, 0) AS avg_order_value,
        coalesce(first_order_date, registration_date) AS first_order_date,
        coalesce(last_order_date, registration_date) AS last_order_date,
        coalesce(days_since_last_order, 9999) AS days_since_last_order,
        coalesce(total_reviews, 0) AS total_reviews,
        coalesce(avg_rating_given, 0) AS avg_rating_given,
        coalesce(categories_purchased, 0) AS categories_purchased,
        coalesce(brands_purchased, 0) AS brands_purchased
    FROM shop_customers
    LEFT JOIN ({CUSTOMER_SALES_STATS_SQL}) USING (customer_id)
    LEFT JOIN ({CUSTOMER_REVIEW_STATS_SQL}) USING (customer_id)
    LEFT JOIN ({CUSTOMER_PRODUCT_DIVERSITY_SQL}) USING (customer_id))"""


def customer_monthly_snapshots(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Snapshot each buyer's recency, frequency and revenue at month start for the last 24 months."""
    return lifecycle.monthly_snapshots(
        *_read_customers_and_sales(spark, data_dir), as_of
    )


CUSTOMER_MONTHLY_SNAPSHOTS_SQL = f"""
SELECT snapshot_date, customer_id, count(*) AS total_orders,
    {sql.total("total_amount")} AS total_revenue,
    (snapshot_date - max(order_date))::INT AS days_since_last_order,
    count(*) * 30 / (max(order_date) - min(order_date) + 1) AS purchase_frequency
FROM {sql.COMPLETED_SALES} JOIN shop_customers USING (customer_id)
JOIN (SELECT (DATE '{REPORT_DATE}' - to_months(range::INT))::DATE AS snapshot_date FROM range(24))
    ON order_date < snapshot_date
GROUP BY snapshot_date, customer_id"""


def _rfm_scored_sql(customers_sql: str, partition_by: str = "0") -> str:
    """Build a subquery that adds RFM scores and segments within each `partition_by` group."""
    return f"""(
WITH people AS (SELECT *, [{partition_by}] AS peers FROM {customers_sql}),
measured AS (
    SELECT peers, customer_id, 'r' AS measure, days_since_last_order::DECIMAL(22, 2) AS v
    FROM people
    UNION ALL SELECT peers, customer_id, 'f', total_orders FROM people
    UNION ALL SELECT peers, customer_id, 'm', total_revenue FROM people),
placed AS (
    SELECT *, row_number() OVER rising - 1 AS place,
        dense_rank() OVER (PARTITION BY peers, measure ORDER BY v) AS value_rank,
        coalesce(lead(v) OVER rising, v) AS next_v,
        count(*) OVER everyone AS n, count(DISTINCT v) OVER everyone AS d
    FROM measured
    WINDOW everyone AS (PARTITION BY peers, measure),
        rising AS (PARTITION BY peers, measure ORDER BY v, customer_id)),
scales AS (
    SELECT peers, measure,
        list_sort(list(DISTINCT v + (next_v - v) * ((n - 1) * j % 5)::INT * 0.2)) AS edges
    FROM placed JOIN range(6) AS fifths(j) ON place = (n - 1) * j // 5 GROUP BY peers, measure),
scores AS (
    SELECT customer_id, measure, 1 + len([e FOR e IN edges[2:-2] IF e < v]) AS bin,
        (CASE WHEN d <= 5 THEN ceil(5 * if(measure = 'r', d + 1 - value_rank, value_rank) / d)
            WHEN measure = 'r' THEN len(edges) - bin ELSE bin END)::INT AS score
    FROM placed JOIN scales USING (peers, measure))
SELECT *, CASE
    WHEN least(r_score, f_score, m_score) >= 4 THEN 'VIP Champions'
    WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
    WHEN m_score >= 4 THEN 'Big Spenders'
    WHEN m_score >= 3 AND r_score <= 2 THEN 'At Risk'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score >= 3 AND f_score >= 3 THEN 'Promising'
    ELSE 'Standard Customers' END AS rfm_segment
FROM people JOIN (
    SELECT customer_id, max(score) FILTER (measure = 'r') AS r_score,
        max(score) FILTER (measure = 'f') AS f_score, max(score) FILTER (measure = 'm') AS m_score
    FROM scores GROUP BY customer_id) USING (customer_id))"""


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score active customers from 1 to 5 on recency, frequency and monetary value."""
    scored_df = rfm.rfm_customers(*_read_customers_and_sales(spark, data_dir), as_of)
    return scored_df.select("customer_id", *rfm.RFM_MEASURES, *rfm.RFM_SCORE_SPECS)


RFM_SCORES_SQL = f"""
SELECT customer_id, days_since_last_order, total_orders, total_revenue, r_score, f_score, m_score
FROM {_rfm_scored_sql(sql.active_customers())}"""


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score active customers and assign each to one of seven RFM segments."""
    scored_df = rfm.rfm_customers(*_read_customers_and_sales(spark, data_dir), as_of)
    return scored_df.select("customer_id", *rfm.RFM_SCORE_SPECS, "rfm_segment")


RFM_SEGMENTS_SQL = f"""
SELECT customer_id, r_score, f_score, m_score, rfm_segment FROM {_rfm_scored_sql(sql.active_customers())}"""


def rfm_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Which RFM segments bring in the revenue."""
    return rfm.rfm_summary(
        rfm.rfm_customers(*_read_customers_and_sales(spark, data_dir), as_of)
    )


RFM_SUMMARY_SQL = f"""
SELECT rfm_segment, count(*) AS customer_count,
    {sql.rounded_mean("total_revenue")} AS avg_revenue,
    {sql.total("total_revenue")} AS total_segment_revenue,
    {sql.rounded_mean("total_orders")} AS avg_orders,
    {sql.rounded_mean("days_since_last_order")} AS avg_days_since_last,
    (round_even(round(favg(avg_order_value) * 100, 7), 0) / 100)::DECIMAL(22, 2) AS avg_order_value,
    100 * customer_count / sum(customer_count) OVER () AS customer_pct,
    100 * total_segment_revenue / nullif(sum(total_segment_revenue) OVER (), 0) AS revenue_pct
FROM {_rfm_scored_sql(sql.active_customers())} GROUP BY rfm_segment"""


def rfm_scores_by_country(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute RFM scores for active customers within each country."""
    scored_df = rfm.rfm_customers(
        *_read_customers_and_sales(spark, data_dir), as_of, by=["country"]
    )
    return scored_df.select("customer_id", "country", *rfm.RFM_SCORE_SPECS)


RFM_SCORES_BY_COUNTRY_SQL = f"""
SELECT customer_id, country, r_score, f_score, m_score
FROM {_rfm_scored_sql(sql.active_customers(), "country")}"""


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    start_date: date = SIX_MONTHS_EARLIER,
    end_date: date = REPORT_DATE,
) -> DataFrame:
    """Summarize RFM segment transitions between `start_date` and `end_date`."""
    return rfm.segment_migration(
        *_read_customers_and_sales(spark, data_dir), start_date, end_date
    )


RFM_SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(a.rfm_segment, 'Inactive') AS from_segment, b.rfm_segment AS to_segment,
    count(*) AS customer_count,
    {sql.total("b.total_revenue - coalesce(a.total_revenue, 0)")} AS revenue_change,
    100 * customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS from_pct
FROM {_rfm_scored_sql(sql.active_customers(SIX_MONTHS_EARLIER, only_earlier_sales=True))} a
RIGHT JOIN {_rfm_scored_sql(sql.active_customers(only_earlier_sales=True))} b USING (customer_id)
GROUP BY from_segment, to_segment"""


def segment_demographics(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run chi-square independence tests of RFM segment against country, age group and gender."""
    attributes = ["country", "age_group", "gender"]
    active_df = _load_active_customers(spark, data_dir, as_of).select(
        *attributes, *rfm.RFM_MEASURES
    )
    segmented_df = rfm.with_rfm(materialize(active_df))
    return profiling.run_chi_square_tests(segmented_df, "rfm_segment", attributes)


SEGMENT_DEMOGRAPHICS_SQL = f"""
WITH people AS (
    SELECT rfm_segment, attribute, [value] AS value
    FROM (FROM ({RFM_SEGMENTS_SQL}) JOIN shop_customers USING (customer_id))
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (country, age_group, gender))),
cells AS (
    SELECT *, with_value * in_segment / n AS expected
    FROM (SELECT attribute, value, count(*) AS with_value FROM people GROUP BY ALL)
    JOIN (SELECT attribute, rfm_segment, count(*) AS in_segment FROM people GROUP BY ALL)
        USING (attribute)
    JOIN (SELECT attribute, count(*) AS n FROM people GROUP BY ALL) USING (attribute)
    LEFT JOIN (SELECT *, count(*) AS observed FROM people GROUP BY ALL)
        USING (attribute, value, rfm_segment))
SELECT attribute, n AS row_count,
    sum((coalesce(observed, 0) - expected) ** 2 / expected) AS chi_square,
    (count(DISTINCT value) - 1) * (count(DISTINCT rfm_segment) - 1) AS degrees_of_freedom,
    sqrt(chi_square / n / nullif(least(count(DISTINCT value), count(DISTINCT rfm_segment)) - 1, 0))
        AS cramers_v
FROM cells GROUP BY attribute, n"""


def approx_rfm_edges(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the RFM score, churn label and high-value quantile thresholds in one pass."""
    percentiles = (20, 40, 60, 70, 75, 80)
    edges_df = approx_quantiles(
        _load_active_customers(spark, data_dir, as_of), rfm.RFM_MEASURES, percentiles
    )
    return edges_df.toDF("measure_name", "quantile_pct", "customer_count", "edge_value")


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute historical, predicted and total lifetime value (CLV) and tier per active customer."""
    return lifetime_value.with_lifetime_value(
        _load_active_customers(spark, data_dir, as_of)
    ).select(
        "customer_id",
        "historical_clv",
        "predicted_monthly_orders",
        "predicted_lifetime_months",
        "predicted_clv",
        "total_clv",
        "clv_tier",
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, historical_clv, predicted_monthly_orders, predicted_lifetime_months,
    predicted_clv, total_clv, clv_tier
FROM {sql.with_lifetime_value(sql.active_customers())}"""


def clv_tier_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate customer counts and lifetime value by CLV tier."""
    return lifetime_value.summarize_tiers(
        customer_lifetime_value(spark, data_dir, as_of)
    )


CLV_TIER_SUMMARY_SQL = f"""
SELECT clv_tier, count(*) AS customer_count, {sql.rounded_mean("total_clv")} AS avg_total_clv,
    {sql.total("total_clv")} AS tier_value,
    {sql.rounded_mean("historical_clv")} AS avg_historical_clv,
    {sql.rounded_mean("predicted_clv")} AS avg_predicted_clv,
    100 * tier_value / nullif(sum(tier_value) OVER (), 0) AS value_pct
FROM ({CUSTOMER_LIFETIME_VALUE_SQL}) GROUP BY clv_tier"""


def clv_backtest(
    spark: SparkSession, data_dir: str, start_date: date = ONE_YEAR_EARLIER
) -> DataFrame:
    """Compare the rule-based CLV forecast with actual revenue for the year from `start_date`."""
    return lifetime_value.backtest(
        *_read_customers_and_sales(spark, data_dir), start_date
    )


CLV_BACKTEST_SQL = f"""
SELECT clv_tier, count(*) AS customer_count, sum(forecast) AS forecast_revenue,
    {sql.total("actual")} AS actual_revenue, avg(abs(forecast - actual)) AS mean_abs_error
FROM (
    SELECT clv_tier,
        avg_order_value * predicted_monthly_orders * least(predicted_lifetime_months, 12)
            AS forecast,
        (SELECT {sql.total("total_amount")} FROM {sql.COMPLETED_SALES} s
         WHERE s.customer_id = c.customer_id
            AND order_date >= DATE '{ONE_YEAR_EARLIER}' AND order_date < DATE '{REPORT_DATE}')
            AS actual
    FROM {sql.with_lifetime_value(sql.active_customers(ONE_YEAR_EARLIER, only_earlier_sales=True))} c)
GROUP BY clv_tier"""


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active customers by revenue and compute the cumulative revenue share."""
    return lifetime_value.value_concentration(
        _load_active_customers(spark, data_dir, REPORT_DATE)
    )


VALUE_CONCENTRATION_SQL = f"""
SELECT customer_id, total_revenue, row_number() OVER best AS revenue_rank,
    (sum(total_revenue) OVER best)::DECIMAL(22, 2) AS cumulative_revenue,
    100 * revenue_rank / count(*) OVER () AS customer_pct,
    100 * cumulative_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_pct
FROM {sql.active_customers()} WINDOW best AS (ORDER BY total_revenue DESC, customer_id)"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue by first-purchase cohort."""
    return lifecycle.cohort_retention(*_read_customers_and_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH sales AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM {sql.COMPLETED_SALES} SEMI JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS buying_customers,
    100 * buying_customers / cohort_size AS retention_pct, {sql.total("total_amount")} AS revenue
FROM sales JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""


def customer_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activated customers per registration month, overall and within 30 and 90 days."""
    return lifecycle.activation_by_month(*_read_customers_and_sales(spark, data_dir))


CUSTOMER_ACTIVATION_SQL = f"""
SELECT date_trunc('month', registration_date)::DATE AS registration_month,
    count(DISTINCT customer_id) AS registered,
    count(DISTINCT customer_id) FILTER (sale_id IS NOT NULL) AS activated,
    count(DISTINCT customer_id) FILTER (order_date <= registration_date + 30) AS within_30_days,
    count(DISTINCT customer_id) FILTER (order_date <= registration_date + 90) AS within_90_days,
    100 * activated / registered AS activation_pct
FROM shop_customers LEFT JOIN {sql.COMPLETED_SALES} USING (customer_id) GROUP BY registration_month"""


def return_after_silence(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute reactivation rates for inactivity thresholds from one month to one year."""
    return lifecycle.return_after_silence(
        *_read_customers_and_sales(spark, data_dir), as_of
    )


RETURN_AFTER_SILENCE_SQL = f"""
WITH days AS (
    SELECT DISTINCT customer_id, order_date FROM {sql.COMPLETED_SALES}
    JOIN shop_customers USING (customer_id) WHERE order_date < DATE '{REPORT_DATE}'),
gaps AS (
    SELECT b.order_date AS ended, coalesce(ended, DATE '{REPORT_DATE}') - a.order_date AS length
    FROM days a
    ASOF LEFT JOIN days b ON a.customer_id = b.customer_id AND a.order_date < b.order_date)
SELECT silent_days, count(length) AS silences, count(ended) AS returned,
    100 * returned / nullif(silences, 0) AS return_pct
FROM unnest({list(lifecycle.INACTIVITY_THRESHOLDS_DAYS)}) AS bars(silent_days) LEFT JOIN gaps ON length > silent_days
GROUP BY silent_days HAVING EXISTS (FROM gaps)"""
