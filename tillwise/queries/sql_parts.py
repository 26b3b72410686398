"""Pieces that the DuckDB statements beside the queries have in common."""

from datetime import date

from tillwise.queries import REPORT_DATE

COMPLETED_SALES = "(SELECT * FROM shop_sales WHERE order_status = 'completed')"
EXPECTED_TOTAL = (
    "(unit_price::DECIMAL(24, 2) * quantity - discount_amount + shipping_cost)"
)
IS_TOTAL_MISMATCH = f"abs(total_amount - {EXPECTED_TOTAL}) > 0.01"


def total(amount: str) -> str:
    """A sum of money that is 0 over nothing."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(22, 2)"


def divide_and_round(
    numerator: str, denominator: str, places: int = 2, half_even: bool = True
) -> str:
    """An amount divided by a count, rounded in integer arithmetic."""
    scaled = f"(abs(({numerator})::DECIMAL(35, 2) * 100)::HUGEINT * {10**places})"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * 100)"
    nearest = f"(2 * {scaled} + {divisor}) // (2 * {divisor})"
    if half_even:
        nearest += f" - (2 * {scaled} % (4 * {divisor}) = {divisor})::INT"
    signed = f"(sign({numerator}) * ({nearest}))::DECIMAL(34, 0)"
    return f"({signed} * {10**-places})::DECIMAL({20 + places}, {places})"


def rounded_mean(value: str, places: int = 2, half_even: bool = True) -> str:
    """The exact mean of amounts or counts, rounded."""
    return divide_and_round(f"sum({value})", f"count({value})", places, half_even)


def active_customers(
    as_of: date = REPORT_DATE, only_earlier_sales: bool = False
) -> str:
    """Customers with a completed sale, and the measures of those sales."""
    return f"""(
    SELECT customer_id, country,
        count(*) AS total_orders,
        count(total_amount) AS priced_orders,
        {total("total_amount")} AS total_revenue,
        coalesce(avg(total_amount), 0) AS avg_order_value,
        coalesce(DATE '{as_of}' - max(order_date), 9999)::INT AS days_since_last_order,
        coalesce(max(order_date), registration_date)
            - coalesce(min(order_date), registration_date) + 1 AS lifetime_days,
        coalesce(total_orders * 30 / lifetime_days, 0) AS purchase_frequency
    FROM {COMPLETED_SALES} JOIN shop_customers USING (customer_id)
    WHERE {f"order_date < DATE '{as_of}'" if only_earlier_sales else "true"}
    GROUP BY customer_id, country, registration_date)"""


def with_lifetime_value(customers: str, months_if_long_silent: int = 6) -> str:
    """The customers with their lifetime values by the recency rule."""
    at_own_pace = divide_and_round(
        "total_revenue * (predicted_lifetime_months * total_orders * 30)::INT",
        "priced_orders * lifetime_days",
    )
    at_least_pace = divide_and_round(
        "total_revenue * predicted_lifetime_months", "priced_orders * 10"
    )
    return f"""(
SELECT *, total_revenue AS historical_clv,
    greatest(purchase_frequency, 0.1) AS predicted_monthly_orders,
    CASE WHEN days_since_last_order < 90 THEN 24 WHEN days_since_last_order < 180 THEN 12
        ELSE {months_if_long_silent} END AS predicted_lifetime_months,
    coalesce(if(300 * total_orders > lifetime_days, {at_own_pace}, {at_least_pace}), 0)
        AS predicted_clv,
    (historical_clv + predicted_clv)::DECIMAL(22, 2) AS total_clv,
    CASE WHEN total_clv >= 5000 THEN 'Platinum' WHEN total_clv >= 2000 THEN 'Gold'
        WHEN total_clv >= 1000 THEN 'Silver' WHEN total_clv >= 500 THEN 'Bronze' ELSE 'Basic' END
        AS clv_tier
FROM {customers})"""


def rating_band(rating: str) -> str:
    """The band of a mean rating."""
    return f"""CASE WHEN {rating} >= 4.5 THEN 'Excellent' WHEN {rating} >= 4 THEN 'Good'
        WHEN {rating} >= 3.5 THEN 'Average' WHEN {rating} >= 3 THEN 'Below Average'
        WHEN {rating} > 0 THEN 'Poor' ELSE 'No Ratings' END"""


def monthly_trends(sales: str) -> str:
    """The monthly trends of a table of sales."""
    return f"""
SELECT date_trunc('month', order_date)::DATE AS month_date,
    year(month_date)::INT AS year, month(month_date)::INT AS month_number,
    count(*) AS total_transactions,
    {total("total_amount")} AS monthly_revenue,
    avg(total_amount) AS avg_order_value,
    coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
    count(DISTINCT customer_id) AS unique_customers,
    {total("if(category = 'Electronics', total_amount, 0)")} AS electronics_revenue,
    {total("if(category = 'Clothing', total_amount, 0)")} AS clothing_revenue,
    {total("if(category = 'Home & Kitchen', total_amount, 0)")} AS home_kitchen_revenue,
    {total("if(category = 'Books', total_amount, 0)")} AS books_revenue,
    {total("if(category = 'Sports', total_amount, 0)")} AS sports_revenue,
    (monthly_revenue / nullif(lag(monthly_revenue) OVER (ORDER BY month_date), 0) - 1) * 100
        AS revenue_mom_growth,
    (unique_customers / nullif(lag(unique_customers) OVER (ORDER BY month_date), 0) - 1) * 100
        AS customer_mom_growth,
    strftime(month_date, '%Y-%m') AS year_month
FROM {sales} JOIN shop_products USING (product_id)
WHERE order_status = 'completed' AND order_date IS NOT NULL
GROUP BY month_date"""


def parse_date(text: str) -> str:
    """Delivered text as a date, or null."""
    written = (
        f"regexp_extract({text}, '^ *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]|$)', 1)"
    )
    return f"(CASE WHEN {written} >= '0001' THEN try_cast({written} AS DATE) END)"


def parse_number(text: str, kind: str = "DECIMAL(12, 2)") -> str:
    """Delivered text as a number, or null."""
    number = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    exact = f"try_cast(try_cast({text} AS DECIMAL(38, 20)) AS {kind})"
    return f"(CASE WHEN regexp_full_match({text}, '{number}') THEN {exact} END)"


def parse_boolean(text: str) -> str:
    """Delivered text as a boolean, or null."""
    return f"(CASE lower(trim({text}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def select_amounts(*names: str) -> str:
    """Select list: delivered amounts, 0 where unreadable."""
    return ", ".join(f"coalesce({parse_number(name)}, 0) AS {name}" for name in names)


def texts(*names: str) -> str:
    """Select list: delivered texts, null where empty."""
    return ", ".join(f"nullif({name}, '') AS {name}" for name in names)


def replace_line_breaks(name: str) -> str:
    """Select item: delivered text with spaces for line breaks, null where empty."""
    return rf"regexp_replace(nullif({name}, ''), '[\r\n]', ' ', 'g') AS {name}"


TYPED_SALE_COLUMNS = f"""{texts("sale_id", "product_id", "customer_id")},
    {parse_date("order_date")} AS order_date,
    {parse_number("quantity", "INT")} AS quantity,
    {select_amounts("unit_price", "total_amount", "discount_amount", "shipping_cost")},
    {texts("payment_method")}, {replace_line_breaks("shipping_address")}, {texts("order_status")}"""


def get_latest_records(table: str, key: str) -> str:
    """The winning delivered record of each id, with the number of its records."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {key}) AS records_seen FROM {table} WHERE {key} <> ''
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, record_no DESC) = 1)"""
