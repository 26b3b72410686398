"""Validity, referential integrity and business rule checks, reported as rows or as counts.

Sales of every status are checked, and duplicate rows are counted individually. When a check needs
only per-key totals, the fact table is pre-aggregated to one row per key before the join.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.arithmetic import sum_or_zero
from tillwise.functions.ids import with_packed_ids
from tillwise.operators.combining import combine_summaries, union_by_name
from tillwise.operators.joins import join_dimensions
from tillwise.schemas import MONEY, MONEY_SUM, Shop

VALIDITY_CHECKS = (
    "invalid_price",
    "invalid_email",
    "negative_total",
    "invalid_quantity",
    "invalid_rating",
)
ASSESSMENT_CHECKS = (
    *VALIDITY_CHECKS,
    "sale_product_orphan",
    "sale_customer_orphan",
    "review_product_orphan",
    "review_customer_orphan",
    "sale_before_launch",
    "purchase_before_registration",
    "revenue_mismatch",
)
QUALITY_GATES = {
    "consistency": (
        "sale_before_launch",
        "sale_before_registration",
        "revenue_mismatch",
    ),
    "readiness": ("negative_total", "invalid_rating", "null_customer", "null_product"),
}


def invalid_rows(shop: Shop) -> DataFrame:
    """Return one row per validity rule violation, including the invalid value."""

    def find_violations(
        df: DataFrame, key: str, **checks: tuple[Column, str]
    ) -> DataFrame:
        def build_check_result(name: str, is_violated: Column, column: str) -> Column:
            number, email = (
                (None, F.col(column)) if column == "email" else (F.col(column), None)
            )
            return F.struct(
                is_violated.alias("broken"),
                F.lit(name).alias("rule_name"),
                F.lit(number).cast(MONEY).alias("bad_number"),
                F.lit(email).cast("string").alias("bad_email"),
            )

        check_results = F.inline(
            F.array(
                *(build_check_result(name, *check) for name, check in checks.items())
            )
        )
        return df.select(F.col(key).alias("row_id"), check_results).filter("broken")

    return union_by_name(
        find_violations(
            shop.products, "product_id", invalid_price=(rules.invalid_price(), "price")
        ),
        find_violations(
            shop.customers,
            "customer_id",
            invalid_email=(rules.invalid_email(), "email"),
        ),
        find_violations(
            shop.sales,
            "sale_id",
            negative_total=(rules.negative_total(), "total_amount"),
            invalid_quantity=(rules.invalid_quantity(), "quantity"),
        ),
        find_violations(
            shop.reviews, "review_id", invalid_rating=(rules.invalid_rating(), "rating")
        ),
    ).select("rule_name", "row_id", "bad_number", "bad_email")


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose foreign key is null or has no match in the parent table."""
    return join_dimensions(child, {key: parent.select(key)}, "left_anti")


def orphan_rows(shop: Shop) -> DataFrame:
    """Return one row per null or unmatched product or customer key in sales and reviews."""
    facts = {"sale": shop.sales, "review": shop.reviews}
    dimensions = {"product": shop.products, "customer": shop.customers}
    return union_by_name(
        *(
            find_orphans(
                fact_df.select(f"{fact}_id", f"{parent}_id"), parent_df, f"{parent}_id"
            ).select(
                F.lit(f"{fact}_{parent}_orphan").alias("check_name"),
                F.col(f"{fact}_id").alias("row_id"),
                F.col(f"{parent}_id").alias("missing_id"),
            )
            for fact, fact_df in facts.items()
            for parent, parent_df in dimensions.items()
        )
    )


def find_sales_before_launch(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales dated strictly before their product's launch date."""
    orders = sales.select("sale_id", "product_id", "order_date")
    return (
        join_dimensions(
            orders, {"product_id": products.select("product_id", "launch_date")}
        )
        .filter(rules.before_launch())
        .select(
            *orders.columns,
            "launch_date",
            F.datediff("launch_date", "order_date").alias("days_early"),
        )
    )


def find_purchases_before_registration(
    sales: DataFrame, customers: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return customers whose first purchase precedes their registration date.

    With `legacy`, customers with a null in any column are excluded, matching older reports.
    """
    registrations = (customers.dropna() if legacy else customers).select(
        "customer_id", "registration_date"
    )
    return (
        join_dimensions(
            sales.select("customer_id", "order_date"), {"customer_id": registrations}
        )
        .filter(rules.before_registration())
        .groupBy("customer_id", "registration_date")
        .agg(
            F.min("order_date").alias("first_purchase_date"),
            F.count("*").alias("early_sales"),
        )
    )


def revenue_mismatches(
    sales: DataFrame, tolerance: Decimal = rules.TOTAL_TOLERANCE
) -> DataFrame:
    """Return sales whose total is inconsistent with price, quantity, discount and shipping."""
    expected = rules.expected_total()
    return sales.filter(rules.revenue_mismatch(tolerance)).select(
        "sale_id",
        "total_amount",
        expected.cast(MONEY_SUM).alias("expected_total"),
        (F.col("total_amount") - expected).cast(MONEY_SUM).alias("difference"),
    )


def count_violations(shop: Shop, checks: tuple[str, ...]) -> DataFrame:
    """Return a single row with the violation count for each requested check.

    Each fact table is scanned at most twice: once to aggregate by product and evaluate row-level
    rules, and once to aggregate by customer. Only the requested checks are run.
    """
    parent_lookups = _build_parent_lookups(shop.products, shop.customers)
    is_product_orphan = F.col("has_product").isNull()
    is_customer_orphan = F.col("has_customer").isNull()

    def aggregate_checks(
        df: DataFrame,
        row_rules: Mapping[str, Column],
        keys: Sequence[str] = (),
        **join_checks: Column,
    ) -> list[DataFrame]:
        """Evaluate `row_rules` per row, and `join_checks` after grouping by `keys` and joining."""
        row_aggs = {
            name: F.count_if(row_rules[name]).alias(name)
            for name in row_rules
            if name in checks
        }
        join_aggs = [
            count.alias(name) for name, count in join_checks.items() if name in checks
        ]
        if not join_aggs:
            return [df.agg(*row_aggs.values())] if row_aggs else []
        row_rule_totals = [sum_or_zero(name).alias(name) for name in row_aggs]
        if "order_date" in df.columns and "order_date" not in keys:
            row_aggs["order_date"] = F.min("order_date").alias("order_date")
        df, parent_df = (
            with_packed_ids(table, keys[0]) for table in (df, parent_lookups[keys[0]])
        )
        key_counts = df.groupBy(*keys).agg(
            F.count("*").alias("rows"), *row_aggs.values()
        )
        return [
            key_counts.join(parent_df, keys[0], "left").agg(
                *join_aggs, *row_rule_totals
            )
        ]

    sale_rules = {
        "negative_total": rules.negative_total(),
        "invalid_quantity": rules.invalid_quantity(),
        "revenue_mismatch": rules.revenue_mismatch(),
        "correctable_total": rules.corrected_total().isNotNull(),
        "null_customer": F.col("customer_id").isNull(),
        "null_product": F.col("product_id").isNull(),
    }
    # Counting individual sales requires grouping by date; otherwise the first order date is enough.
    date_keys = ["order_date"] if "sale_before_registration" in checks else []
    return combine_summaries(
        *aggregate_checks(shop.products, {"invalid_price": rules.invalid_price()}),
        *aggregate_checks(shop.customers, {"invalid_email": rules.invalid_email()}),
        *aggregate_checks(
            shop.sales,
            sale_rules,
            ["product_id", "order_date"],
            sale_product_orphan=_sum_rows_if(is_product_orphan),
            sale_before_launch=_sum_rows_if(rules.before_launch()),
        ),
        *aggregate_checks(
            shop.sales,
            {},
            ["customer_id", *date_keys],
            sale_customer_orphan=_sum_rows_if(is_customer_orphan),
            sale_before_registration=_sum_rows_if(rules.before_registration()),
            purchase_before_registration=F.count_distinct(
                F.when(rules.before_registration(), F.col("customer_id"))
            ),
        ),
        *aggregate_checks(
            shop.reviews,
            {"invalid_rating": rules.invalid_rating()},
            ["product_id"],
            review_product_orphan=_sum_rows_if(is_product_orphan),
        ),
        *aggregate_checks(
            shop.reviews,
            {},
            ["customer_id"],
            review_customer_orphan=_sum_rows_if(is_customer_orphan),
        ),
    ).select(*checks)


def run_checks(shop: Shop, checks: tuple[str, ...]) -> DataFrame:
    """Return one row per requested check, with its `violations` count and `passed` flag."""
    counts = count_violations(shop, checks).unpivot(
        [], None, "check_name", "violations"
    )
    return counts.withColumn("passed", F.col("violations") == 0)


def quality_verdict(shop: Shop) -> DataFrame:
    """Run the twelve assessment checks and flag whether the dataset passes all of them."""
    all_passed = F.bool_and("passed").over(Window.partitionBy())
    return run_checks(shop, ASSESSMENT_CHECKS).withColumn("dataset_clean", all_passed)


def evaluate_gates(
    shop: Shop, gates: Mapping[str, tuple[str, ...]] = QUALITY_GATES
) -> DataFrame:
    """Run the checks in each quality gate and flag whether the gate passes."""
    gate_by_check = {check: gate for gate, checks in gates.items() for check in checks}
    gate_map = F.create_map(
        *(F.lit(name) for pair in gate_by_check.items() for name in pair)
    )
    return (
        run_checks(shop, tuple(gate_by_check))
        .select(gate_map[F.col("check_name")].alias("gate"), "*")
        .withColumn(
            "gate_passed", F.bool_and("passed").over(Window.partitionBy("gate"))
        )
        .drop("passed")
    )


def daily_sales_quality(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count sales and violations of each rule per order date, including null dates."""
    sale_rules = {
        "negative_total": rules.negative_total(),
        "invalid_quantity": rules.invalid_quantity(),
        "product_orphan": F.col("has_product").isNull(),
        "customer_orphan": F.col("has_customer").isNull(),
        "before_launch": rules.before_launch(),
        "before_registration": rules.before_registration(),
        "revenue_mismatch": rules.revenue_mismatch(),
    }
    return (
        join_dimensions(sales, _build_parent_lookups(products, customers), "left")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("sale_count"),
            *(F.count_if(rule).alias(name) for name, rule in sale_rules.items()),
        )
    )


def join_coverage(shop: Shop) -> DataFrame:
    """Count the sales with a matching product and the reviews with a matching customer."""

    def count_matches(
        table_name: str, fact_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        # Deduplicate the join key, since a freshly loaded parent table may contain duplicate ids.
        matched_counts = (
            fact_df.groupBy(key).count().join(parent_df.select(key).distinct(), key)
        )
        total = sum_or_zero("count").alias("matched_rows")
        return matched_counts.agg(F.lit(table_name).alias("table_name"), total)

    return union_by_name(
        count_matches("sales", shop.sales, shop.products, "product_id"),
        count_matches("reviews", shop.reviews, shop.customers, "customer_id"),
    )


def repeated_keys(shop: Shop) -> DataFrame:
    """Return duplicate sale ids, review ids, ASINs and emails with their row counts."""
    tables_by_key = {
        "sale_id": shop.sales,
        "review_id": shop.reviews,
        "asin": shop.products,
        "email": shop.customers,
    }
    key_values = union_by_name(
        *(
            df.select(F.lit(key).alias("column_name"), F.col(key).alias("key_value"))
            for key, df in tables_by_key.items()
        )
    )
    return (
        key_values.filter(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def _build_parent_lookups(
    products: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    match_flag = F.lit(True)
    return {
        "product_id": products.select(
            "product_id", "launch_date", match_flag.alias("has_product")
        ),
        "customer_id": customers.select(
            "customer_id", "registration_date", match_flag.alias("has_customer")
        ),
    }


def _sum_rows_if(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("rows")))
