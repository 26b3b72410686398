"""Data profiling: completeness, value ranges, distributions and row counts."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillwise.functions.arithmetic import (
    mean,
    money_sum,
    percent,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from tillwise.functions.rules import is_completed
from tillwise.functions.sketches import distinct_sketch, merge_group_key
from tillwise.operators.combining import combine_summaries, union_by_name
from tillwise.operators.ranking import with_running_totals, top_n_per_group
from tillwise.schemas import DATE, MONEY, TEXT, Shop
from tillwise.scratch import materialize
from tillwise.session import run_concurrently

RANGE_COLUMNS = {"products": ["price"], "sales": ["total_amount", "quantity"]}


def _aggregate_per_column(
    tables: Mapping[str, DataFrame],
    build_aggregates: Callable[[StructField], list[Column]],
) -> DataFrame:
    """Return one row of aggregates per column, computed in a single pass over each table."""
    table_stats = {
        name: df.agg(_column_stats_array(df, build_aggregates))
        for name, df in tables.items()
    }
    return _explode_column_stats(
        {name: df.toDF("columns") for name, df in table_stats.items()}, "columns"
    )


def _column_stats_array(
    rows: DataFrame, build_aggregates: Callable[[StructField], list[Column]]
) -> Column:
    """Build an aggregate expression that returns an array with one struct of stats per column."""
    structs = (
        F.struct(F.lit(f.name).alias("column_name"), *build_aggregates(f))
        for f in rows.schema
    )
    return F.array(*structs)


def _explode_column_stats(
    table_stats: Mapping[str, DataFrame], array_col: str
) -> DataFrame:
    matching_tables = (
        (name, df) for name, df in table_stats.items() if array_col in df.columns
    )
    return union_by_name(
        *(
            df.select(F.lit(n).alias("table_name"), F.inline(array_col))
            for n, df in matching_tables
        )
    )


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing values (null or floating-point NaN) in each column."""
    return _with_missing_percentage(
        _aggregate_per_column(tables, _missing_value_aggregates)
    )


def _missing_value_aggregates(field: StructField) -> list[Column]:
    is_missing = F.col(field.name).isNull()
    if field.dataType.typeName() in ("float", "double"):
        is_missing |= F.isnan(field.name)
    return [
        F.count_if(is_missing).alias("missing_count"),
        F.count("*").alias("row_count"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
    ]


def _with_missing_percentage(column_stats: DataFrame) -> DataFrame:
    missing_pct = rounded_ratio(F.col("missing_count") * 100, "row_count").cast(
        "decimal(5,2)"
    )
    return column_stats.select(
        "table_name",
        "column_name",
        "missing_count",
        missing_pct.alias("missing_percentage"),
        "data_type",
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column counts and sums for reconciliation with the source system.

    Strings are summed by length, dates as days since the Unix epoch, and booleans as 1 or 0.
    """

    def build_aggregates(field: StructField) -> list[Column]:
        numeric_value = {TEXT: F.length, DATE: F.unix_date}.get(field.dataType, F.col)(
            field.name
        )
        return [
            F.count("*").alias("rows_loaded"),
            F.count(field.name).alias("non_null_count"),
            sum_or_zero(numeric_value.cast("decimal(22,2)")).alias("control_sum"),
        ]

    return _aggregate_per_column(tables, build_aggregates)


def approx_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate each column's distinct count, shuffling HLL sketches instead of raw values."""

    def build_sketches(rows: DataFrame) -> DataFrame:
        summaries = (
            F.struct(
                F.count(name).alias("rows"), distinct_sketch(name).alias("values")
            ).alias(name)
            for name in rows.columns
        )
        return rows.groupBy(merge_group_key()).agg(*summaries).select(*rows.columns)

    def build_aggregates(field: StructField) -> list[Column]:
        summary = F.col(field.name)
        return [
            sum_or_zero(summary["rows"]).alias("non_null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(summary["values"])).alias(
                "distinct_estimate"
            ),
        ]

    return _aggregate_per_column(
        {name: build_sketches(df) for name, df in tables.items()}, build_aggregates
    )


def numeric_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the minimum and maximum of each given monetary or integer column."""
    return _aggregate_per_column({"": rows.select(*columns)}, _range_aggregates).drop(
        "table_name"
    )


def _range_aggregates(field: StructField) -> list[Column]:
    return [
        F.min(field.name).cast(MONEY).alias("min_value"),
        F.max(field.name).cast(MONEY).alias("max_value"),
    ]


def value_distribution(
    rows: DataFrame, column: str, top: int | None = None, in_value_order: bool = False
) -> DataFrame:
    """Count the occurrences of each value in a column, ranked by descending frequency by default.

    Scales to high-cardinality columns. Nulls are excluded from the output but included in the
    percentage denominator.
    """
    order_by = (
        [F.col("value")] if in_value_order else [F.desc("row_count"), F.col("value")]
    )
    counts = rows.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )
    measures = {
        "value_rank": F.isnotnull("value").cast("int"),
        "rows": F.col("row_count"),
    }
    distribution = (
        with_running_totals(counts, order_by, measures)
        .filter(F.isnotnull("value"))
        .select(
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value_text"),
            "row_count",
            percent("row_count", "rows_overall").alias("percentage"),
            F.col("value_rank").cast("int"),
        )
    )
    return (
        distribution if top is None else distribution.filter(F.col("value_rank") <= top)
    )


def run_chi_square_tests(
    rows: DataFrame, outcome: str, attributes: Sequence[str]
) -> DataFrame:
    """Run Pearson's chi-square test for each string attribute against a low-cardinality outcome.

    Null is treated as its own attribute category. `cramers_v` is the effect size from 0 to 1, which
    matters more than significance on large tables. Unlike `ChiSquareTest`, this has no limit on
    attribute cardinality.
    """
    outcome_counts = dict(rows.groupBy(outcome).count().collect())
    total = sum(outcome_counts.values())

    def chi_square_term(value: str) -> Column:
        expected = F.count("*").cast("double") * outcome_counts[value] / total
        return (F.count_if(F.col(outcome).eqNullSafe(value)) - expected) ** 2 / expected

    chi_square = F.sum("deviation")
    num_categories = F.count("*")
    min_dimension = F.least(num_categories, F.lit(len(outcome_counts)))
    return (
        rows.unpivot(outcome, list(attributes), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(
            F.count("*").alias("rows"),
            sum(map(chi_square_term, outcome_counts), F.lit(0.0)).alias("deviation"),
        )
        .groupBy("attribute")
        .agg(
            F.sum("rows").alias("row_count"),
            chi_square.alias("chi_square"),
            ((num_categories - 1) * (len(outcome_counts) - 1)).alias(
                "degrees_of_freedom"
            ),
            F.sqrt(safe_divide(chi_square, (min_dimension - 1) * total)).alias(
                "cramers_v"
            ),
        )
    )


def profile_shop(shop: Shop) -> dict[str, DataFrame]:
    """Compute `completeness`, `shop_ranges` and `dataset_profile` from a shared pass per table."""
    table_stats = _aggregate_tables(shop)
    jobs = (partial(materialize, df) for df in table_stats.values())
    table_stats = dict(
        zip(table_stats, run_concurrently(shop.sales.sparkSession, jobs))
    )
    return {
        "completeness": _with_missing_percentage(
            _explode_column_stats(table_stats, "missing")
        ),
        "ranges": _explode_column_stats(table_stats, "ranges").drop("table_name"),
        "profile": _build_dataset_profile(shop, table_stats),
    }


def shop_ranges(shop: Shop) -> DataFrame:
    """Return the minimum and maximum price, sale total and quantity."""
    tables = shop.tables()
    return union_by_name(
        *(
            numeric_ranges(tables[name], *columns)
            for name, columns in RANGE_COLUMNS.items()
        )
    )


def shop_distributions(shop: Shop) -> DataFrame:
    """Return the distributions of category, country (top five), order status and rating."""
    jobs = [
        partial(value_distribution, shop.products, "category"),
        partial(value_distribution, shop.customers, "country", top=5),
        partial(value_distribution, shop.sales, "order_status"),
        partial(value_distribution, shop.reviews, "rating", in_value_order=True),
    ]
    return union_by_name(*run_concurrently(shop.sales.sparkSession, jobs))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, with the total across all tables in `total_rows`."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return union_by_name(*counts).withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    )


def dataset_profile(shop: Shop, top_countries: int = 3) -> DataFrame:
    """Summarize the dataset's size, date range, revenue and coverage in a single row."""
    return _build_dataset_profile(shop, _aggregate_tables(shop), top_countries)


def _aggregate_tables(shop: Shop) -> dict[str, DataFrame]:
    """Return one row of aggregates per table. Spark prunes any that a report does not select."""
    revenue = F.when(is_completed(), F.col("total_amount"))
    is_verified = F.col("verified_purchase")
    aggregates = {
        "products": [
            F.min("launch_date").alias("first_launch"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        ],
        "customers": [F.min("registration_date").alias("first_registration")],
        "sales": [
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            money_sum(revenue).alias("total_revenue"),
            mean(revenue).alias("avg_order_value"),
            percent(F.count_if(is_completed()), F.count("*")).alias("completion_pct"),
        ],
        "reviews": [
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
            F.avg("rating").alias("avg_rating"),
            percent(F.count_if(is_verified), F.count(is_verified)).alias(
                "verified_pct"
            ),
        ],
    }
    for name, columns in RANGE_COLUMNS.items():
        aggregates[name].append(
            _column_stats_array(
                shop.tables()[name].select(columns), _range_aggregates
            ).alias("ranges")
        )
    return {
        name: df.agg(
            F.count("*").alias(name),
            _column_stats_array(df, _missing_value_aggregates).alias("missing"),
            *aggregates[name]
        )
        for name, df in shop.tables().items()
    }


def _build_dataset_profile(
    shop: Shop, table_stats: Mapping[str, DataFrame], top_countries: int = 3
) -> DataFrame:
    product_stats = shop.products.agg(
        F.count_distinct("category").alias("categories"),
        F.count_distinct("brand").alias("brands"),
    )
    customers_per_country = (
        shop.customers.filter(F.isnotnull("country")).groupBy("country").count()
    )
    country_count = customers_per_country.agg(F.count("*").alias("countries"))
    top_country_names = top_n_per_group(
        customers_per_country, [F.desc("count"), "country"], top_countries, "place"
    ).agg(
        F.expr("listagg(country, ', ') WITHIN GROUP (ORDER BY place)").alias(
            "top_countries"
        )
    )
    scalar_stats = (df.drop("missing", "ranges") for df in table_stats.values())
    min_date = F.least(
        "first_launch", "first_registration", "first_order", "first_review"
    )
    max_date = F.greatest("last_order", "last_review")
    return combine_summaries(
        *scalar_stats, product_stats, country_count, top_country_names
    ).select(
        sum(F.col(name) for name in Shop._fields).alias("total_records"),
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        F.datediff(max_date, min_date).alias("span_days"),
        "total_revenue",
        "avg_order_value",
        "completion_pct",
        "countries",
        "top_countries",
        "categories",
        "brands",
        "min_price",
        "max_price",
        "avg_rating",
        "verified_pct",
    )
