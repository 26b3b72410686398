"""Synthetic shop tables of any size, for tests that need realistic distributions.

Every value is derived from a hash of the seed, row number and column, so the output is
deterministic regardless of partitioning. Sales and reviews sample their products and customers by
joining on a random row number.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.draws import stable_id, uniform_draw
from tillwise.functions.rules import expected_total
from tillwise.operators.joins import join_dimensions
from tillwise.operators.ranking import with_row_number
from tillwise.operators.repairs import drop_null_foreign_keys
from tillwise.schemas import MONEY, SALES_SCHEMA, Shop
from tillwise.scratch import materialize

# Minimum and maximum list price per category.
PRICE_RANGES = {
    "Electronics": (25, 1500),
    "Clothing": (15, 250),
    "Home & Kitchen": (12, 600),
    "Books": (8, 45),
    "Sports": (20, 400),
}
# Categorical column values, with probabilities where the distribution is not uniform.
COUNTRIES = ("US", "UK", "Canada", "Germany", "France", "Australia", "India", "Japan")
AGE_GROUPS = ("18-25", "26-35", "36-45", "46-55", "56-65", "65+")
GENDERS = ("Male", "Female", "Other")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Wallet", "Bank Transfer")
STATUS_SHARES = {
    "completed": 0.82,
    "shipped": 0.10,
    "processing": 0.05,
    "cancelled": 0.03,
}
RATING_SHARES = {1: 0.04, 2: 0.06, 3: 0.12, 4: 0.38, 5: 0.40}

# Vocabulary for generating names, product lines and review text.
SYLLABLES = (
    "al",
    "bre",
    "cor",
    "da",
    "el",
    "fen",
    "ga",
    "hil",
    "is",
    "jo",
    "ka",
    "lun",
    "mo",
)
PRODUCT_LINES = ("Basics", "Classics", "Essentials", "Premium", "Seasonal")
REVIEW_SUBJECTS = (
    "The quality",
    "The finish",
    "The packaging",
    "The size",
    "The value",
)
VERDICTS_BY_RATING = (
    "is dreadful",
    "falls short",
    "is acceptable",
    "is good",
    "is outstanding",
)

BRANDS_PER_CATEGORY = 5
HEAVY_BUYER_SHARE = 0.1
HEAVY_BUYER_SALES_SHARE = 0.3
REVIEWS_BY_BUYERS = 0.8
REVIEWS_OF_OWN_PURCHASES = 0.7
VERIFIED_SHARE = 0.85


@dataclass(frozen=True)
class _RowRandom:
    """Deterministic random values keyed on the `id` column. The same salt gives the same draw."""

    table: str
    seed: int

    def share(self, salt: str) -> Column:
        return uniform_draw(F.col("id"), self.seed, f"{self.table}.{salt}")

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        return F.floor(self.share(salt) * upper_bound)

    def one_of(self, salt: str, values: Sequence) -> Column:
        return F.lit(list(values))[self.below(salt, len(values))]

    def weighted(self, salt: str, probabilities: Mapping) -> Column:
        thresholds = list(accumulate(probabilities.values()))[:-1]
        index = sum(
            (self.share(salt) >= threshold).cast("int") for threshold in thresholds
        )
        return F.lit(list(probabilities))[index]

    def poisson(self, salt: str, mean: float) -> Column:
        probabilities = {
            n: math.exp(-mean) * mean**n / math.factorial(n) for n in range(14)
        }
        return self.weighted(salt, probabilities)

    def day(self, as_of: date, years: int) -> Column:
        return F.date_sub(
            F.lit(as_of), (1 + self.below("day", 365 * years)).cast("int")
        )

    def name(self, salt: str, cardinality: int = len(SYLLABLES) ** 3) -> Column:
        return _word(self.below(salt, cardinality))

    def key(self) -> Column:
        return stable_id(F.col("id"), f"{self.table}/{self.seed}")


def _word(number: Column) -> Column:
    """Encode a number as a capitalized three-syllable word."""
    base = len(SYLLABLES)
    digits = (F.floor(number / base**place) % base for place in range(3))
    return F.initcap(F.concat(*(F.lit(list(SYLLABLES))[digit] for digit in digits)))


def generate_products(
    spark: SparkSession, count: int, as_of: date, seed: int = 42
) -> DataFrame:
    """Generate products from the last three years; subcategory, brand and price depend on category."""
    rng = _RowRandom("products", seed)
    category = rng.one_of("category", PRICE_RANGES)
    min_price, max_price = (
        rng.one_of("category", bounds) for bounds in zip(*PRICE_RANGES.values())
    )
    brand_offset = rng.below("category", len(PRICE_RANGES)) * BRANDS_PER_CATEGORY
    brand = _word(brand_offset + rng.below("brand", BRANDS_PER_CATEGORY))
    subcategory = F.concat_ws(" ", category, rng.one_of("line", PRODUCT_LINES))
    return spark.range(count).select(
        rng.key().alias("product_id"),
        F.format_string("B%09d", rng.below("asin", 10**9)).alias("asin"),
        F.concat_ws(" ", brand, subcategory, rng.name("model")).alias("title"),
        category.alias("category"),
        subcategory.alias("subcategory"),
        brand.alias("brand"),
        (min_price + (max_price - min_price) * rng.share("price"))
        .cast(MONEY)
        .alias("price"),
        rng.day(as_of, years=3).alias("launch_date"),
    )


def generate_customers(
    spark: SparkSession, count: int, as_of: date, seed: int = 42
) -> DataFrame:
    """Generate customers registered in the last three years, with unique codes and emails."""
    rng = _RowRandom("customers", seed)
    first_name = rng.name("first")
    last_name = rng.name("last")
    customer_no = F.col("id") + 1
    country = rng.one_of("country", COUNTRIES)
    return spark.range(count).select(
        rng.key().alias("customer_id"),
        F.format_string("CUST%07d", customer_no).alias("customer_code"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        F.lower(
            F.format_string("%s.%s%d@example.com", first_name, last_name, customer_no)
        ).alias("email"),
        rng.day(as_of, years=3).alias("registration_date"),
        country.alias("country"),
        F.when(country == "US", rng.name("state", 50)).alias("state"),
        rng.name("city").alias("city"),
        rng.one_of("age", AGE_GROUPS).alias("age_group"),
        rng.one_of("gender", GENDERS).alias("gender"),
    )


def generate_sales(
    products: DataFrame, customers: DataFrame, count: int, as_of: date, seed: int = 42
) -> DataFrame:
    """Generate the last two years of sales at list price, skewed towards 10% of customers."""
    rng = _RowRandom("sales", seed)
    indexed_products = _with_row_number(
        products.select("product_id", "price"), "product_no", seed
    )
    indexed_customers = _with_row_number(
        customers.select("customer_id"), "customer_no", seed
    )
    customer_count = indexed_customers.count()
    is_heavy_buyer = rng.share("heavy") < HEAVY_BUYER_SALES_SHARE
    pool_size = F.when(
        is_heavy_buyer, math.ceil(customer_count * HEAVY_BUYER_SHARE)
    ).otherwise(customer_count)
    samples = products.sparkSession.range(count).withColumns(
        {
            "product_no": 1 + rng.below("product", indexed_products.count()),
            "customer_no": 1 + rng.below("customer", pool_size),
            "quantity": F.greatest(rng.poisson("quantity", 1.3), F.lit(1)),
        }
    )
    subtotal = F.col("price") * F.col("quantity")
    address_parts = (1 + rng.below("house", 200), rng.name("street"), rng.name("city"))
    sale_columns = {
        "sale_id": rng.key(),
        "order_date": rng.day(as_of, years=2),
        "unit_price": F.col("price"),
        "discount_amount": (subtotal * 0.25 * rng.share("discount")).try_cast(MONEY),
        "shipping_cost": (20 * rng.share("shipping")).cast(MONEY),
        "payment_method": rng.one_of("payment", PAYMENT_METHODS),
        "shipping_address": F.format_string("%d %s Road, %s", *address_parts),
        "order_status": rng.weighted("status", STATUS_SHARES),
    }
    return (
        join_dimensions(
            samples, {"product_no": indexed_products, "customer_no": indexed_customers}
        )
        .withColumns(sale_columns)
        .withColumn("total_amount", expected_total().try_cast(MONEY))
        .select(*SALES_SCHEMA.names)
    )


def generate_reviews(
    products: DataFrame,
    customers: DataFrame,
    sales: DataFrame,
    count: int,
    as_of: date,
    seed: int = 42,
) -> DataFrame:
    """Generate reviews skewed towards high ratings and buyers reviewing their own purchases."""
    rng = _RowRandom("reviews", seed)
    indexed_products = _with_row_number(
        products.select("product_id"), "product_no", seed
    )
    indexed_customers = _with_row_number(
        customers.select("customer_id"), "customer_no", seed
    )
    # Number each buyer's purchases consecutively so one can be sampled without collecting a list.
    purchase_pairs = drop_null_foreign_keys(sales).selectExpr(
        "customer_id AS buyer_id", "product_id AS bought_id"
    )
    purchases = _with_row_number(purchase_pairs.distinct(), "purchase_no", seed)
    purchase_ranges = purchases.groupBy("buyer_id").agg(
        F.min("purchase_no").alias("first_purchase"), F.count("*").alias("purchases")
    )
    indexed_buyers = _with_row_number(purchase_ranges, "buyer_no", seed)

    is_buyer_review = rng.share("by_buyer") < REVIEWS_BY_BUYERS
    samples = products.sparkSession.range(count).withColumns(
        {
            "product_no": 1 + rng.below("product", indexed_products.count()),
            "customer_no": 1 + rng.below("customer", indexed_customers.count()),
            "buyer_no": F.when(
                is_buyer_review, 1 + rng.below("buyer", indexed_buyers.count())
            ),
        }
    )
    dimensions = {
        "product_no": indexed_products,
        "customer_no": indexed_customers,
        "buyer_no": indexed_buyers,
    }
    sampled_purchase_no = F.col("first_purchase") + rng.below(
        "purchase", F.col("purchases")
    )
    joined = join_dimensions(samples, dimensions, "left").withColumn(
        "purchase_no",
        F.when(rng.share("own") < REVIEWS_OF_OWN_PURCHASES, sampled_purchase_no),
    )
    rating = rng.weighted("rating", RATING_SHARES)
    verdict = F.element_at(F.lit(list(VERDICTS_BY_RATING)), rating)
    review_text = F.format_string(
        "%s %s.", rng.one_of("subject", REVIEW_SUBJECTS), verdict
    )
    return join_dimensions(
        joined, {"purchase_no": purchases.drop("buyer_id")}, "left"
    ).select(
        rng.key().alias("review_id"),
        F.coalesce("bought_id", "product_id").alias("product_id"),
        F.coalesce("buyer_id", "customer_id").alias("customer_id"),
        rating.alias("rating"),
        review_text.alias("review_text"),
        rng.day(as_of, years=2).alias("review_date"),
        rng.poisson("votes", 1.8).alias("helpful_votes"),
        (rng.share("verified") < VERIFIED_SHARE).alias("verified_purchase"),
    )


def generate_shop(
    spark: SparkSession, customer_count: int, as_of: date, seed: int = 42
) -> Shop:
    """Generate all shop tables, with 0.2 products, 3 sales and 4 reviews per customer."""
    products = generate_products(spark, math.ceil(customer_count / 5), as_of, seed)
    customers = generate_customers(spark, customer_count, as_of, seed)
    sales = materialize(
        generate_sales(products, customers, 3 * customer_count, as_of, seed)
    )
    reviews = generate_reviews(
        products, customers, sales, 4 * customer_count, as_of, seed
    )
    return Shop(products, customers, sales, reviews)


def _with_row_number(df: DataFrame, column_name: str, seed: int) -> DataFrame:
    """Add a 1-based row number, ordered by a seeded hash of the first column."""
    sort_keys = [F.xxhash64(F.lit(seed), df.columns[0]), *df.columns]
    return materialize(with_row_number(df, sort_keys, column_name))
