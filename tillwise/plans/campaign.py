"""Email campaign job: publishes one list of offers per customer segment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import cross_sell, offers, purchases, rfm
from tillwise.session import run_concurrently
from tillwise.sources import csv_files
from tillwise.sources.warehouse import Warehouse

OFFERS_TABLE = "campaign_offers"


def publish_campaign(warehouse: Warehouse, as_of: date, output_dir: str) -> DataFrame:
    """Store and return the offers, and overwrite the CSV lists in `<output_dir>/segment=<name>`."""
    shop = warehouse.shop()
    indexed_purchases = purchases.index_purchases(shop)
    input_jobs = [
        lambda: rfm.rfm_customers(shop.customers, shop.sales, as_of),
        lambda: cross_sell.cross_sell_pairs(shop, numbered=indexed_purchases),
    ]
    offers_df = offers.campaign_offers(
        shop, *run_concurrently(warehouse.spark, input_jobs), numbered=indexed_purchases
    )
    stored_offers = warehouse.table(OFFERS_TABLE).replace(offers_df)
    csv_files.write_csv(
        stored_offers.withColumn("segment", F.col("rfm_segment")),
        output_dir,
        ["segment"],
    )
    return stored_offers
