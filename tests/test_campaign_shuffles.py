"""A campaign scores many candidates per sale, so IDs must not be shuffled with each candidate."""

import random

from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    measure_shuffle_bytes,
    settings,
    sql,
    write_dataset,
)
from tillwise.queries import reports


def test_ids_are_shuffled_per_sale_not_per_candidate(spark, tmp_path):
    rng = random.Random(0)
    # Use synthetic IDs long enough to dominate the shuffle size.
    customer_ids, product_ids = (
        [rng.randbytes(500).hex() for _ in range(300)] for _ in range(2)
    )
    sales = [
        {
            "sale_id": str(i),
            "customer_id": rng.choice(customer_ids),
            "product_id": rng.choice(product_ids),
            "order_status": "completed",
        }
        for i in range(4000)
    ]
    data_dir = write_dataset(
        tmp_path,
        shop_customers=[
            {"customer_id": customer_id, "email": "a@example.org"}
            for customer_id in customer_ids
        ],
        shop_products=[{"product_id": product_id} for product_id in product_ids],
        shop_sales=sales,
    )
    results = []
    with settings(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: results.append(reports.campaign_offers(spark, data_dir))
        )
    assert_tables_equal(results[0], sql(data_dir, reports.CAMPAIGN_OFFERS_SQL))
    assert shuffle_bytes < 3 * 2000 * len(sales)
