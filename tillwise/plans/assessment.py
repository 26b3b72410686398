"""Data quality assessment job. Reports on the four source tables without modifying them."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from tillwise.operators import profiling, quality
from tillwise.session import run_concurrently
from tillwise.sources.warehouse import Warehouse

VERDICT_TABLE = "quality_verdict"


def assess(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish and return the quality verdict and the profiling reports.

    The profiling reports are informational and do not affect the verdict.
    """
    shop = warehouse.shop()
    report_builders = [
        lambda: {
            f"quality_{name}": df for name, df in profiling.profile_shop(shop).items()
        },
        lambda: {"quality_distributions": profiling.shop_distributions(shop)},
        lambda: {VERDICT_TABLE: quality.quality_verdict(shop)},
    ]
    jobs = (lambda build=build: warehouse.publish(build()) for build in report_builders)
    return reduce(or_, run_concurrently(warehouse.spark, jobs))
