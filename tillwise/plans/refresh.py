"""Resumable end-to-end refresh job, from raw records to dashboard extracts."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum
from tillwise.functions.rules import is_completed
from tillwise.operators import quality
from tillwise.operators.combining import union_by_name
from tillwise.plans import analytics, assessment, cleaning, export, loading, runs
from tillwise.sources.warehouse import SEGMENTS_TABLE, Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    raw_tables: Mapping[str, DataFrame],
    as_of: date,
    export_dir: str,
) -> DataFrame:
    """Merge, assess, clean, analyse and export; return each output's row count and amount total.

    Failed quality checks are logged and do not fail the run. After an interruption, calling this
    again with the same arguments resumes from the first incomplete stage.
    """
    with runs.resumable(warehouse, f"refresh-{as_of}") as run_id:
        stages = {
            "merge": lambda: loading.merge_deliveries(warehouse, raw_tables),
            "assess": lambda: _log_violations(
                assessment.assess(warehouse)[assessment.VERDICT_TABLE]
            ),
            "quick_cleaning": lambda: cleaning.quick_cleaning(warehouse, run_id),
            "full_cleaning": lambda: cleaning.full_cleaning(warehouse, run_id),
            "readiness": lambda: _check_readiness(warehouse),
            "analytics": lambda: analytics.customer_analytics(warehouse, as_of),
            "export": lambda: _export_all(warehouse, export_dir),
        }
        for stage_name, run_stage in stages.items():
            if not runs.is_done(warehouse, f"{run_id}/{stage_name}"):
                log.info("%s: %s", run_id, stage_name)
                run_stage()
                runs.mark_done(warehouse, f"{run_id}/{stage_name}")
    return _summarize_outputs(warehouse)


def _log_violations(checks_df: DataFrame) -> None:
    for check in checks_df.filter(F.col("violations") > 0).collect():
        log.warning("%s: %d violations", check.check_name, check.violations)


def _check_readiness(warehouse: Warehouse) -> None:
    """Evaluate the quality gates, save the results and log any violations.

    Runs after both cleaning stages because a recomputed total can be negative again.
    """
    gates_df = quality.evaluate_gates(warehouse.shop())
    _log_violations(warehouse.table("readiness_gates").replace(gates_df))


def _export_all(warehouse: Warehouse, export_dir: str) -> None:
    manifest_df = export.export_marts(warehouse, export_dir)
    if failed_exports := manifest_df.filter(F.col("error").isNotNull()).collect():
        raise RuntimeError(
            "; ".join(f"{row.mart}: {row.error}" for row in failed_exports)
        )


def _summarize_outputs(warehouse: Warehouse) -> DataFrame:
    amount_exprs: dict[str, Column] = {
        "sales": F.when(is_completed(), F.col("total_amount")),
        SEGMENTS_TABLE: F.col("total_revenue"),
    }
    tables = {
        **warehouse.shop().tables(),
        SEGMENTS_TABLE: warehouse.table(SEGMENTS_TABLE).read(),
    }
    summary_dfs = [
        df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            *(
                [money_sum(amount_exprs[name]).alias("amount_sum")]
                if name in amount_exprs
                else []
            ),
        )
        for name, df in tables.items()
    ]
    manifest_df = (
        warehouse.table(export.MANIFEST_TABLE)
        .read()
        .withColumnRenamed("mart", "output_name")
    )
    return union_by_name(*summary_dfs, manifest_df).select(
        "output_name", "row_count", "amount_sum"
    )
