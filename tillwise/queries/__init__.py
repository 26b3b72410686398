"""Predefined queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries that write data use a temporary warehouse, so the source dataset is never modified. Where a
result can be expressed in SQL, a constant next to the query holds the DuckDB equivalent, and the
tests compare the two.
"""

from datetime import date

# Default as-of dates: the day after the stored tables end, and the day after the deliveries end.
REPORT_DATE = date(2025, 7, 1)
REFRESH_DATE = date(2025, 10, 1)
