"""Retail data quality, customer analytics and dashboard extracts on Apache Spark."""

from tillwise.schemas import Shop
from tillwise.session import build_session

__all__ = ["Shop", "build_session"]
