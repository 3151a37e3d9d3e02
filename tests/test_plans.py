"""Analyses read only the columns they need, repeated rows aside."""

from __future__ import annotations

import re

import pytest
from bazaar.plans import analyses


def columns_read(df) -> set[str]:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return {field.split(":")[0] for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
            for field in schema.split(",")}


@pytest.mark.parametrize("name, unread", [
    ("monthly_revenue", {"payment_type", "payment_installments", "order_status", "order_delivered_customer_date"}),
    ("top_categories", {"freight_value", "seller_id", "shipping_limit_date"}),
    ("retention_by_person", {"order_status", "order_delivered_customer_date"}),
    ("order_totals", {"product_id", "seller_id", "shipping_limit_date"}),
])
def test_unused_columns_are_not_read(spark, small_dir, name, unread):
    read = columns_read(getattr(analyses, name)(spark, small_dir))
    assert read and not read & unread
