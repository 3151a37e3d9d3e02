"""What each order adds to revenue, category sales and retention, so that changes can be taken out and put in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.orders import item_lines, known_accounts, purchase_rows
from bazaar.operators.sales import _translated_products

REVENUE, SALES, MONTH = "monthly_revenue", "category_sales", "account_month"
#: One row per order, figure and label; ``rows`` counts the payments, lines or orders behind it.
CONTRIBUTION = "order_id string, figure string, label string, account string, amount decimal(28,2), rows long"


def order_contributions(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Contributions of the orders in ``feeds`` by the rules of the full revenue, category and retention analyses."""
    def entry(figure: str, label: str, account: str = "null", amount: str = "null", count: str = "1") -> str:
        return (f"named_struct('figure', '{figure}', 'label', {label}, 'account', CAST({account} AS string), "
                f"'amount', CAST({amount} AS decimal(28,2)), 'rows', CAST({count} AS long))")

    # Copies of a row have its order_id, so one shuffle by it serves to drop them, to sum up and to join.
    orders = purchase_rows(feeds["order_headers"], "order_id").join(known_accounts(feeds["customers"]), "customer_id", "left_semi") \
        .repartition("order_id").distinct().withColumn("month", F.date_format("purchase_ts", "yyyy-MM"))
    payments = feeds["order_payments"].groupBy("order_id").agg(
        F.collect_set(F.struct("payment_sequential", "payment_value")).alias("lines"))
    paid = payments.select("order_id", F.explode("lines.payment_value").alias("payment_value")).groupBy("order_id").agg(
        F.sum("payment_value").alias("amount"), F.count("*").alias("n"))
    categories = _translated_products(feeds["products"], feeds["category_translation"]).groupBy("product_id", "category_name") \
        .agg(F.count("*").alias("times"))
    lines = feeds["order_items"].select("order_id", "order_item_id", "product_id", "price").join(categories, "product_id")
    sold = item_lines(lines.drop("product_id").repartition("order_id"), "category_name", "price", "times").groupBy(
        "order_id", "category_name").agg(F.sum(F.col("price") * F.col("times")).alias("amount"), F.sum("times").alias("n"))
    # An order without payments has no revenue row.
    bought = orders.join(paid, "order_id", "left").selectExpr("order_id", "inline(filter(array(" + ", ".join((
        entry(REVENUE, "month", amount="amount", count="n"), entry(MONTH, "month", account="customer_id"))) + "), e -> e.rows > 0))")
    return bought.unionByName(sold.selectExpr(
        "order_id", f"inline(array({entry(SALES, 'category_name', amount='amount', count='n')}))"))


def summed(changes: DataFrame, *keys: str) -> DataFrame:
    """Add up contributions, those taken out as negative ones; what no row stands behind any more is gone."""
    return changes.groupBy(*keys).agg(F.sum("amount").alias("amount"), F.sum("rows").alias("rows")).where("rows > 0")


def taken_out(contributions: DataFrame) -> DataFrame:
    return contributions.withColumns({"amount": (-F.col("amount")).cast("decimal(28,2)"), "rows": -F.col("rows")})
