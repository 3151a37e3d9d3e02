"""Read-only analysis jobs over a folder of feeds.

Each job takes ``(spark, feeds_dir)``, reads only the feeds it needs from
``<feeds_dir>/<feed>.parquet`` and returns a lazy DataFrame; nothing runs
until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import (approx, baskets, customers, deliveries, dimensions, facts, history, identity, models,
                              quality, recommendations, repurchase, revenue, review_terms, sales)
from bazaar.sources.feeds import read_changes, read_feeds


def monthly_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.monthly_revenue(f["order_payments"], f["order_headers"], f["customers"])


def monthly_revenue_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.monthly_revenue_report(f["order_payments"], f["order_headers"], f["customers"])


def average_order_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.average_order_value(f["order_payments"], f["order_headers"], f["customers"])


def revenue_running_total(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.revenue_running_total(f["order_payments"], f["order_headers"], f["customers"])


def payment_mix_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.payment_mix_by_month(f["order_payments"], f["order_headers"], f["customers"])


def order_status_funnel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.order_status_funnel(f["order_headers"], f["customers"])


def delivery_performance_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.delivery_performance_by_month(f["order_headers"], f["customers"])


def customer_month_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.customer_month_counts(f["order_headers"], f["customers"])


def retention_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.retention_rate(f["order_headers"], f["customers"])


def retention_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.retention_summary(f["order_headers"], f["customers"])


def retention_by_person(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.retention_by_person(f["order_headers"], f["customers"])


def cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.cohort_retention(f["order_headers"], f["customers"])


def customer_lifetime_value(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.customer_lifetime_value(
        f["order_payments"], f["order_headers"], f["customers"])


def churn_flags_at_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.churn_flags_at_date(f["order_headers"], f["customers"])


def customer_rfm_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.customer_rfm_scores(f["order_payments"], f["order_headers"], f["customers"])


def repeat_purchase_intervals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.repeat_purchase_intervals(f["order_headers"], f["customers"])


def dim_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.dim_customer(read_feeds(spark, feeds_dir)["customers"])


def dim_seller(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.dim_seller(read_feeds(spark, feeds_dir)["sellers"])


def dim_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.dim_category(read_feeds(spark, feeds_dir)["category_translation"])


def dim_payment_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.dim_payment_type(read_feeds(spark, feeds_dir)["order_payments"])


def dim_review_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.dim_review_score(read_feeds(spark, feeds_dir)["order_reviews"])


def dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return dimensions.dim_date(f["order_headers"], f["order_items"], f["order_reviews"])


def dim_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return dimensions.dim_product(f["products"], dimensions.dim_category(f["category_translation"]))


def fact_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return facts.fact_orders(f["order_headers"], dimensions.dim_customer(f["customers"]))


def fact_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    product = dimensions.dim_product(
        f["products"], dimensions.dim_category(f["category_translation"]))
    return facts.fact_order_items(f["order_items"], product, dimensions.dim_seller(f["sellers"]))


def fact_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return facts.fact_payments(
        f["order_payments"], dimensions.dim_payment_type(f["order_payments"]))


def fact_reviews(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return facts.fact_reviews(f["order_reviews"], dimensions.dim_review_score(f["order_reviews"]))


def top_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.top_categories(f["order_items"], f["products"], f["category_translation"])


def top_categories_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.top_categories_report(f["order_items"], f["products"], f["category_translation"])


def order_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sales.order_totals(read_feeds(spark, feeds_dir)["order_items"])


def seller_revenue_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sales.seller_revenue_ranking(read_feeds(spark, feeds_dir)["order_items"])


def top_products_per_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.top_products_per_category(f["order_items"], f["products"])


def freight_ratio_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.freight_ratio_by_category(f["order_items"], f["products"])


def basket_product_pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sales.basket_product_pairs(read_feeds(spark, feeds_dir)["order_items"])


def payment_item_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.payment_item_reconciliation(f["order_items"], f["order_payments"])


def orders_missing_children(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.orders_missing_children(
        f["order_headers"], f["order_items"], f["order_payments"], f["order_reviews"])


def review_score_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.review_score_by_category(f["order_reviews"], f["order_items"], f["products"])


def sales_rollup_by_month_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.sales_rollup_by_month_category(
        f["order_items"], f["products"], f["order_headers"], f["customers"])


def seller_customer_state_flows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.seller_customer_state_flows(
        f["order_items"], f["sellers"], f["order_headers"], f["customers"])


def seller_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.seller_scorecard(
        f["order_items"], f["order_headers"], f["customers"], f["order_reviews"])


def review_response_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sales.review_response_times(read_feeds(spark, feeds_dir)["order_reviews"])


def check_primary_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_primary_key(read_feeds(spark, feeds_dir))


def check_foreign_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_foreign_key(read_feeds(spark, feeds_dir))


def check_not_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_not_null(read_feeds(spark, feeds_dir))


def check_lengths(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_lengths(read_feeds(spark, feeds_dir))


def check_types(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_types(read_feeds(spark, feeds_dir))


def profile_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.profile_feeds(read_feeds(spark, feeds_dir))


def conflicting_natural_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.conflicting_natural_keys(read_feeds(spark, feeds_dir))


def person_identity_components(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return identity.identity_components(read_feeds(spark, feeds_dir)["customers"])


def approx_distinct_customers_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return approx.approx_distinct_customers_by_month(f["order_headers"], f["customers"])


def approx_order_value_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return approx.approx_order_value_quantiles(
        f["order_payments"], f["order_headers"], f["customers"])


def approx_top_sellers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_top_sellers(read_feeds(spark, feeds_dir)["order_items"])


def review_score_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return models.review_score_model(f["order_reviews"], f["order_headers"], f["customers"],
                                     f["order_items"], f["order_payments"])


def customer_segments_kmeans(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return models.customer_segments(f["order_payments"], f["order_headers"], f["customers"])


def churn_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return models.churn_model(f["order_payments"], f["order_headers"], f["customers"],
                              f["order_reviews"])


def scd2_customer_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return history.customer_seller_history(f["customers"], f["sellers"], read_changes(spark, feeds_dir, "customer"),
                                           read_changes(spark, feeds_dir, "seller"))


def assign_surrogate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.person_keys(read_feeds(spark, feeds_dir)["customers"])


def cohort_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.cohort_revenue(f["order_payments"], f["order_headers"], f["customers"])


def orders_with_customer_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return history.orders_with_customer_history(f["order_headers"], f["customers"], scd2_customer_dimension(spark, feeds_dir))


def seller_monthly_sales_growth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.seller_monthly_sales_growth(f["order_items"], f["order_headers"], f["customers"])


def delivery_delay_by_seller_state(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.delivery_delay_by_seller_state(f["order_items"], f["sellers"],
                                                f["order_headers"], f["customers"])


def seller_repeat_buyers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.seller_repeat_buyers(f["order_items"], f["order_headers"], f["customers"])


def payment_installments_by_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.payment_installments_by_type(f["order_payments"], f["order_headers"],
                                                f["customers"])


def late_delivery_review_impact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return revenue.late_delivery_review_impact(f["order_headers"], f["customers"],
                                               f["order_reviews"])


def freight_by_weight_band(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.freight_by_weight_band(f["order_items"], f["products"], f["sellers"])


def cohort_retention_by_state(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return customers.cohort_retention_by_state(f["order_headers"], f["customers"])


def seller_category_concentration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.seller_category_concentration(f["order_items"], f["products"])


def review_answer_lag_by_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sales.review_answer_lag_by_score(read_feeds(spark, feeds_dir)["order_reviews"])


def category_return_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return sales.category_return_rate(f["order_headers"], f["customers"], f["order_items"], f["products"])


def repurchase_curve_by_cohort(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return repurchase.repurchase_curve_by_cohort(f["order_headers"], f["customers"])


def review_terms_by_score(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return review_terms.review_terms_by_score(read_feeds(spark, feeds_dir)["order_reviews"])


def category_basket_rules(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return baskets.category_basket_rules(f["order_items"], f["products"])


def recommend_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return recommendations.recommend_products(f["order_items"], f["order_headers"], f["customers"], f["products"])


def delivery_time_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return deliveries.delivery_time_model(f["order_headers"], f["customers"], f["order_items"], f["order_payments"],
                                          f["products"], f["sellers"])
