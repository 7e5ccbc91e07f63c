"""Kafka sink that publishes results as key-value records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.sources import KafkaCluster

# Maps each published result to its (destination topic, value column).
RESULT_TOPICS = {
    "revenue_per_sale": ("topic-5", "message"),
    "expense_per_purchase": ("topic-6", "message"),
    "profit_per_pair": ("topic-7", "message"),
    "total_revenue": ("topic-8", "revenue"),
    "total_expenses": ("topic-9", "expenses"),
    "total_profit": ("topic-10", "profit"),
    "avg_spend_by_type": ("topic-11", "message"),
    "avg_spend_overall": ("topic-12", "message"),
    "best_type_peak": ("topic-13", "message"),
    "hourly_revenue": ("topic-14", "revenue"),
    "hourly_expenses": ("topic-15", "expenses"),
    "hourly_profit": ("topic-16", "profit"),
    "best_supplier_peak": ("topic-17", "message"),
    "sink_messages": ("salesdborders", "message"),
    "sale_catalog": ("db_info_sales", "message"),
    "purchase_catalog": ("db_info_suppliers", "message"),
    "sale_lines": ("sock_sales_topic", "line"),
    "purchase_lines": ("sock_purchases_topic", "line"),
}


def to_topic_records(result_name: str, df: DataFrame) -> DataFrame:
    """Convert a result to `topic`, `key` and `value` string columns. The key is null if `df` has no `key` column."""
    topic, value_column = RESULT_TOPICS[result_name]
    return df.select(
        lit(topic).alias("topic"),
        (col("key") if "key" in df.columns else lit(None)).cast("string").alias("key"),
        col(value_column).cast("string").alias("value"),
    )


def send_result(cluster: KafkaCluster, result_name: str, df: DataFrame) -> None:
    """Publish a result to its topic. Delivery is at-least-once, so retries can produce duplicates."""
    if "window_start" in df.columns:
        # Hourly windows share a key and the value does not identify the window, so send the latest one last.
        df = df.repartition("key").sortWithinPartitions("window_start")
    to_topic_records(result_name, df).write.save(
        format=cluster.connector, mode="append", **cluster.connection()
    )
