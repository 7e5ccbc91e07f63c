"""Input table schemas and column definitions shared across jobs."""

from dataclasses import dataclass

SALE = "sale"
PURCHASE = "purchase"
LANES = (SALE, PURCHASE)
OTHER_LANE = {SALE: PURCHASE, PURCHASE: SALE}


@dataclass(frozen=True)
class MetricNames:
    """Output column names for a lane's order count, per-order amount and total amount."""

    count: str
    amount: str
    total: str


METRIC_NAMES = {
    SALE: MetricNames("n_sales", "revenue", "revenue"),
    PURCHASE: MetricNames("n_purchases", "expense", "expenses"),
}

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"

_ORDER_TOPIC_SCHEMA = (
    "record_id bigint, ts timestamp_ntz, record_key bigint, line string"
)

INPUT_SCHEMAS = {
    "suppliers": "supplier_id bigint, supplier_name string",
    "socks": "sock_id bigint, sock_type string, buy_price float, supplier_id bigint",
    "sock_inserts": "request_id bigint, sock_type string, buy_price float, supplier_id bigint",
    "supplier_inserts": "request_id bigint, supplier_name string",
    "stored_sales": "id string, supplier_name string, sock_type string, sale double",
    "sale_topic": _ORDER_TOPIC_SCHEMA,
    "purchase_topic": _ORDER_TOPIC_SCHEMA,
    "catalog_topic": "record_id bigint, ts timestamp_ntz, lane string, message string",
    "sink_topic": "record_id bigint, ts timestamp_ntz, record_key bigint, message string",
}

ORDER_TOPICS = {SALE: "sale_topic", PURCHASE: "purchase_topic"}

# Fields of a raw order line, in positional order.
ORDER_FIELDS = (
    "sock_id",
    "supplier_id",
    "supplier_name",
    "sock_type",
    "price",
    "quantity",
)

# Non-key columns of a sock's catalog entry.
CATALOG_VALUE_COLUMNS = ("supplier_id", "supplier_name", "sock_type", "buy_price")

# Expected markup and quantity ranges for a regular sale.
MIN_MARKUP_PERCENT = 1
MAX_MARKUP_PERCENT = 50
MIN_QUANTITY = 1
MAX_QUANTITY = 5
