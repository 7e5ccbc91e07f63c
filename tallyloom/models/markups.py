"""Price response estimation (quantity per sale against markup) and markup optimisation."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tallyloom.functions.money import safe_divide, sum_columns
from tallyloom.operators.pairing import filter_lane
from tallyloom.operators.running import join_as_of
from tallyloom.schemas import (
    MAX_MARKUP_PERCENT,
    MAX_QUANTITY,
    MIN_MARKUP_PERCENT,
    MIN_QUANTITY,
    PRICE_TYPE,
    SALE,
)
from tallyloom.sources import InputsLike, read_catalog_entries, read_orders, read_table
from tallyloom.storage import materialize

# Prior strength in pseudo-observations. Each type shrinks towards the global fit and each sock towards
# its type's fit. Observed sales dominate once they outnumber the pseudo-observations.
PRIOR_SALES = 100

_MOMENTS = ("n", "x", "y", "xx", "xy")
_ALLOWED_MARKUPS = [
    percent / 100 for percent in range(MIN_MARKUP_PERCENT, MAX_MARKUP_PERCENT + 1)
]


def price_response(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Fit a linear regression of quantity on markup per sock type. Coefficients are null if markup is constant."""
    markup_varies = F.min("markup") < F.max("markup")
    return (
        _get_regular_sales(spark, inputs)
        .groupBy("sock_type")
        .agg(
            count("*").alias("n_sales"),
            when(markup_varies, regr_slope("quantity", "markup")).alias("slope"),
            when(markup_varies, regr_intercept("quantity", "markup")).alias(
                "intercept"
            ),
        )
    )


def markup_recommendation(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Recommend the allowed markup that maximises expected profit per sale for each catalog sock.

    Profit per sale is cost * markup * quantity. Quantity is predicted by a per-sock linear regression,
    shrunk towards the type's fit when sales are sparse. The data only covers customers who bought, so
    the number of sales is assumed to be independent of markup. `n_sales` is the sock's own sample size.
    Price and profit are null for socks without a valid cost.
    """
    markup = col("markup")
    quantity = col("quantity")
    moment_cols = dict(
        zip(_MOMENTS, [lit(1), markup, quantity, markup * markup, markup * quantity])
    )
    moments = materialize(
        _get_regular_sales(spark, inputs)
        .withColumns(moment_cols)
        .groupBy("sock_type", "sock_id")
        .agg(*sum_columns(*_MOMENTS))
    )

    constant_prior = struct(
        lit((MIN_QUANTITY + MAX_QUANTITY) / 2).alias("intercept"),
        lit(0.0).alias("slope"),
    )
    global_coefficients = (
        moments.agg(*sum_columns(*_MOMENTS))
        .select(_fit_line(constant_prior))
        .first()[0]
    )
    global_fit = struct(
        *[
            lit(value).alias(name)
            for name, value in global_coefficients.asDict().items()
        ]
    )
    type_fits = (
        moments.groupBy("sock_type")
        .agg(*sum_columns(*_MOMENTS))
        .withColumn("type_line", _fit_line(global_fit))
    )
    socks = (
        read_table(spark, inputs, "socks")
        .join(
            materialize(type_fits.select("sock_type", "type_line")), "sock_type", "left"
        )
        .join(
            moments.groupBy("sock_id").agg(*sum_columns(*_MOMENTS)), "sock_id", "left"
        )
        .fillna(0, list(_MOMENTS))
        .withColumn("line", _fit_line(coalesce("type_line", global_fit)))
    )

    # Profit is quadratic in the markup, so the maximum is at the vertex or at a bound.
    intercept = col("line.intercept")
    slope = col("line.slope")
    percent = col("markup_percent")
    vertex = when(slope < 0, F.round(-50 * intercept / slope))
    optimal_percent = greatest(
        least(vertex, lit(MAX_MARKUP_PERCENT)), lit(MIN_MARKUP_PERCENT)
    ).cast("int")
    expected_quantity = greatest(intercept + slope * percent / 100, lit(0.0))
    cost = when(col("buy_price") > 0, col("buy_price").try_cast(PRICE_TYPE))
    price = (cost * (100 + percent) / 100).try_cast(PRICE_TYPE)
    return socks.withColumn("markup_percent", optimal_percent).select(
        "sock_id",
        "sock_type",
        "buy_price",
        col("n").alias("n_sales"),
        "markup_percent",
        price.alias("recommended_price"),
        expected_quantity.alias("expected_quantity"),
        ((price - cost) * expected_quantity).alias("expected_profit"),
    )


def _get_regular_sales(spark: SparkSession, inputs: InputsLike) -> DataFrame:
    """Return sales whose quantity and `markup` are in range, using the catalog cost as of the time of sale."""
    sales = (
        read_orders(spark, inputs, SALE)
        .filter(col("quantity").between(MIN_QUANTITY, MAX_QUANTITY))
        .select("record_id", "ts", "sock_id", "sock_type", "price", "quantity")
    )
    catalog_entries = filter_lane(read_catalog_entries(spark, inputs), SALE)
    sales_with_cost = join_as_of(
        sales, catalog_entries, keys=["sock_id"], values=["buy_price"]
    )
    cost = col("match.buy_price")
    margin_in_cents = (col("price") - cost) * 100
    # Divide in whole cents so that equal markups produce identical doubles.
    return sales_with_cost.filter(
        (margin_in_cents > 0) & (margin_in_cents <= cost * MAX_MARKUP_PERCENT)
    ).select(
        "sock_id",
        "sock_type",
        "quantity",
        safe_divide(margin_in_cents, cost * 100).alias("markup"),
    )


def _fit_line(prior: Column) -> Column:
    """Fit a least-squares line from a row's moments plus `PRIOR_SALES` pseudo-observations along the `prior` line."""
    mean = fmean(_ALLOWED_MARKUPS)
    mean_square = fmean(markup**2 for markup in _ALLOWED_MARKUPS)
    intercept = prior["intercept"]
    slope = prior["slope"]
    prior_moments = [
        1,
        mean,
        intercept + slope * mean,
        mean_square,
        intercept * mean + slope * mean_square,
    ]
    n, x, y, xx, xy = (
        col(name) + PRIOR_SALES * value for name, value in zip(_MOMENTS, prior_moments)
    )
    fitted_slope = (n * xy - x * y) / (n * xx - x * x)
    return struct(
        ((y - fitted_slope * x) / n).alias("intercept"), fitted_slope.alias("slope")
    )
