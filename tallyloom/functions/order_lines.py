"""The order line, `sock_id;supplier_id;supplier_name;sock_type;price;quantity`.

There is no quoting or escaping, and trailing separators are ignored. A line is valid if it has six
fields and its four numbers are well formed and in range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
    when,
)

from tallyloom.schemas import ORDER_FIELDS, PRICE_TYPE, SALE

SEPARATOR = ";"

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?"
_TEXT = r"[^;]*"

# Grammar and type of every field that holds a number.
NUMBER_FIELDS = {
    "sock_id": (_INTEGER, "bigint"),
    "supplier_id": (_INTEGER, "bigint"),
    "price": (_DECIMAL, PRICE_TYPE),
    "quantity": (_INTEGER, "int"),
}

_LINE_PATTERN = SEPARATOR.join(
    NUMBER_FIELDS[name][0] if name in NUMBER_FIELDS else _TEXT for name in ORDER_FIELDS
)


def is_well_formed(line: Column) -> Column:
    """Whether the line fits the grammar. Its numbers may still be out of range."""
    return _is_full_match(line, f"{_LINE_PATTERN}{SEPARATOR}*")


def parse_field(fields: Column, name: str) -> Column:
    """One field of a well-formed, split line in its own type; null if it is out of range."""
    text = get(fields, ORDER_FIELDS.index(name))
    if name not in NUMBER_FIELDS:
        return text
    number = text.try_cast(NUMBER_FIELDS[name][1])
    if name == "price":
        # The cast refuses a large exponent without noticing that all digits are zero.
        return coalesce(
            number, when(text.try_cast("double") == 0, lit(0).cast(PRICE_TYPE))
        )
    return number


def split_fields(line: Column) -> Column:
    """The fields of a line once its trailing separators are dropped."""
    return split(rtrim(line, lit(SEPARATOR)), SEPARATOR)


def rejection_reason(fields: Column) -> Column:
    """The first thing that is wrong with a split line, or null if it is valid."""
    reason = when(fields.isNull(), "no_line").when(
        size(fields) != len(ORDER_FIELDS), "field_count"
    )
    for name, (grammar, _) in NUMBER_FIELDS.items():
        well_formed = _is_full_match(get(fields, ORDER_FIELDS.index(name)), grammar)
        reason = reason.when(~well_formed | parse_field(fields, name).isNull(), name)
    return reason


def format_order_line() -> Column:
    """The line for a row with a `lane` and the six order fields.

    Sale prices have two decimals; purchase prices drop the second one if it is 0.
    """
    cents = col("price").cast("string")
    price = when(col("lane") == SALE, cents).otherwise(regexp_replace(cents, "0$", ""))
    fields = [
        price if name == "price" else col(name).cast("string") for name in ORDER_FIELDS
    ]
    return concat_ws(SEPARATOR, *fields)


def _is_full_match(text: Column, pattern: str) -> Column:
    # Unlike `$`, `\z` does not let a final line break pass.
    return text.rlike(rf"\A{pattern}\z")
