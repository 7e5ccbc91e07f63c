"""Message templates and keys for published results."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    encode,
    lit,
    regexp_extract_all,
)

from tallyloom.schemas import PURCHASE, SALE

# Consumers of the result topics depend on these exact formats.
ORDER_MESSAGES = {
    SALE: "{supplier_name}-{sock_type}[{sock_id}] teve uma venda no valor de {amount}€",
    PURCHASE: "{supplier_name}-{sock_type}[{sock_id}] foi realizada uma compra no valor de {amount}€",
}
PAIR_MESSAGE = (
    "{sale_supplier_name}-{sale_sock_type}[{sock_id}] teve um lucro de  : {profit}€"
)
TYPE_AVERAGE_MESSAGE = "Tipo {sock_type} , preco medio : {average}€"
OVERALL_AVERAGE_MESSAGE = "Preco medio de um par de meias: {average}€"
BEST_TYPE_MESSAGE = "Tipo mais lucrativo {sock_type}: {peak_profit}€"
BEST_SUPPLIER_MESSAGE = "Supplier gerando mais lucro {supplier_name}: {peak_profit}€"

# The message key for global aggregates, and the placeholder name used while there is no leader.
GLOBAL_KEY = 100
NO_LEADER_PLACEHOLDER = "a"


def render_template(template: str) -> Column:
    """Replace each `{column}` placeholder with that column's value. Return null if any value is null."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)


def type_code(sock_type: Column) -> Column:
    """Return a sock type's legacy numeric key, the sum of its UTF-16 code units. Anagrams collide."""
    code_units = regexp_extract_all(F.hex(encode(sock_type, "UTF-16BE")), lit("(.{4})"))
    return aggregate(
        code_units,
        lit(0).cast("bigint"),
        lambda acc, unit: acc + conv(unit, 16, 10).cast("bigint"),
    )
