"""Business rules for a single transaction line.

All predicates are null-safe (they return true or false, never null), so they can be negated
safely. They are simple comparisons that Spark pushes down to the Parquet scan.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    lit,
    try_element_at,
    upper,
    when,
)

MERCHANDISE = "Merchandise"
POSTAGE = "Postage"

# Stock codes that represent a charge rather than a product, for purchases and for returns.
PURCHASE_CHARGES = {
    "POST": POSTAGE,
    "DOT": POSTAGE,
    "M": "Manual transaction",
    "BANK CHARGES": "Bank charge",
    "PADS": "Nominal-value item",
}
RETURN_CHARGES = {
    "M": "Manual transaction",
    "POST": POSTAGE,
    "CRUK": "Commission",
    "D": "Discount",
}

# Output datasets of the cleaning step.
PAID = "paid"
RETURNS = "returns"
ZERO_PRICE = "zero_price"
UNASSIGNED = "unassigned"

# All characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_identified() -> Column:
    """Check whether the line has a customer ID."""
    return col("customer_id").isNotNull()


def is_cancellation() -> Column:
    """Check whether the untrimmed invoice number starts with an uppercase C."""
    return col("invoice_no").isNotNull() & col("invoice_no").startswith("C")


def has_negative_quantity() -> Column:
    """Check whether the quantity is negative, which indicates returned units."""
    return col("quantity").isNotNull() & (col("quantity") < 0)


def has_sign_mismatch() -> Column:
    """Check whether the cancellation prefix and the sign of the quantity disagree."""
    return is_cancellation() != has_negative_quantity()


def is_zero_price() -> Column:
    """Check whether the line is a purchase with a unit price of zero."""
    return ~is_cancellation() & col("unit_price").isNotNull() & (col("unit_price") == 0)


def is_paid() -> Column:
    """Check whether the line is a purchase with a positive quantity and unit price."""
    quantity = col("quantity")
    price = col("unit_price")
    both_not_null = quantity.isNotNull() & price.isNotNull()
    return ~is_cancellation() & both_not_null & (quantity > 0) & (price > 0)


def has_non_standard_code() -> Column:
    """Check whether the stock code is null or, unlike product codes, has no Unicode digit."""
    return col("stock_code").isNull() | ~col("stock_code").rlike(r"\p{Nd}")


def in_category(category: str) -> Column:
    """Check whether a classified purchase belongs to the given transaction category."""
    return col("transaction_category") == category


def dataset() -> Column:
    """Return the name of the dataset that the cleaning step routes the line to."""
    return (
        when(is_cancellation(), RETURNS)
        .when(is_zero_price(), ZERO_PRICE)
        .when(is_paid(), PAID)
        .otherwise(UNASSIGNED)
    )


def line_value() -> Column:
    """Return the signed line value: quantity times unit price."""
    return col("quantity") * col("unit_price")


def absolute_line_value() -> Column:
    """Return the absolute line value, which is used to measure returns."""
    return F.abs(line_value())


def transaction_category(charges: Mapping[str, str] = PURCHASE_CHARGES) -> Column:
    """Categorize a purchase by stock code, ignoring case and surrounding whitespace."""
    code = col("stock_code")
    category = _lookup_category(upper(btrim(code, lit(_WHITE_SPACE))), charges)
    if any(charge[:1].isdigit() for charge in charges):
        return category
    # Fast path: nearly all codes start with a digit, so a range check skips the normalization.
    return when((code >= "0") & (code < ":"), MERCHANDISE).otherwise(category)


def exact_category(charges: Mapping[str, str] = PURCHASE_CHARGES) -> Column:
    """Categorize a line by an exact match on its stock code."""
    return _lookup_category(col("stock_code"), charges)


def return_category() -> Column:
    """Categorize a return by an exact match on its stock code."""
    return exact_category(RETURN_CHARGES)


def _lookup_category(code: Column, charges: Mapping[str, str]) -> Column:
    lookup = create_map([lit(text) for entry in charges.items() for text in entry])
    return coalesce(try_element_at(lookup, code), lit(MERCHANDISE))
