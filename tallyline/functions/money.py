"""Order amount calculations using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough precision for the largest cart at the highest price.
AMOUNT_TYPE = "decimal(20,2)"

# Percentage promo codes are capped at this percentage of the subtotal.
MAX_DISCOUNT_PERCENT = 70


def discount_and_total(
    has_promo: Column, amount_type: str = AMOUNT_TYPE
) -> tuple[Column, Column]:
    """Compute the discount and total from ``subtotal``, ``discount_type`` and ``discount_value``.

    The total uses the unrounded discount. Both are then rounded half up independently, so they
    may not sum to the subtotal: 10.05 at 10 percent gives 1.01 and 9.05.
    """
    capped_discount = F.expr(f"""CASE discount_type
              WHEN 'PERCENTAGE' THEN least(subtotal * discount_value, subtotal * {MAX_DISCOUNT_PERCENT}) * 0.01
              ELSE least(discount_value, subtotal)
            END""")
    subtotal = F.col("subtotal")
    discount = F.when(has_promo, capped_discount).otherwise(0)
    return discount.cast(amount_type), (subtotal - discount).cast(amount_type)
