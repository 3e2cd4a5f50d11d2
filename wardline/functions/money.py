"""Money expressions: net payable, line totals and the rupee activity label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.schemas import MONEY, PRICE


def net_payable(total: str = "total_amount", discount: str = "discount",
                cover: str = "insurance_cover") -> Column:
    """Total less discount less insurance cover, exact in decimal(12,2).

    NULL when any part is NULL (a missing deduction is not read as 0);
    negative results are kept.
    """
    return (F.col(total) - F.col(discount) - F.col(cover)).cast(MONEY)


def line_total(qty: Column, unit_price: Column) -> Column:
    """``qty * unit_price`` as decimal(10,2); NULL when either is NULL."""
    return (qty.cast("decimal(10,0)") * unit_price).cast(PRICE)


def rupees(amount: Column) -> Column:
    """'₹' and the amount rounded half away from zero, with comma thousands separators."""
    return F.when(amount.isNotNull(),
                  F.concat(F.lit("₹"), F.format_number(F.round(amount, 0), 0)))
