"""Monetary aggregations that are independent of row order.

Prices have at most three decimal places, so every amount is a whole number of mills (thousandths).
Doubles sum whole numbers exactly up to 2**53 and, unlike integer types, do not overflow.
A sale and its cancellation therefore net to exactly 0 regardless of partitioning.
"""


def to_mills(amount: str) -> str:
    """Return SQL that converts `amount` to the nearest whole number of mills (thousandths)."""
    return f"rint(({amount}) * 1000)"


def money_sum(amount: str) -> str:
    """Return SQL that sums `amount`, exact to three decimal places."""
    return f"(sum({to_mills(amount)}) / 1000)"
