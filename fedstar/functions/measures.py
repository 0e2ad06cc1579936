"""Sum and ratio expressions used by the reports."""


def money_sum(amount: str) -> str:
    """Sum two-decimal amounts exactly as decimal(38,2), returning null if all amounts are null."""
    return f"CAST(sum({amount}) AS DECIMAL(38, 2))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null if either operand is null or the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
