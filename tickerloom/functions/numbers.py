"""Arithmetic expressions for prices. Undefined results are null rather than NaN, infinity or an error."""


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def relative_change(price: str, base: str) -> str:
    """Compute the relative change from ``base`` to ``price``, or null if ``base`` is 0."""
    return f"try_divide({price} - {base}, {base})"


def share(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, defaulting to 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def snap_to_zero(value: str, tolerance: float) -> str:
    """Replace values within ``tolerance`` of zero with exactly 0 to remove floating-point noise."""
    return f"IF(abs({value}) <= {tolerance!r}D, 0D, {value})"


def direction(change: str, tolerance: float = 0.0) -> str:
    """Return 1 if ``change`` exceeds ``tolerance``, and 0 otherwise, including when it is null."""
    return f"IF({change} > {tolerance!r}D, 1, 0)"
