"""Fixed-point arithmetic for summing doubles of any magnitude exactly, to six decimal places.

Values are scaled to integer millionths and split into 18-digit *limbs*, least significant first.
Limbs are summed independently without carrying, so standard aggregate and window functions apply.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    greatest,
    least,
    lit,
    lpad,
    replace,
    substring,
    when,
)

DECIMALS, LIMB_DIGITS = 6, 18
# Lower limbs cannot flip the sign of a leading value this large, even for ten billion values scaled by a million.
_SIGN_THRESHOLD = 10**17


def limb_count(max_value: float) -> int:
    """Return the number of limbs needed to represent values up to ``max_value``."""
    return len(f"{max_value:.{DECIMALS}f}") // LIMB_DIGITS + 1


def split_into_limbs(value: Column, num_limbs: int) -> list[Column]:
    """Round a finite, non-negative value half up to six decimal places and split it into limbs."""
    fits_one_limb = value < 10.0 ** (LIMB_DIGITS - DECIMALS - 1)
    scaled_value = (
        value.cast(f"decimal({LIMB_DIGITS}, {DECIMALS})") * 10**DECIMALS
    ).cast("long")
    digits = lpad(
        replace(format_string(f"%.{DECIMALS}f", value), lit(".")),
        num_limbs * LIMB_DIGITS,
        "0",
    )

    def extract_limb(index: int) -> Column:
        parsed_limb = substring(digits, -(index + 1) * LIMB_DIGITS, LIMB_DIGITS).cast(
            "long"
        )
        return (
            when(fits_one_limb, 0 if index else scaled_value)
            .otherwise(parsed_limb)
            .cast(f"decimal({LIMB_DIGITS}, 0)")
        )

    return [extract_limb(index) for index in range(num_limbs)]


def limbs_to_double(limbs: Sequence[Column], unit: float = 1.0) -> Column:
    """Combine limbs into a double-precision value, expressed as a multiple of ``unit``."""
    return sum(
        limb.cast("double") / (unit * 10.0 ** (DECIMALS - LIMB_DIGITS * index))
        for index, limb in enumerate(limbs)
    )


def is_negative(limbs: Sequence[Column]) -> Column:
    """Return true if the exact combined value is negative. Each limb may have either sign."""
    leading_value = limbs[-1]
    for limb in reversed(limbs[:-1]):
        leading_value = greatest(
            least(leading_value, lit(_SIGN_THRESHOLD)), lit(-_SIGN_THRESHOLD)
        ).cast("decimal(18, 0)")
        leading_value = leading_value * lit(Decimal(10**LIMB_DIGITS)) + limb
    return leading_value < 0
