"""Pay texts such as ``€48K/yr - €56.5K/yr`` or ``$21.40/hr``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_SIGNS = "€£$"
PERIODS_PER_YEAR = {"hr": 2080, "month": 12, "yr": 1}

_AMOUNT = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?K?"
_PERIOD = "|".join(PERIODS_PER_YEAR)
_PAY_RANGE = rf"^([{CURRENCY_SIGNS}]){_AMOUNT}/({_PERIOD})(?: - \1{_AMOUNT}/\2)?\z"


def starts_like_pay(text: Column) -> Column:
    """Check whether the text starts with a currency symbol followed by a digit."""
    return text.rlike(f"^[{CURRENCY_SIGNS}][0-9]")


def is_pay_range(text: Column) -> Column:
    """Check whether the entire text is a single amount or a range with matching currency and pay period."""
    return text.rlike(_PAY_RANGE)


def currency(pay_range: Column) -> Column:
    """Extract the currency symbol from a string validated by :func:`is_pay_range`."""
    return F.substring(pay_range, 1, 1)


def period(pay_range: Column) -> Column:
    """Extract the pay period from a string validated by :func:`is_pay_range`."""
    return F.substring_index(pay_range, "/", -1)


def annualize_range(pay_range: Column) -> tuple[Column, Column]:
    """Return both annualized bounds in their original order. A single amount is used for both bounds."""
    first, last = (F.substring_index(pay_range, " - ", side) for side in (1, -1))
    return _annualize(first), _annualize(last)


def annualize_midpoint(pay_range: Column) -> Column:
    """Return the midpoint of the annualized range."""
    first, last = annualize_range(pay_range)
    return (first + last) / 2


def _annualize(pay_rate: Column) -> Column:
    amount = F.substring_index(pay_rate, "/", 1)
    digits = F.translate(amount, CURRENCY_SIGNS + ",K", "")
    periods_per_year = F.create_map(
        *(F.lit(value) for pair in PERIODS_PER_YEAR.items() for value in pair)
    )
    factor = periods_per_year[period(pay_rate)] * F.when(
        amount.endswith("K"), 1000
    ).otherwise(1)
    # Use decimal arithmetic to keep 21.40 * 2080 exact, falling back to double on overflow.
    exact = (digits.try_cast("decimal(27,12)") * factor).cast("double")
    return F.coalesce(exact, digits.try_cast("double") * factor)
