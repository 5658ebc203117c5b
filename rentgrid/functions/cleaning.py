"""Cleaning rules for raw listing values.

Each rule is a pure ``Column -> Column`` function, so it stays inside
whole-stage code generation and can be reused by batch and streaming jobs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rent of exactly this value is a placeholder the site shows instead of a price.
PLACEHOLDER_RENT = 1.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.when(~F.isnan(c), c)


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing space characters only (tabs stay)."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def lower_blank_to_null(c: Column) -> Column:
    """Trim spaces, empty to NULL, lower-case."""
    return F.lower(blank_to_null(c))


def normalize_postal_code(c: Column) -> Column:
    """Remove every space and upper-case; a blank code becomes '' rather than NULL."""
    return F.upper(F.replace(c, F.lit(" "), F.lit("")))


def clean_rent(c: Column, placeholder: float = PLACEHOLDER_RENT) -> Column:
    """A rent equal to the placeholder is unknown; zero, negative and very high rents stay."""
    return F.when(c != F.lit(placeholder), c)


def is_placeholder(c: Column, placeholder: float = PLACEHOLDER_RENT) -> Column:
    """True when the raw value is exactly the placeholder; NULL counts as false."""
    return F.coalesce(c == F.lit(placeholder), F.lit(False))


def non_negative(c: Column) -> Column:
    """Keep a bedroom or bathroom count when it is at least 0."""
    return F.when(c >= 0, c)


def positive(c: Column) -> Column:
    """Keep a floor area when it is above 0."""
    return F.when(c > 0, c)


def range_midpoint(lo: Column, hi: Column) -> Column:
    """NULL for an inverted range, else the midpoint, else whichever bound exists."""
    return F.when(lo > hi, F.lit(None)).otherwise(F.coalesce((lo + hi) / 2, lo, hi))


def inverted_range(lo: Column, hi: Column) -> Column:
    """True only when both bounds exist and lo > hi; never NULL."""
    return F.coalesce(lo > hi, F.lit(False))


def rent_bound_type(lo: Column, hi: Column) -> Column:
    """'range', 'lower_bound_only', 'upper_bound_only', or 'unknown' (inverted or empty)."""
    return (
        F.when(lo <= hi, F.lit("range"))
        .when(lo.isNotNull() & hi.isNull(), F.lit("lower_bound_only"))
        .when(lo.isNull() & hi.isNotNull(), F.lit("upper_bound_only"))
        .otherwise(F.lit("unknown"))
    )


def has_either(lo: Column, hi: Column) -> Column:
    """A cleaned bound exists on at least one end."""
    return F.coalesce(lo, hi).isNotNull()


def all_null(*cols: Column) -> Column:
    """True when every column is NULL (the columns may differ in type)."""
    cond = cols[0].isNull()
    for c in cols[1:]:
        cond = cond & c.isNull()
    return cond


def unit_rent(rent: Column, divisor: Column) -> Column:
    """Rent per unit of the divisor; NULL unless the divisor is above 0."""
    return F.when(divisor > 0, rent / divisor)
