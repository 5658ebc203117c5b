"""Raw rows to the 45-column staging table, and the rows turned away.

Staging is a pure row-at-a-time projection and filter: no shuffle, so it runs
in one whole-stage-codegen span per scan partition and serves batch and
streaming jobs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import cleaning as C
from rentgrid.schemas import DOUBLE_COLUMNS, RAW_COLUMNS, STAGING_COLUMNS


def nan_as_null(raw: DataFrame) -> DataFrame:
    """Read NaN in every double column as NULL."""
    return raw.select(
        [C.nan_to_null(F.col(c)).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in raw.columns]
    )


def admitted(raw: DataFrame) -> Column:
    """Rows with an id, a non-blank name and at least one raw rent bound."""
    return (
        F.col("listing_id").isNotNull()
        & (C.trim_spaces(F.col("name")) != F.lit(""))
        & (F.col("rent_min").isNotNull() | F.col("rent_max").isNotNull())
    )


RANGES = {"rent": None, "beds": C.non_negative, "bath": C.non_negative, "size": C.positive}


def with_clean_bounds(df: DataFrame, placeholder: float = C.PLACEHOLDER_RENT) -> DataFrame:
    """Add the ``*_clean`` bounds of the four ranges as columns.

    Derived values then refer to these columns instead of repeating the
    cleaning expressions, which keeps the generated code small.
    """
    cols = []
    for prefix, clean in RANGES.items():
        for end in ("min", "max"):
            raw = F.col(f"{prefix}_{end}")
            cleaned = C.clean_rent(raw, placeholder) if clean is None else clean(raw)
            cols.append(cleaned.alias(f"{prefix}_{end}_clean"))
    return df.select("*", *cols)


def _derived(prefix: str) -> list[Column]:
    lo, hi = F.col(f"{prefix}_min_clean"), F.col(f"{prefix}_max_clean")
    return [
        F.col(f"{prefix}_min"),
        F.col(f"{prefix}_max"),
        lo,
        hi,
        C.range_midpoint(lo, hi).alias(f"{prefix}_avg"),
    ]


def cleaned_columns(placeholder: float = C.PLACEHOLDER_RENT) -> list[Column]:
    """The 45 staging columns, computed from a (NaN-free) raw row with its clean bounds."""
    rent_lo, rent_hi = F.col("rent_min_clean"), F.col("rent_max_clean")
    ranges = []
    for prefix in ("beds", "bath", "size"):
        ranges += _derived(prefix) + [
            C.inverted_range(F.col(f"{prefix}_min_clean"), F.col(f"{prefix}_max_clean")).alias(f"invalid_{prefix}_range")
        ]
    return (
        [
            C.trim_spaces(F.col("name")).alias("listing_name"),
            F.col("listing_id"),
            C.blank_to_null(F.col("street")).alias("street"),
            C.normalize_postal_code(F.col("postal_code")).alias("postal_code"),
            F.col("longitude"),
            F.col("latitude"),
        ]
        + _derived("rent")
        + [
            C.rent_bound_type(rent_lo, rent_hi).alias("rent_bound_type"),
            C.is_placeholder(F.col("rent_min"), placeholder).alias("rent_min_placeholder_flag"),
            C.is_placeholder(F.col("rent_max"), placeholder).alias("rent_max_placeholder_flag"),
            C.inverted_range(rent_lo, rent_hi).alias("invalid_rent_range"),
        ]
        + ranges
        + [
            F.col("created_date"),
            F.col("modified_date"),
            C.lower_blank_to_null(F.col("highlight_status")).alias("highlight_status"),
            F.col("images_count"),
            C.lower_blank_to_null(F.col("property_type")).alias("property_type"),
            F.col("verified"),
            F.col("loaded_at"),
            C.has_either(rent_lo, rent_hi).alias("has_rent"),
            (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).alias("has_location"),
            C.has_either(F.col("size_min_clean"), F.col("size_max_clean")).alias("has_size"),
            C.has_either(F.col("beds_min_clean"), F.col("beds_max_clean")).alias("has_beds"),
            C.has_either(F.col("bath_min_clean"), F.col("bath_max_clean")).alias("has_baths"),
        ]
    )


def stage_listings(raw: DataFrame, placeholder: float = C.PLACEHOLDER_RENT) -> DataFrame:
    """Clean raw listings into staging: admitted rows with a usable rent.

    Repeated raw rows stay repeated; nothing is deduplicated here.
    """
    admitted_rows = nan_as_null(raw.select(RAW_COLUMNS)).where(admitted(raw))
    staged = with_clean_bounds(admitted_rows, placeholder).select(cleaned_columns(placeholder))
    return staged.where(F.col("has_rent")).select(STAGING_COLUMNS)


# Reasons a raw row does not reach staging, in the order they are tested.
STAGING_REASONS = ["no_listing_id", "blank_name", "no_rent", "placeholder_rent"]


def staging_quarantine(raw: DataFrame, placeholder: float = C.PLACEHOLDER_RENT) -> DataFrame:
    """Every raw row that staging turns away, with the first reason that applies."""
    r = nan_as_null(raw.select(RAW_COLUMNS))
    lo = C.clean_rent(F.col("rent_min"), placeholder)
    hi = C.clean_rent(F.col("rent_max"), placeholder)
    reason = (
        F.when(F.col("listing_id").isNull(), F.lit("no_listing_id"))
        .when(F.coalesce(C.trim_spaces(F.col("name")) == F.lit(""), F.lit(True)), F.lit("blank_name"))
        .when(F.col("rent_min").isNull() & F.col("rent_max").isNull(), F.lit("no_rent"))
        .when(~C.has_either(lo, hi), F.lit("placeholder_rent"))
    )
    return (
        r.select("listing_id", "loaded_at", "name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
