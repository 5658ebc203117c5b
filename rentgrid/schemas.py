"""Declared schemas and column lists of every layer."""

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("rent_min", T.DoubleType()),
        T.StructField("rent_max", T.DoubleType()),
        T.StructField("beds_min", T.DoubleType()),
        T.StructField("beds_max", T.DoubleType()),
        T.StructField("bath_min", T.DoubleType()),
        T.StructField("bath_max", T.DoubleType()),
        T.StructField("size_min", T.DoubleType()),
        T.StructField("size_max", T.DoubleType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("modified_date", T.TimestampNTZType()),
        T.StructField("highlight_status", T.StringType()),
        T.StructField("images_count", T.IntegerType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Double columns of a raw row; NaN in any of them is read as NULL.
DOUBLE_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

# The extract as the crawler writes it: raw columns minus loaded_at, dates as
# text, images_count as a double, plus the run that wrote it.
EXTRACT_SCHEMA = T.StructType(
    [
        f
        if f.name not in ("created_date", "modified_date", "images_count")
        else T.StructField(
            f.name, T.DoubleType() if f.name == "images_count" else T.StringType()
        )
        for f in RAW_SCHEMA.fields
        if f.name != "loaded_at"
    ]
    + [T.StructField("run_id", T.LongType())]
)

# The extract produced from pages: one row per crawl and listing.
PAGE_EXTRACT_COLUMNS = ["crawl_id", "run_id"] + [
    "listing_id",
    "name",
    "street",
    "postal_code",
    "longitude",
    "latitude",
    "rent_min",
    "rent_max",
    "beds_min",
    "beds_max",
    "bath_min",
    "bath_max",
    "size_min",
    "size_max",
    "created_date",
    "modified_date",
    "highlight_status",
    "images_count",
    "property_type",
    "verified",
]

STAGING_COLUMNS = (
    ["listing_name", "listing_id", "street", "postal_code", "longitude", "latitude"]
    + [
        "rent_min",
        "rent_max",
        "rent_min_clean",
        "rent_max_clean",
        "rent_avg",
        "rent_bound_type",
        "rent_min_placeholder_flag",
        "rent_max_placeholder_flag",
        "invalid_rent_range",
    ]
    + [
        c
        for x in ("beds", "bath", "size")
        for c in (
            f"{x}_min",
            f"{x}_max",
            f"{x}_min_clean",
            f"{x}_max_clean",
            f"{x}_avg",
            f"invalid_{x}_range",
        )
    ]
    + [
        "created_date",
        "modified_date",
        "highlight_status",
        "images_count",
        "property_type",
        "verified",
        "loaded_at",
        "has_rent",
        "has_location",
        "has_size",
        "has_beds",
        "has_baths",
    ]
)

LOCATION_COLUMNS = ["street", "postal_code", "longitude", "latitude"]

DIM_LISTING_COLUMNS = [
    "listing_key",
    "listing_name",
    "listing_id",
    "created_date",
    "modified_date",
    "verified",
]
DIM_LOCATION_COLUMNS = ["location_key", "street", "postal_code", "postal_fsa", "longitude", "latitude"]
DIM_PROPERTY_COLUMNS = ["property_key", "property_type", "property_group", "is_auxiliary_listing"]
DIM_DATE_COLUMNS = [
    "date_key",
    "full_date",
    "year",
    "month",
    "day",
    "quarter",
    "month_name",
    "day_of_week",
]
FACT_COLUMNS = [
    "snapshot_key",
    "listing_key",
    "location_key",
    "property_key",
    "date_key",
    "rent_min",
    "rent_max",
    "rent_representative",
    "rent_bound_type",
    "beds_avg",
    "bath_avg",
    "size_avg",
    "rent_per_bed",
    "rent_per_sqft",
    "images_count",
    "loaded_at",
]
ENRICHED_COLUMNS = [
    "snapshot_key",
    "listing_id",
    "listing_name",
    "street",
    "postal_code",
    "postal_fsa",
    "longitude",
    "latitude",
    "property_type",
    "property_group",
    "is_auxiliary_listing",
    "date_key",
    "full_date",
    "year",
    "month",
    "quarter",
    "rent_min",
    "rent_max",
    "rent_representative",
    "rent_bound_type",
    "beds_avg",
    "bath_avg",
    "size_avg",
    "rent_per_bed",
    "rent_per_sqft",
    "images_count",
    "loaded_at",
]
SUMMARY_COLUMNS = [
    "full_date",
    "year",
    "month",
    "quarter",
    "postal_fsa",
    "property_group",
    "listing_count",
    "avg_rent",
    "min_rent",
    "max_rent",
    "avg_beds",
    "avg_baths",
    "avg_size",
    "avg_rent_per_bed",
    "avg_rent_per_sqft",
    "listings_with_size",
    "listings_with_rent_per_sqft",
    "range_rent_count",
    "upper_bound_only_count",
]
