-- Surrogate keys present and unique, natural keys unique, for the dimensions and the fact.
-- depends: dim_listing, dim_location, dim_property, dim_date, fact_snapshot
WITH dup AS (
    SELECT 'dim_listing' AS t, 'key_unique' AS c, coalesce(sum(n), 0) AS v FROM (SELECT count(*) n FROM dim_listing WHERE listing_key IS NOT NULL GROUP BY listing_key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_listing', 'natural_key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_listing GROUP BY listing_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_location', 'key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_location WHERE location_key IS NOT NULL GROUP BY location_key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_location', 'natural_key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_location GROUP BY street, postal_code, longitude, latitude HAVING count(*) > 1)
    UNION ALL SELECT 'dim_property', 'key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_property WHERE property_key IS NOT NULL GROUP BY property_key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_property', 'natural_key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_property GROUP BY property_type, property_group HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'natural_key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_date GROUP BY full_date HAVING count(*) > 1)
    UNION ALL SELECT 'fact_rental_listing_snapshot', 'key_unique', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM fact_snapshot WHERE snapshot_key IS NOT NULL GROUP BY snapshot_key HAVING count(*) > 1)
), nulls AS (
    SELECT 'dim_listing' AS t, 'key_not_null' AS c, count(*) FILTER (WHERE listing_key IS NULL) AS v FROM dim_listing
    UNION ALL SELECT 'dim_location', 'key_not_null', count(*) FILTER (WHERE location_key IS NULL) FROM dim_location
    UNION ALL SELECT 'dim_property', 'key_not_null', count(*) FILTER (WHERE property_key IS NULL) FROM dim_property
    UNION ALL SELECT 'dim_date', 'key_not_null', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
    UNION ALL SELECT 'fact_rental_listing_snapshot', 'key_not_null', count(*) FILTER (WHERE snapshot_key IS NULL) FROM fact_snapshot
)
SELECT t AS table_name, c AS check_name, CAST(v AS BIGINT) AS violations FROM dup
UNION ALL SELECT t, c, CAST(v AS BIGINT) FROM nulls
