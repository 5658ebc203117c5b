-- Per load: rows surviving each layer and how often each kind of dirt occurs.
-- depends: staged, fact_wide
WITH r AS (
    SELECT loaded_at, count(*) AS raw_rows, count(*) FILTER (WHERE listing_id IS NULL) AS null_ids,
           count(*) FILTER (WHERE rent_min = 1) AS rent_min_placeholders,
           count(*) FILTER (WHERE rent_max = 1) AS rent_max_placeholders
    FROM raw_listings GROUP BY loaded_at
), rep AS (
    SELECT loaded_at, sum(n - 1) AS repeated_rows
    FROM (SELECT loaded_at, count(*) AS n FROM raw_listings
          GROUP BY name, listing_id, street, postal_code, longitude, latitude, rent_min, rent_max, beds_min,
                   beds_max, bath_min, bath_max, size_min, size_max, created_date, modified_date,
                   highlight_status, images_count, property_type, verified, loaded_at)
    GROUP BY loaded_at
), s AS (
    SELECT loaded_at, count(*) AS staged_rows,
           count(*) FILTER (WHERE invalid_rent_range) AS invalid_rent,
           count(*) FILTER (WHERE invalid_beds_range) AS invalid_beds,
           count(*) FILTER (WHERE invalid_bath_range) AS invalid_bath,
           count(*) FILTER (WHERE invalid_size_range) AS invalid_size,
           count(*) FILTER (WHERE street IS NULL AND postal_code IS NULL AND longitude IS NULL AND latitude IS NULL) AS no_location
    FROM staged GROUP BY loaded_at
), f AS (SELECT loaded_at, count(*) AS fact_rows FROM fact_wide GROUP BY loaded_at)
SELECT r.loaded_at, r.raw_rows, r.null_ids, CAST(coalesce(rep.repeated_rows, 0) AS BIGINT) AS repeated_rows,
       r.rent_min_placeholders, r.rent_max_placeholders,
       coalesce(s.staged_rows, 0) AS staged_rows, coalesce(s.invalid_rent, 0) AS invalid_rent,
       coalesce(s.invalid_beds, 0) AS invalid_beds, coalesce(s.invalid_bath, 0) AS invalid_bath,
       coalesce(s.invalid_size, 0) AS invalid_size, coalesce(s.no_location, 0) AS no_location,
       coalesce(f.fact_rows, 0) AS fact_rows
FROM r
LEFT JOIN rep ON rep.loaded_at IS NOT DISTINCT FROM r.loaded_at
LEFT JOIN s ON s.loaded_at IS NOT DISTINCT FROM r.loaded_at
LEFT JOIN f ON f.loaded_at IS NOT DISTINCT FROM r.loaded_at
