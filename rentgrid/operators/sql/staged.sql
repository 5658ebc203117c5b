-- Staging rows: admitted raw rows, cleaned, with a usable rent.
-- depends:
WITH nan_free AS (
    SELECT name, listing_id, street, postal_code,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
           CASE WHEN isnan(rent_min) THEN NULL ELSE rent_min END AS rent_min,
           CASE WHEN isnan(rent_max) THEN NULL ELSE rent_max END AS rent_max,
           CASE WHEN isnan(beds_min) THEN NULL ELSE beds_min END AS beds_min,
           CASE WHEN isnan(beds_max) THEN NULL ELSE beds_max END AS beds_max,
           CASE WHEN isnan(bath_min) THEN NULL ELSE bath_min END AS bath_min,
           CASE WHEN isnan(bath_max) THEN NULL ELSE bath_max END AS bath_max,
           CASE WHEN isnan(size_min) THEN NULL ELSE size_min END AS size_min,
           CASE WHEN isnan(size_max) THEN NULL ELSE size_max END AS size_max,
           created_date, modified_date, highlight_status, images_count, property_type, verified, loaded_at
    FROM raw_listings
),
admitted AS (
    SELECT *,
           CASE WHEN rent_min = 1 THEN NULL ELSE rent_min END AS rlo,
           CASE WHEN rent_max = 1 THEN NULL ELSE rent_max END AS rhi,
           CASE WHEN beds_min >= 0 THEN beds_min END AS blo,
           CASE WHEN beds_max >= 0 THEN beds_max END AS bhi,
           CASE WHEN bath_min >= 0 THEN bath_min END AS tlo,
           CASE WHEN bath_max >= 0 THEN bath_max END AS thi,
           CASE WHEN size_min > 0 THEN size_min END AS slo,
           CASE WHEN size_max > 0 THEN size_max END AS shi
    FROM nan_free
    WHERE listing_id IS NOT NULL AND trim(name, ' ') <> ''
      AND (rent_min IS NOT NULL OR rent_max IS NOT NULL)
)
SELECT trim(name, ' ') AS listing_name, listing_id,
       nullif(trim(street, ' '), '') AS street,
       upper(replace(postal_code, ' ', '')) AS postal_code,
       longitude, latitude,
       rent_min, rent_max, rlo AS rent_min_clean, rhi AS rent_max_clean,
       CASE WHEN rlo > rhi THEN NULL ELSE coalesce((rlo + rhi) / 2, rlo, rhi) END AS rent_avg,
       CASE WHEN rlo <= rhi THEN 'range'
            WHEN rlo IS NOT NULL AND rhi IS NULL THEN 'lower_bound_only'
            WHEN rlo IS NULL AND rhi IS NOT NULL THEN 'upper_bound_only'
            ELSE 'unknown' END AS rent_bound_type,
       coalesce(rent_min = 1, false) AS rent_min_placeholder_flag,
       coalesce(rent_max = 1, false) AS rent_max_placeholder_flag,
       coalesce(rlo > rhi, false) AS invalid_rent_range,
       beds_min, beds_max, blo AS beds_min_clean, bhi AS beds_max_clean,
       CASE WHEN blo > bhi THEN NULL ELSE coalesce((blo + bhi) / 2, blo, bhi) END AS beds_avg,
       coalesce(blo > bhi, false) AS invalid_beds_range,
       bath_min, bath_max, tlo AS bath_min_clean, thi AS bath_max_clean,
       CASE WHEN tlo > thi THEN NULL ELSE coalesce((tlo + thi) / 2, tlo, thi) END AS bath_avg,
       coalesce(tlo > thi, false) AS invalid_bath_range,
       size_min, size_max, slo AS size_min_clean, shi AS size_max_clean,
       CASE WHEN slo > shi THEN NULL ELSE coalesce((slo + shi) / 2, slo, shi) END AS size_avg,
       coalesce(slo > shi, false) AS invalid_size_range,
       created_date, modified_date,
       lower(nullif(trim(highlight_status, ' '), '')) AS highlight_status,
       images_count,
       lower(nullif(trim(property_type, ' '), '')) AS property_type,
       verified, loaded_at,
       (rlo IS NOT NULL OR rhi IS NOT NULL) AS has_rent,
       (longitude IS NOT NULL AND latitude IS NOT NULL) AS has_location,
       (slo IS NOT NULL OR shi IS NOT NULL) AS has_size,
       (blo IS NOT NULL OR bhi IS NOT NULL) AS has_beds,
       (tlo IS NOT NULL OR thi IS NOT NULL) AS has_baths
FROM admitted
WHERE rlo IS NOT NULL OR rhi IS NOT NULL
