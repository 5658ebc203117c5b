-- Raw rows that do not reach staging, with the first reason.
-- depends:
WITH r AS (
    SELECT listing_id, loaded_at, name,
           CASE WHEN isnan(rent_min) THEN NULL ELSE rent_min END AS rent_min,
           CASE WHEN isnan(rent_max) THEN NULL ELSE rent_max END AS rent_max
    FROM raw_listings
), reasons AS (
    SELECT listing_id, loaded_at, name,
           CASE WHEN listing_id IS NULL THEN 'no_listing_id'
                WHEN name IS NULL OR trim(name, ' ') = '' THEN 'blank_name'
                WHEN rent_min IS NULL AND rent_max IS NULL THEN 'no_rent'
                WHEN (rent_min IS NULL OR rent_min = 1) AND (rent_max IS NULL OR rent_max = 1) THEN 'placeholder_rent'
           END AS reason
    FROM r
)
SELECT * FROM reasons WHERE reason IS NOT NULL
