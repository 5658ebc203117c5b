-- Staged rows that do not reach the fact, with the first reason.
-- depends: staged
WITH reasons AS (
    SELECT listing_id, loaded_at,
           CASE WHEN invalid_rent_range THEN 'invalid_rent_range'
                WHEN invalid_beds_range THEN 'invalid_beds_range'
                WHEN invalid_bath_range THEN 'invalid_bath_range'
                WHEN invalid_size_range THEN 'invalid_size_range'
                WHEN street IS NULL AND postal_code IS NULL AND longitude IS NULL AND latitude IS NULL THEN 'no_location'
                WHEN loaded_at IS NULL THEN 'no_load_date'
           END AS reason
    FROM staged
)
SELECT * FROM reasons WHERE reason IS NOT NULL
