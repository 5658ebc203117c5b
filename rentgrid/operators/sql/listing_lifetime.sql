-- Per listing: first and last load, loads seen, rent range, name variants.
-- depends: staged
SELECT listing_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT loaded_at) AS loads_seen, min(rent_avg) AS min_rent, max(rent_avg) AS max_rent,
       count(DISTINCT listing_name) AS name_count
FROM staged
GROUP BY listing_id
