-- Groups of two or more listing ids in one load describing the same unit.
-- depends: staged
WITH ids AS (
    SELECT DISTINCT loaded_at, street, postal_code, longitude, latitude, property_type, beds_avg, bath_avg,
           size_avg, rent_avg, listing_id
    FROM staged
    WHERE street IS NOT NULL AND postal_code IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
      AND rent_avg IS NOT NULL
)
SELECT loaded_at, street, postal_code, rent_avg, list_sort(list(listing_id)) AS listing_ids, count(*) AS n
FROM ids
GROUP BY loaded_at, street, postal_code, longitude, latitude, property_type, beds_avg, bath_avg, size_avg, rent_avg
HAVING count(*) >= 2
