-- Location dimension: distinct locations except the all-NULL one, with the FSA.
-- depends: staged
WITH locs AS (
    SELECT DISTINCT street, postal_code, longitude, latitude FROM staged
    WHERE NOT (street IS NULL AND postal_code IS NULL AND longitude IS NULL AND latitude IS NULL)
)
SELECT row_number() OVER (ORDER BY street NULLS LAST, postal_code NULLS LAST,
                                   longitude NULLS LAST, latitude NULLS LAST) AS location_key,
       street, postal_code,
       CASE WHEN length(postal_code) >= 3 THEN substr(postal_code, 1, 3) END AS postal_fsa,
       longitude, latitude
FROM locs
