-- Each listing's fact row with the greatest load time; ties take the greatest remaining values.
-- depends: enriched
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY listing_id
        ORDER BY loaded_at DESC NULLS LAST, listing_name DESC NULLS LAST, postal_fsa DESC NULLS LAST,
                 property_group DESC NULLS LAST, rent_representative DESC NULLS LAST,
                 rent_bound_type DESC NULLS LAST, beds_avg DESC NULLS LAST, bath_avg DESC NULLS LAST,
                 size_avg DESC NULLS LAST, rent_per_sqft DESC NULLS LAST) AS rn
    FROM enriched
)
SELECT listing_id, loaded_at, listing_name, postal_fsa, property_group, rent_representative, rent_bound_type,
       beds_avg, bath_avg, size_avg, rent_per_sqft
FROM ranked WHERE rn = 1
