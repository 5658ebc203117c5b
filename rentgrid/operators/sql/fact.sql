-- Snapshot fact: the wide rows numbered by listing id, then load time; ties are
-- broken by the remaining fact values so every rerun gives each row the same key.
-- depends: fact_wide
SELECT row_number() OVER (
           ORDER BY listing_id NULLS LAST, loaded_at NULLS LAST, rent_representative NULLS LAST,
                    rent_min NULLS LAST, rent_max NULLS LAST, rent_bound_type NULLS LAST,
                    beds_avg NULLS LAST, bath_avg NULLS LAST, size_avg NULLS LAST,
                    images_count NULLS LAST, location_key NULLS LAST, property_key NULLS LAST) AS snapshot_key,
       *
FROM fact_wide
