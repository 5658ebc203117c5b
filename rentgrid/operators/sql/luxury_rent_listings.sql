-- Facts with a representative rent above 20,000.
-- depends: enriched
SELECT snapshot_key, listing_id, loaded_at, rent_min, rent_max, rent_representative, postal_fsa, property_group
FROM enriched
WHERE rent_representative > 20000
