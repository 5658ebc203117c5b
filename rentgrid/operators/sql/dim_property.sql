-- Property dimension: distinct (type, group) pairs present.
-- depends: property_group
WITH props AS (SELECT DISTINCT type_key AS property_type, group_of_type AS property_group FROM property_group)
SELECT row_number() OVER (ORDER BY property_type, property_group) AS property_key,
       property_type, property_group, false AS is_auxiliary_listing
FROM props
