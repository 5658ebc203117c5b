-- Staged rows with the property group and the dimension's property type.
-- depends: staged
SELECT *,
       CASE WHEN property_type IS NULL THEN 'unknown'
            WHEN property_type IN ('house', 'single_family_home', 'main_floor') THEN 'house'
            WHEN property_type IN ('apartment') THEN 'apartment'
            WHEN property_type IN ('condo', 'condo_community') THEN 'condo'
            WHEN property_type IN ('town_house', 'town_house_community') THEN 'townhouse'
            WHEN property_type IN ('duplex', 'triplex', 'fourplex', 'multi_unit') THEN 'multi_unit'
            WHEN property_type IN ('room', 'shared_room') THEN 'room'
            ELSE 'other' END AS group_of_type,
       coalesce(property_type, 'unknown') AS type_key
FROM staged
