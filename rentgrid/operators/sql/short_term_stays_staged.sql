-- Booked stays with valid dates in a known unit, each once, with the unit's cleaned columns.
WITH usable AS (
    SELECT min(stay_id) AS stay_id
    FROM short_term_stays
    WHERE status = 'booked' AND check_out > check_in
      AND short_term_id IN (SELECT short_term_id FROM short_term_listings)
    GROUP BY short_term_id, check_in, check_out
)
SELECT s.stay_id, s.short_term_id, u.host_id, lower(nullif(trim(u.room_type), '')) AS room_type,
       CASE WHEN length(replace(u.postal_code, ' ', '')) >= 3 THEN upper(left(replace(u.postal_code, ' ', ''), 3)) END AS postal_fsa,
       CASE WHEN NOT isnan(u.longitude) THEN u.longitude END AS longitude,
       CASE WHEN NOT isnan(u.latitude) THEN u.latitude END AS latitude,
       CASE WHEN NOT isnan(u.bedrooms) AND u.bedrooms >= 0 THEN u.bedrooms END AS bedrooms,
       s.check_in, s.check_out, CAST(s.check_out - s.check_in AS INTEGER) AS nights,
       CASE WHEN NOT isnan(s.nightly_price) AND s.nightly_price > 0 THEN s.nightly_price END AS nightly_price
FROM usable JOIN short_term_stays s USING (stay_id) JOIN short_term_listings u USING (short_term_id)
