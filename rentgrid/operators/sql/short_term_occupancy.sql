-- Nights offered and booked by each short-term unit, counted night by night.
-- depends: short_term_stays_staged
WITH period AS (SELECT min(check_in) AS first_night, max(check_out) - 1 AS last_night FROM short_term_stays_staged),
offered AS (
    SELECT short_term_id, unnest(generate_series(greatest(listed_on, first_night), least(coalesce(removed_on, last_night), last_night), INTERVAL 1 DAY)) AS night
    FROM short_term_listings, period
), booked AS (
    SELECT DISTINCT short_term_id, unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS night FROM short_term_stays_staged
), runs AS (
    SELECT short_term_id, count(*) AS nights
    FROM (SELECT *, night - row_number() OVER (PARTITION BY short_term_id ORDER BY night) * INTERVAL 1 DAY AS run FROM offered JOIN booked USING (short_term_id, night))
    GROUP BY short_term_id, run
), counted AS (SELECT short_term_id, count(*) AS n FROM offered GROUP BY short_term_id)
SELECT u.short_term_id,
       CASE WHEN length(replace(any_value(u.postal_code), ' ', '')) >= 3 THEN upper(left(replace(any_value(u.postal_code), ' ', ''), 3)) END AS postal_fsa,
       coalesce(any_value(c.n), 0) AS nights_offered, CAST(coalesce(sum(r.nights), 0) AS BIGINT) AS nights_booked,
       coalesce(sum(r.nights), 0) / any_value(c.n) AS occupancy, count(r.nights) AS blocks, coalesce(max(r.nights), 0) AS longest_block
FROM short_term_listings u LEFT JOIN counted c USING (short_term_id) LEFT JOIN runs r USING (short_term_id)
GROUP BY u.short_term_id
