-- Each stay with the mean rent of the newest earlier load that has comparable listings.
-- depends: short_term_stays_staged, enriched
WITH known AS (
    SELECT s.stay_id, e.loaded_at, avg(e.rent_representative) AS rent
    FROM short_term_stays_staged s JOIN enriched e
      ON e.postal_fsa = s.postal_fsa AND floor(e.beds_avg) = floor(s.bedrooms) AND e.full_date < s.check_in AND e.rent_representative > 0
    GROUP BY s.stay_id, e.loaded_at QUALIFY e.loaded_at = max(e.loaded_at) OVER (PARTITION BY s.stay_id)
)
SELECT stay_id, short_term_id, check_in, nightly_price, k.loaded_at AS rent_loaded_at, k.rent AS known_rent, k.rent / nightly_price AS break_even_nights
FROM short_term_stays_staged LEFT JOIN known k USING (stay_id)
