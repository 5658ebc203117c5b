-- Date dimension: distinct load dates with calendar attributes.
-- depends: staged
WITH d AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS full_date FROM staged WHERE loaded_at IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter,
       strftime(full_date, '%B') AS month_name, strftime(full_date, '%A') AS day_of_week
FROM d
