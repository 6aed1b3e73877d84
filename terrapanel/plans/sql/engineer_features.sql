WITH history AS (
    SELECT cell.* EXCLUDE place, cell.month_index - past.month_index AS age, past.value AS earlier
    FROM series_cells AS cell
    JOIN series_cells AS past USING (place, feature)
    WHERE cell.month_index - past.month_index BETWEEN 0 AND 12
)
SELECT iso3, country, year, month, feature, source, value, month_index,
       quarter(make_date(year, month, 1))::INT AS quarter,
       day(last_day(make_date(year, month, 1)))::INT AS days_in_month,
       month = 1 AS is_year_start, month = 12 AS is_year_end,
       max(earlier) FILTER (age = 1) AS lag_1, max(earlier) FILTER (age = 3) AS lag_3,
       max(earlier) FILTER (age = 12) AS lag_12,
       (count(*) FILTER (age < 3))::INT AS roll_3_count, sum(earlier) FILTER (age < 3) AS roll_3_sum,
       avg(earlier) FILTER (age < 3) AS roll_3_mean, min(earlier) FILTER (age < 3) AS roll_3_min,
       max(earlier) FILTER (age < 3) AS roll_3_max,
       (count(*) FILTER (age < 12))::INT AS roll_12_count, sum(earlier) FILTER (age < 12) AS roll_12_sum,
       avg(earlier) FILTER (age < 12) AS roll_12_mean, min(earlier) FILTER (age < 12) AS roll_12_min,
       max(earlier) FILTER (age < 12) AS roll_12_max
FROM history
GROUP BY ALL
