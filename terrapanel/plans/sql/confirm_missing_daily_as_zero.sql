WITH days AS (
    SELECT iso3, day, year, month, unnest(['cases', 'deaths']) AS measure,
           unnest([max(new_cases), max(new_deaths)]) AS new_count,
           unnest([max(cumulative_cases), max(cumulative_deaths)]) AS total
    FROM epidemic_rows
    WHERE has_code AND day IS NOT NULL
    GROUP BY iso3, day, year, month
)
SELECT today.iso3, today.measure, today.year, today.month, count(*)::INT AS missing_days,
       (count(*) FILTER (today.total = eve.total))::INT AS confirmed_days,
       (count(*) FILTER (today.total <> eve.total))::INT AS contradicted_days,
       missing_days - confirmed_days - contradicted_days AS undecided_days,
       missing_days = confirmed_days AS zero_supported
FROM days AS today
LEFT JOIN days AS eve ON eve.iso3 = today.iso3 AND eve.measure = today.measure AND eve.day = today.day - 1
WHERE today.new_count IS NULL
GROUP BY today.iso3, today.measure, today.year, today.month
