WITH totals AS (
    UNPIVOT (
        SELECT iso3, year, month, make_date(year, month, 1) AS month_start,
               max(covid_cumulative_cases) AS cases, max(covid_cumulative_deaths) AS deaths
        FROM clean_epidemic_daily
        WHERE year IS NOT NULL
        GROUP BY ALL
    ) ON cases, deaths INTO NAME measure VALUE value
)
SELECT new.iso3, new.measure, new.year, new.month, new.value, old.month_start AS previous_month,
       old.value AS previous_value, old.value - new.value AS decrease
FROM totals AS new
ASOF JOIN totals AS old ON old.iso3 = new.iso3 AND old.measure = new.measure AND new.month_start > old.month_start
WHERE new.value < old.value
