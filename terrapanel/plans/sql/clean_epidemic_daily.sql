SELECT iso3, country, year, month,
       coalesce(sum(new_cases), 0) AS covid_new_cases, coalesce(sum(new_deaths), 0) AS covid_new_deaths,
       max(cumulative_cases) AS covid_cumulative_cases, max(cumulative_deaths) AS covid_cumulative_deaths
FROM epidemic_rows
WHERE has_code
GROUP BY ALL
