WITH actuals AS (
    SELECT iso3, year, month, sum(fatalities) AS deaths
    FROM clean_conflict_events
    WHERE workbook = 'political_violence'
    GROUP BY ALL
),
scores AS (
    SELECT year, month, count(*) AS scored, avg(views_main_mean) AS mean_forecast, avg(deaths) AS mean_actual,
           avg(abs(views_main_mean - deaths)) AS mae, sqrt(avg((views_main_mean - deaths) ** 2)) AS rmse,
           avg((views_main_dich - (deaths >= 25)::INT) ** 2) AS brier
    FROM clean_conflict_forecasts
    JOIN actuals USING (iso3, year, month)
    WHERE views_main_mean IS NOT NULL AND views_main_dich IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, forecast_rows, coalesce(scored, 0) AS scored_rows, mean_forecast, mean_actual, mae, rmse, brier
FROM (SELECT year, month, count(*) AS forecast_rows FROM clean_conflict_forecasts GROUP BY ALL)
LEFT JOIN scores USING (year, month)
WHERE year IS NOT NULL AND month IS NOT NULL
