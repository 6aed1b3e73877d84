-- The examples that select_forecast_model has to predict, without its predictions.
WITH levels AS (
    SELECT iso3, year, month, ln(1 + greatest(sum(value), 0)) AS level
    FROM feature_table_long WHERE feature = 'political_violence_fatalities' GROUP BY ALL
)
SELECT now.iso3, now.year, now.month, 12 * (later.year - now.year) + later.month - now.month AS horizon,
       later.level AS actual
FROM levels AS now JOIN levels AS later USING (iso3)
WHERE now.year >= 2022 AND horizon IN (1, 3, 6)
