SELECT a.feature, lag_months, count(*) AS pair_count,
       CASE WHEN round(min(a.value), 9) < round(max(a.value), 9) AND round(min(b.value), 9) < round(max(b.value), 9)
            THEN round(corr(a.value, b.value), 9) END AS correlation
FROM (SELECT *, unnest([1, 3, 6, 12]) AS lag_months FROM series_cells) AS a
JOIN series_cells AS b ON a.place = b.place AND a.month_index + lag_months = b.month_index
WHERE b.feature = 'political_violence_fatalities'
GROUP BY ALL
