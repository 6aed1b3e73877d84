SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_count,
       CASE WHEN round(min(a.value), 9) < round(max(a.value), 9) AND round(min(b.value), 9) < round(max(b.value), 9)
            THEN round(corr(a.value, b.value), 9) END AS correlation
FROM series_cells AS a
JOIN series_cells AS b ON a.place = b.place AND a.month_index = b.month_index AND a.feature < b.feature
GROUP BY ALL
