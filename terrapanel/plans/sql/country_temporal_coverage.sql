SELECT source, iso3, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS observed_months,
       (date_diff('month', first_month, last_month) + 1)::INT AS expected_months,
       count(*) / expected_months AS coverage_ratio
FROM observed_months
GROUP BY source, iso3
