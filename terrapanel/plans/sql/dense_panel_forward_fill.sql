WITH calendar AS (
    SELECT place, feature, unnest(generate_series(min(month_index), max(month_index)))::INT AS wanted
    FROM series_cells
    GROUP BY place, feature
)
SELECT iso3, country, (wanted - 1) // 12 AS year, (wanted - 1) % 12 + 1 AS month, cell.feature, value,
       wanted - month_index AS age_months, wanted > month_index AS is_filled
FROM calendar
ASOF JOIN series_cells AS cell
    ON cell.place = calendar.place AND cell.feature = calendar.feature AND wanted >= month_index
