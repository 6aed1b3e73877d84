SELECT source, country, iso3, year, month, name_of_month(month) AS month_name,
       make_date(year, month, 1) AS country_month
FROM flat_rows
