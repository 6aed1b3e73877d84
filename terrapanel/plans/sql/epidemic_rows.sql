SELECT *, year(day)::INT AS year, month(day)::INT AS month
FROM (
    SELECT country_code AS raw_code, NOT is_blank(country_code) AS has_code, present(country_code) AS iso3,
           present(country) AS country, read_date(date_reported) AS day,
           read_number(new_cases) AS new_cases, read_number(cumulative_cases) AS cumulative_cases,
           read_number(new_deaths) AS new_deaths, read_number(cumulative_deaths) AS cumulative_deaths,
           retrieved_at_utc, to_json(struct_pack(*COLUMNS(* EXCLUDE retrieved_at_utc))) AS stored_values
    FROM epidemic_daily
)
