WITH ranges AS (
    SELECT variable, count(value) AS value_count, min(value) AS min_value, avg(value) AS mean_value,
           max(value) AS max_value
    FROM (
        SELECT variable, CASE WHEN NOT is_blank(iso3_code) THEN finite(score) END AS value
        FROM risk_index
        UNPIVOT INCLUDE NULLS (score FOR variable IN (w, e, v, s, c, a, e_01, e_02, s_01, s_02, c_01, a_01))
    )
    GROUP BY variable
),
entries AS (
    SELECT variable, label, unit, count(*) OVER (PARTITION BY variable) AS matches
    FROM (SELECT *, slug(code) AS variable FROM index_codebook)
    QUALIFY row_number() OVER (PARTITION BY variable ORDER BY sheet_name <> 'Index', label, unit) = 1
)
SELECT variable, 'worldriskindex_wri_' || variable AS assembled_column, coalesce(matches, 0)::INT AS codebook_rows,
       label, unit, value_count, min_value, mean_value, max_value
FROM ranges
LEFT JOIN entries USING (variable)
