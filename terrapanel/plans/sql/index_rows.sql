SELECT iso3_code AS raw_code, NOT is_blank(iso3_code) AS has_code, present(iso3_code) AS iso3,
       present(wri_country) AS country, valid_year(year) AS year, NULL::INT AS month,
       finite(w) AS wri_w, finite(e) AS wri_e, finite(v) AS wri_v, finite(s) AS wri_s, finite(c) AS wri_c,
       finite(a) AS wri_a, finite(e_01) AS wri_e_01, finite(e_02) AS wri_e_02, finite(s_01) AS wri_s_01,
       finite(s_02) AS wri_s_02, finite(c_01) AS wri_c_01, finite(a_01) AS wri_a_01,
       to_json(risk_index) AS stored_values
FROM risk_index
