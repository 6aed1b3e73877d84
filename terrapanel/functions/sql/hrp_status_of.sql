CASE WHEN slug($1) = 'non_hrp' THEN 'non_hrp' WHEN starts_with(slug($1), 'hrp_') THEN 'hrp' END
