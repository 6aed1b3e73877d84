coalesce(month_by_number($1), month(read_date($1)), month_by_prefix($1))::INT
