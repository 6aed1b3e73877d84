monthname(make_date(2000, $1, 1))
