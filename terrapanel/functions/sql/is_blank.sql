present($1) IS NULL OR trimmed($1) = ''
