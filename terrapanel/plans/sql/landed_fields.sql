-- Each field of each well-quoted file: a token is a field with the comma or line end after it.
WITH tokenized AS (
    SELECT file_id, body, regexp_extract_all(body, '("([^"]|"")*"(,|\r?\n)|([^",\n][^,\n]*)?[,\n])') AS tokens
    FROM (SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS body FROM landed_files)
),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenized
    WHERE array_to_string(tokens, '') = body
),
lines AS (
    SELECT *, count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line, regexp_replace(token, '(,|\r?\n)$', '') AS raw
    FROM tokens
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_number,
       (row_number() OVER (PARTITION BY file_id, line ORDER BY place))::INT AS position,
       if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS text
FROM (SELECT * FROM lines QUALIFY raw <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1)
