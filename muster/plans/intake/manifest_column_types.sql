WITH records AS (
    SELECT DISTINCT
        file_name,
        line_no,
        line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM manifest_lines
),
headers AS (
    SELECT *, unnest(fields) AS column_name, generate_subscripts(fields, 1)::INT AS column_no
    FROM records
    WHERE line_no = 1
),
cells AS (
    SELECT h.file_name, h.column_no, h.column_name, r.fields[h.column_no] AS cell
    FROM headers h
    LEFT JOIN records r
        ON r.file_name = h.file_name
        AND r.line_text <> h.line_text
        AND len(r.fields) = len(h.fields)
)
SELECT
    file_name,
    column_no,
    column_name,
    CASE
        WHEN count(nullif(cell, '')) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '(-?[0-9]{1,18})?')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (cell <> '') AS n_values,
    count(*) FILTER (cell = '') AS n_empty
FROM cells
GROUP BY file_name, column_no, column_name
