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
aligned AS (
    SELECT
        *,
        if(starts_with(file_name, 'test'), 'test', 'train') AS split,
        if(starts_with(file_name, 'test'), fields[:1] || [NULL::VARCHAR] || fields[2:], fields) AS f
    FROM records
),
judged AS (
    SELECT
        *,
        CASE
            WHEN line_text = '' THEN 'blank'
            WHEN starts_with(line_text, 'PassengerId,') THEN 'header'
            WHEN fields IS NULL OR len(f) <> 12 THEN 'malformed'
            WHEN '' IN (f[1], f[2], f[3], f[4], f[5], f[7], f[8], f[9]) THEN 'missing'
            WHEN NOT regexp_full_match(concat(f[1], f[2], f[3], f[7], f[8]), '[0-9]+')
                OR TRY_CAST(f[1] AS BIGINT) IS NULL
                OR len([n FOR n IN [2, 3, 7, 8] IF f[n] <> '' AND TRY_CAST(f[n] AS INT) ISNULL]) > 0
                OR NOT regexp_full_match(f[6], '([0-9]+(\.[0-9]+)?)?')
                OR NOT regexp_full_match(f[10], '([0-9]+(\.[0-9]+)?)?')
                THEN 'bad_number'
            WHEN TRY_CAST(f[2] AS INT) > 1 THEN 'bad_label'
            ELSE 'ok'
        END AS verdict
    FROM aligned
)
SELECT
    split,
    f[1]::BIGINT AS passenger_id,
    f[2]::INT AS survived,
    f[3]::INT AS pclass,
    f[4] AS full_name,
    f[5] AS sex,
    nullif(f[6], '')::DOUBLE AS age,
    f[7]::INT AS sibsp,
    f[8]::INT AS parch,
    f[9] AS ticket,
    nullif(f[10], '')::DOUBLE AS fare,
    nullif(f[11], '') AS cabin,
    nullif(f[12], '') AS embarked
FROM judged
WHERE verdict = 'ok'
