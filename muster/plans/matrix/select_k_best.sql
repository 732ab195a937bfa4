WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (SELECT * REPLACE (survived::DOUBLE AS survived) FROM feature_matrix)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f[0-9]')))
),
deciles AS (
    SELECT feature, [v[(len(v) * i + 9) // 10] FOR i IN range(1, 10)] AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS v
        FROM numbers
        WHERE survived IS NOT NULL AND value IS NOT NULL
        GROUP BY feature
    )
),
cells AS (
    SELECT
        feature,
        if(value IS NULL, -1, len([c FOR c IN cuts IF c < value])) AS bin,
        survived,
        count(*) AS n
    FROM numbers
    LEFT JOIN deciles USING (feature)
    WHERE survived IS NOT NULL
    GROUP BY 1, 2, 3
),
shares AS (
    SELECT
        feature,
        n / sum(n) OVER whole AS joint,
        sum(n) OVER (PARTITION BY feature, bin) / sum(n) OVER whole AS of_bin,
        sum(n) OVER (PARTITION BY feature, survived) / sum(n) OVER whole AS of_class
    FROM cells
    WINDOW whole AS (PARTITION BY feature)
),
ranked AS (
    SELECT
        feature,
        abs(round(sum(joint * ln(joint / (of_bin * of_class))), 9)) AS mutual_information,
        row_number() OVER (ORDER BY mutual_information DESC, feature)::INT AS place
    FROM shares
    GROUP BY feature
)
SELECT *, place <= 20 AS selected
FROM ranked
