WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
layout AS (
    SELECT *
    FROM (VALUES ('train'), ('test')) splits(split), (
        VALUES
            ('passenger_id', 'bigint'), ('survived', 'int'), ('pclass', 'int'),
            ('full_name', 'string'), ('sex', 'string'), ('age', 'double'), ('sibsp', 'int'),
            ('parch', 'int'), ('ticket', 'string'), ('fare', 'double'), ('cabin', 'string'),
            ('embarked', 'string')
    ) fields(feature, data_type)
    WHERE split = 'train' OR feature <> 'survived'
),
melted AS (
    SELECT
        split,
        unnest([
            'passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age',
            'sibsp', 'parch', 'ticket', 'fare', 'cabin', 'embarked'
        ]) AS feature,
        unnest([
            passenger_id::VARCHAR, survived::VARCHAR, pclass::VARCHAR,
            full_name::VARCHAR, sex::VARCHAR, age::VARCHAR, sibsp::VARCHAR,
            parch::VARCHAR, ticket::VARCHAR, fare::VARCHAR, cabin::VARCHAR,
            embarked::VARCHAR
        ]) AS level_text
    FROM passengers
),
cells AS (
    SELECT
        layout.*,
        melted.split AS row_split,
        level_text,
        if(data_type = 'string', NULL, TRY_CAST(level_text AS DOUBLE)) AS number
    FROM layout
    LEFT JOIN melted USING (split, feature)
),
commonest AS (
    SELECT split, feature, level_text AS top_value, count(*) AS top_count
    FROM cells
    WHERE data_type = 'string' AND level_text IS NOT NULL
    GROUP BY split, feature, level_text
    QUALIFY row_number() OVER (PARTITION BY split, feature ORDER BY top_count DESC, level_text) = 1
)
SELECT
    split,
    feature AS column_name,
    data_type,
    count(row_split) AS n_rows,
    count(level_text) AS n_present,
    count(DISTINCT level_text) AS n_distinct,
    top_value,
    top_count,
    avg(number) AS mean_value,
    stddev_samp(number) AS std_value,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS q25,
    quantile_cont(number, 0.5) AS q50,
    quantile_cont(number, 0.75) AS q75,
    max(number) AS max_value
FROM cells
LEFT JOIN commonest USING (split, feature)
GROUP BY ALL
