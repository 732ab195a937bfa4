WITH train AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM passengers_train
),
measured AS (
    SELECT measure, survived, v
    FROM train UNPIVOT (v FOR measure IN (age, fare))
),
ranges AS (
    SELECT measure, survived, count(*) AS n, min(v) AS lo, max(v) AS hi, (hi - lo) / 50 AS w
    FROM measured
    GROUP BY measure, survived
    HAVING lo < hi
),
counts AS (
    SELECT measure, survived, least(floor((50 * (v - lo)) / (hi - lo)), 49) AS bin_no, count(*) AS k
    FROM measured
    JOIN ranges USING (measure, survived)
    GROUP BY ALL
)
SELECT
    measure,
    survived,
    bins.bin_no::INT AS bin_no,
    lo + bins.bin_no * w AS lower_edge,
    lo + (bins.bin_no + 1) * w AS upper_edge,
    coalesce(k, 0) AS n_rows,
    coalesce(k, 0) / (n * w) AS density
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges) bins
LEFT JOIN counts USING (measure, survived, bin_no)
