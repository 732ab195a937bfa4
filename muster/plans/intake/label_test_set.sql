SELECT
    p.passenger_id,
    if(count(DISTINCT r.survived) = 1, min(r.survived), NULL) AS survived,
    count(r.full_name) AS n_matches,
    CASE
        WHEN count(r.full_name) = 0 THEN 'unmatched'
        WHEN count(r.survived) = 0 THEN 'undecided'
        WHEN count(DISTINCT r.survived) > 1 THEN 'conflict'
        ELSE 'labelled'
    END AS match_status
FROM passengers_test p
LEFT JOIN outcome_register r
    ON r.full_name = p.full_name
    AND if(isnan(r.age), NULL, r.age) IS NOT DISTINCT FROM if(isnan(p.age), NULL, p.age)
GROUP BY p.passenger_id
