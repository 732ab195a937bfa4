SELECT
    passenger_id,
    count(*) OVER same_ticket AS n_group,
    avg(survived) OVER same_ticket AS group_mean,
    (sum(survived) OVER same_ticket - survived) / nullif(n_group - 1, 0) AS leave_one_out
FROM passengers_train
WINDOW same_ticket AS (PARTITION BY ticket)
