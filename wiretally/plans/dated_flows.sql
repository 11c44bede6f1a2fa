-- The flow history with the UTC calendar values of its start.
SELECT *,
    make_timestamp(flowStart * 1000000) AS started,
    CAST(started AS DATE) AS flow_date,
    strftime(started, '%Y') AS start_year,
    strftime(started, '%m') AS start_month,
    strftime(started, '%-d') AS start_day_of_month,
    strftime(started, '%-H') AS start_hour_of_day
FROM flow_records
