SELECT match_id,
       count(DISTINCT event_id) AS messages,
       count(*) - messages AS copies,
       count(DISTINCT event_id) FILTER (revision > 0) AS corrections,
       count(DISTINCT event_id) FILTER (voided) AS withdrawals,
       count(DISTINCT event_id) FILTER (event_time IS NULL) AS untimed,
       count(DISTINCT event_id) FILTER (received_at < event_time) AS clock_ahead,
       count(DISTINCT event_id) FILTER (delay > 600) AS late,
       max(delay) AS longest_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM ball_feed)
GROUP BY match_id
