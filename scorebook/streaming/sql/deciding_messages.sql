SELECT * FROM ({{distinct_messages}})
QUALIFY row_number() OVER (
    PARTITION BY match_id, innings_no, over_id, ball_id ORDER BY revision DESC, event_id DESC
) = 1
