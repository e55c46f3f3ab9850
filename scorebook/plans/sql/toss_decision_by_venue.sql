WITH shares AS (
    SELECT lower(trim(venue_name, ' ')) AS venue, lower(trim(toss_name, ' ')) AS decision,
           count(*) AS match_count, count(*) FILTER (toss_winner = match_winner) AS wins
    FROM ({{latest_matches}})
    WHERE toss_winner IN (team1, team2) AND match_winner IN (team1, team2)
    GROUP BY ALL
),
parts AS (
    SELECT *, wins / match_count AS p, 1.96::DOUBLE ^ 2 / match_count AS k,
           sqrt(k * p * (1 - p) + k * k / 4) AS half_width
    FROM shares
)
SELECT venue, decision, match_count, wins, p AS win_share,
       if(wins = 0, 0, (p + k / 2 - half_width) / (1 + k)) AS share_low,
       if(wins = match_count, 1, (p + k / 2 + half_width) / (1 + k)) AS share_high
FROM parts
WHERE venue IS NOT NULL AND decision IN ('bat', 'field')
