WITH player AS ({{strict_player}})
SELECT * REPLACE (
           coalesce(batting_hand, 'unknown') AS batting_hand,
           coalesce(bowling_skill, 'unknown') AS bowling_skill
       ),
       if(contains(batting_hand, 'Left'), 'Left-Handed', 'Right-Handed') AS batting_style
FROM ({{cleaned_players}})
