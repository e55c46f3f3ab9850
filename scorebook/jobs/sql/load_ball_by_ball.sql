WITH ball_by_ball AS ({{strict_ball_by_ball}})
{{enriched_deliveries}}
