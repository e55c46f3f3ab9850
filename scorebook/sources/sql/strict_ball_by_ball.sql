SELECT {{typed_ball_by_ball_cells}} FROM ({{strict_lines}}) WHERE feed = 'ball_by_ball'
