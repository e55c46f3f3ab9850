SELECT {{typed_team_cells}} FROM ({{strict_lines}}) WHERE feed = 'team'
