SELECT {{typed_player_match_cells}} FROM ({{strict_lines}}) WHERE feed = 'player_match'
