SELECT {{typed_player_cells}} FROM ({{strict_lines}}) WHERE feed = 'player'
