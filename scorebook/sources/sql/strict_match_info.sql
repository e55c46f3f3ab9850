SELECT {{typed_match_info_cells}} FROM ({{strict_lines}}) WHERE feed = 'match_info'
