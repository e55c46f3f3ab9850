{{strict_team}}
