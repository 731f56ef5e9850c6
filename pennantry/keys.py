"""Key columns used for grouping, joining and ranking."""

LEAGUE_KEY = ["league_id"]
LEAGUE_WEEK_KEY = ["league_id", "week_num"]
LEAGUE_TEAM_KEY = ["league_id", "team_id"]
LEAGUE_OPPONENT_KEY = ["league_id", "opponent_team_id"]
LEAGUE_PLAYER_KEY = ["league_id", "player_id"]
TEAM_PLAYER_KEY = ["league_id", "team_id", "player_id"]
TEAM_WEEK_KEY = ["league_id", "week_num", "team_id"]
MATCHUP_TEAM_KEY = ["matchup_id", "team_id"]
TEAM_DAY_KEY = ["matchup_id", "team_id", "scoring_period_id"]
PLAYER_DAY_KEY = ["matchup_id", "team_id", "player_id", "scoring_period_id"]

DAY_COLUMN = "scoring_period_id"
