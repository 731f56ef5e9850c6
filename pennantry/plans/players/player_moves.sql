-- uses: player_days
WITH owned AS (
    SELECT league_id, player_id, scoring_period_id, min(team_id) AS owner_id
    FROM player_days WHERE scoring_period_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT team_id) = 1
),
moves AS (
    SELECT league_id, player_id,
           lag(owner_id) OVER timeline AS from_team_id, owner_id AS to_team_id,
           lag(scoring_period_id) OVER timeline AS last_day, scoring_period_id AS first_day
    FROM owned
    WINDOW timeline AS (PARTITION BY league_id, player_id ORDER BY scoring_period_id)
    QUALIFY from_team_id <> to_team_id
)
SELECT *, EXISTS (
    FROM moves other
    WHERE other.league_id = own.league_id AND other.player_id <> own.player_id
      AND other.from_team_id = own.to_team_id AND other.to_team_id = own.from_team_id
      AND other.last_day < own.first_day AND own.last_day < other.first_day
) AS is_trade
FROM moves own
