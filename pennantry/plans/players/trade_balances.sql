-- uses: player_moves, player_days
WITH arrivals AS (
    SELECT league_id, to_team_id AS team_id, from_team_id AS partner_team_id, player_id,
           first_day,
           lead(first_day) OVER (PARTITION BY league_id, player_id ORDER BY first_day) AS next_move
    FROM player_moves QUALIFY is_trade
),
gains AS (
    SELECT league_id, team_id, partner_team_id, count(DISTINCT (player_id, first_day)) AS players,
           coalesce(sum(points) FILTER (
               position IS NOT NULL AND scoring_period_id >= first_day
               AND coalesce(scoring_period_id < next_move, true)), 0) AS points
    FROM arrivals JOIN player_days USING (league_id, team_id, player_id)
    GROUP BY ALL
)
SELECT own.league_id, own.team_id, own.partner_team_id,
       own.players AS players_received, other.players AS players_given,
       own.points::DOUBLE AS points_received, other.points::DOUBLE AS points_given,
       (own.points - other.points)::DOUBLE AS balance
FROM gains own
JOIN gains other ON other.league_id = own.league_id AND other.team_id = own.partner_team_id
                AND other.partner_team_id = own.team_id
