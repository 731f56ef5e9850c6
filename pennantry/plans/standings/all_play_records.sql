-- uses: scheduled_team_facts
WITH scores AS (
    SELECT league_id, week_num, team_id,
           first(points ORDER BY loaded_at DESC, points DESC) AS points
    FROM scheduled_team_facts WHERE agg_type = 'weekly' AND points IS NOT NULL
    GROUP BY ALL
)
SELECT own.league_id, own.team_id, count(DISTINCT own.week_num) AS weeks,
       count(*) FILTER (own.points > other.points) AS wins,
       count(*) FILTER (own.points < other.points) AS losses,
       count(*) FILTER (own.points = other.points) AS ties,
       avg((sign(own.points - other.points) + 1) / 2) AS win_share
FROM scores own
LEFT JOIN scores other ON other.league_id = own.league_id AND other.week_num = own.week_num
                      AND other.team_id <> own.team_id
GROUP BY ALL
