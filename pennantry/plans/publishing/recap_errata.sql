-- uses: stream_complete_weeks, recap_backfill
WITH facts AS (
    SELECT *, completed_at + INTERVAL 12 HOUR AS sent_at
    FROM player_days JOIN stream_complete_weeks USING (league_id, week_num)
    JOIN player USING (player_id)
    WHERE position IS NOT NULL
),
late AS (
    SELECT league_id, week_num, team_id, sent_at, count(*) FILTER (loaded_at > sent_at) AS late_rows
    FROM facts GROUP BY ALL
),
sent AS (
    SELECT league_id, week_num, team_id, coalesce(sum(points), 0)::DOUBLE AS sent_total,
           first(player_id ORDER BY points DESC NULLS LAST, player_id)
               FILTER (position = 'hitter') AS sent_top_hitter_id,
           first(player_id ORDER BY points DESC NULLS LAST, player_id)
               FILTER (position = 'pitcher') AS sent_top_pitcher_id,
           first(player_id ORDER BY points NULLS LAST, player_id) AS sent_worst_player_id
    FROM (SELECT league_id, week_num, team_id, player_id, position, sum(points) AS points
          FROM facts WHERE loaded_at <= sent_at GROUP BY ALL)
    GROUP BY ALL
)
SELECT late.*, sent_total, total, sent_top_hitter_id, top_hitter_id,
       sent_top_pitcher_id, top_pitcher_id, sent_worst_player_id, worst_player_id
FROM late JOIN recap_backfill USING (league_id, week_num, team_id)
LEFT JOIN sent USING (league_id, week_num, team_id)
WHERE (sent_total, sent_top_hitter_id, sent_top_pitcher_id, sent_worst_player_id)
      IS DISTINCT FROM (total, top_hitter_id, top_pitcher_id, worst_player_id)
