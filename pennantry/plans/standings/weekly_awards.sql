-- uses: game_sides
WITH candidates AS (
    SELECT *, 'high_score' AS award, -points AS figure FROM game_sides
    UNION ALL SELECT *, 'low_score', points FROM game_sides
    UNION ALL SELECT *, 'biggest_win', -margin FROM game_sides WHERE margin > 0
    UNION ALL SELECT *, 'narrowest_win', margin FROM game_sides WHERE margin > 0
    UNION ALL SELECT *, 'lucky_win', points FROM game_sides WHERE margin > 0
    UNION ALL SELECT *, 'unlucky_loss', -points FROM game_sides WHERE margin < 0
)
SELECT league_id, week_num, award, team_id, matchup_id,
       points::DOUBLE AS points, margin::DOUBLE AS margin
FROM candidates
QUALIFY row_number() OVER (PARTITION BY league_id, week_num, award
                           ORDER BY figure, team_id, matchup_id) = 1
