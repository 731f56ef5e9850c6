WITH events AS (
    SELECT {matchup_id: matchup_id, team_id: team_id, player_id: player_id,
            scoring_period_id: scoring_period_id} AS player_day, *
    FROM (SELECT *, loaded_at AS moment, 'fact' AS origin, 'upsert' AS change_type
          FROM matchup_scoring_period_player WHERE agg_type = 'daily'
          UNION ALL BY NAME
          SELECT *, issued_at AS moment, 'correction' AS origin FROM score_correction
          WHERE change_type IN ('upsert', 'delete') AND scoring_period_id IS NOT NULL)
),
states AS (
    SELECT player_day, valid_from, origin,
           if(change_type = 'upsert', {slot: lineup_slot_id, points: points}, NULL) AS state
    FROM (SELECT DISTINCT player_day, moment AS valid_from FROM events)
    JOIN events USING (player_day)
    WHERE moment <= valid_from
    QUALIFY row_number() OVER (
        PARTITION BY player_day, valid_from
        ORDER BY origin, moment DESC, correction_id DESC, points DESC NULLS LAST,
                 lineup_slot_id DESC NULLS LAST) = 1
),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY player_day ORDER BY valid_from)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY player_day ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT player_day.*, row_number() OVER (PARTITION BY player_day ORDER BY valid_from) AS version_no,
       state.slot AS lineup_slot_id, state.points::DOUBLE AS points, origin, valid_from, valid_to
FROM periods WHERE state IS NOT NULL
