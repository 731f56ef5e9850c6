-- uses: scheduled_sides
WITH members AS (
    SELECT DISTINCT league_id, team_id, team_name,
           lower(nfc_normalize(team_name)).regexp_replace('[ \t\r\n]+', ' ', 'g') AS spaced
    FROM scheduled_sides JOIN team USING (team_id)
)
SELECT league_id, trim(spaced, ' ') AS name_key, count(*) AS team_count,
       count(DISTINCT team_name) AS spellings, string_agg(team_id, ',' ORDER BY team_id) AS team_ids
FROM members
WHERE name_key <> ''
GROUP BY ALL
HAVING count(*) > 1
