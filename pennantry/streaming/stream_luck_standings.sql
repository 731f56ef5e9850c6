-- uses: luck_standings
SELECT * FROM luck_standings
