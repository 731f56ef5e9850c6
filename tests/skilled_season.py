"""Generate a synthetic season with fixed player skill for the models to recover from dirty data."""

import random
from collections import defaultdict

from tests.support import player_fact, team_fact

LEAGUES = range(1, 31)
TEAMS_PER_LEAGUE = 8
SCHEDULED_WEEKS = range(1, 11)
PLAYERS = range(1, 301)
ROSTER_SIZE = 5


def generate_skill_based_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    skills = {player: rng.gauss(3, 1) for player in PLAYERS}
    tables = defaultdict(list, player=[(player, "Some", None) for player in PLAYERS])
    for league in LEAGUES:
        teams = [league * 100 + i for i in range(TEAMS_PER_LEAGUE)]
        rosters = {team: rng.sample(PLAYERS, ROSTER_SIZE + team % 2) for team in teams}
        scale, last_week = rng.choice([1, 1, 3]), rng.choice([6, 7, 8])
        tables["team"] += [(team, None) for team in teams[1:]]
        for week in SCHEDULED_WEEKS:
            shuffled_teams = rng.sample(teams, len(teams))
            for pair in zip(shuffled_teams[::2], shuffled_teams[1::2]):
                matchup = len(tables["matchup"])
                tables["matchup"].append((matchup, league, week, *pair))
                for team in pair if week <= last_week else ():
                    roster_skills = {
                        player: scale * skills[player] for player in rosters[team]
                    }
                    _generate_weekly_facts(
                        rng,
                        tables,
                        (league, matchup, team),
                        week,
                        roster_skills,
                        5 * scale,
                    )
    for name in ("team_facts", "player_facts"):
        facts = tables[name]
        facts += rng.sample(facts, len(facts) // 100)
        facts += [
            (*fact[:-2], None, fact[-1])
            for fact in rng.sample(facts, len(facts) // 100)
        ]
    return dict(tables)


def _generate_weekly_facts(rng, tables, ids, week, roster_skills, noise_stddev):
    league, matchup, team = ids
    daily_totals = defaultdict(int)
    for day in range(7 * week - 6, 7 * week + 1):
        for player, skill in roster_skills.items():
            points = int(rng.gauss(skill, noise_stddev))
            slot = (
                rng.choice([16, 17, None]) if rng.random() < 0.15 else 12 + player % 2
            )
            daily_totals[day] += points if slot in (12, 13) else 0
            fact = player_fact(matchup, team, player, day, slot, points, league)
            tables["player_facts"].append(fact)
    tables["team_facts"] += [
        team_fact(matchup, team, *score, league) for score in daily_totals.items()
    ]
    weekly_fact = team_fact(
        matchup, team, None, sum(daily_totals.values()), league, "weekly"
    )
    tables["team_facts"].append(weekly_fact)
