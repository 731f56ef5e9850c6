"""Generate a small season with frequent edge-case rows. All names and addresses are synthetic."""

import random
from collections import defaultdict

from tests.support import timestamp_at, correction, player_fact, team_fact

# League 1 is much larger than the others (data skew), and league 5 has no completed week.
LEAGUE_TEAMS = {
    1: range(100, 121),
    2: range(200, 206),
    3: [100, 300, 301, 302],
    4: [400, 401],
    5: [500, 501],
}
# The days cross the day-64 boundary, and one week has more days than a box score has columns.
WEEK_DAYS = {
    1: range(1, 8),
    2: range(8, 12),
    3: range(46, 53),
    4: range(53, 69),
    5: range(69, 72),
}
LAST_PLAYED_WEEK = {1: 5, 2: 3, 3: 5, 4: 4, 5: 0}
SCHEDULED_WEEKS = range(1, 8)
PLAYERS = range(1, 41)
LINEUP_SLOTS = [0, 1, 5, 12, 13, 14]
NAMES = [
    None,
    "",
    " ",
    "A & <B>",
    "a &  <b> ",
    "Café",
    "CAFE\u0301",
    "Cafe",
    "Tab\tCats",
    "野球 ⚾",
]
EMAIL_ADDRESSES = [
    *(f"fan{i}@big.example" for i in range(130)),
    *(
        "Ann@Mail.Example",
        " ann@mail.example ",
        "Ünï@mail.example",
        "no-at-sign",
        "a;b@x.example",
    ),
    *(
        "a@b@c.example",
        "@mail.example",
        "",
        "  ",
        "\U0001f600@x.example",
        "～@x.example",
    ),
]


def generate_messy_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    tables = defaultdict(list)
    all_teams = sorted({team for teams in LEAGUE_TEAMS.values() for team in teams})
    tables["league"] = [
        (1, "Open <League>", 1),
        (2, None, 1),
        (3, "Idle", None),
        (4, "Duo", 1),
    ]
    tables["team"] = [
        (team, rng.choice(NAMES)) for team in all_teams if team not in (105, 203)
    ]
    tables["player"] = [
        (player, rng.choice(NAMES), rng.choice(NAMES)) for player in PLAYERS[:-2]
    ]
    for league, teams in LEAGUE_TEAMS.items():
        _generate_league(rng, tables, league, list(teams))
    for name in ("team_facts", "player_facts"):
        tables[name] = _inject_duplicates(rng, tables[name])
    tables["score_correction"] = _generate_corrections(rng, tables["player_facts"])
    tables["email_list"], tables["email_request"] = _generate_subscribers(rng)
    return dict(tables)


def _maybe_inject_edge_case(rng, default, *edge_cases, chance=0.03):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_points(rng, max_half_points):
    return _maybe_inject_edge_case(
        rng, rng.randint(-2, max_half_points) / 2, None, 0.01, 0.1, 999.99, chance=0.1
    )


def _generate_league(rng, tables, league, teams):
    rosters = {team: rng.sample(PLAYERS, 6) for team in teams}
    for week in SCHEDULED_WEEKS:
        shuffled_teams = rng.sample(teams, len(teams)) + [None]
        pairs = list(zip(shuffled_teams[::2], shuffled_teams[1::2]))
        team_a = shuffled_teams[0]
        team_b = shuffled_teams[-2]
        pairs.append(
            rng.choice(
                [(team_a, team_a), (team_b, team_a), (None, None), (None, team_a)]
            )
        )
        rosters[team_a][0], rosters[team_b][0] = rosters[team_b][0], rosters[team_a][0]
        rosters[shuffled_teams[1]][1] = rng.choice(PLAYERS)
        for pair in pairs:
            matchup = len(tables["matchup"]) + 1
            tables["matchup"].append((matchup, league, week, *pair))
            if week <= LAST_PLAYED_WEEK[league] or week == 2:
                for team in filter(None, pair):
                    _generate_weekly_facts(
                        rng, tables, (league, matchup, team), WEEK_DAYS[week], rosters
                    )


def _generate_weekly_facts(rng, tables, ids, days, rosters):
    league, matchup, team = ids

    def make_common_fields(day):
        delay = {
            "minutes": rng.choice([0, 0, 30, 61, -90]),
            "microseconds": rng.randrange(2),
        }
        return {
            "league": _maybe_inject_edge_case(rng, league, 1, 99),
            "matchup": _maybe_inject_edge_case(rng, matchup, 9999, 1),
            "team": _maybe_inject_edge_case(rng, team, 999, *rosters),
            "day": _maybe_inject_edge_case(rng, day, None, 0),
            "grain": _maybe_inject_edge_case(
                rng, "weekly" if day is None else "daily", "Daily", chance=0.01
            ),
            "loaded": timestamp_at(days=day or days[-1], **delay),
        }

    for day in [None, *days]:
        if rng.random() < 0.93:
            tables["team_facts"].append(
                team_fact(points=_random_points(rng, 12), **make_common_fields(day))
            )
        for player in rosters[team]:
            default_slot = LINEUP_SLOTS[(player + rng.randrange(2)) % len(LINEUP_SLOTS)]
            slot = _maybe_inject_edge_case(
                rng,
                0 if team == 401 else default_slot,
                16,
                16,
                16,
                17,
                None,
                chance=0.3,
            )
            if rng.random() < 0.7:
                tables["player_facts"].append(
                    player_fact(
                        player=player,
                        slot=slot,
                        points=_random_points(rng, 8),
                        **make_common_fields(day),
                    )
                )


def _inject_duplicates(rng, facts):
    """Add exact duplicates, restated rows and one heavily duplicated row, in random order."""
    duplicates = rng.sample(facts, len(facts) // 15)
    restated = [
        (
            *fact[:-2],
            rng.choice(facts)[-2],
            rng.choice([fact[-1], timestamp_at(days=80)]),
        )
        for fact in rng.sample(facts, len(facts) // 15)
    ]
    hot_key_rows = [next(fact for fact in facts if "weekly" in fact)] * 60
    all_facts = facts + duplicates + restated + hot_key_rows
    return rng.sample(all_facts, len(all_facts))


def _generate_corrections(rng, facts):
    targets = rng.sample([fact for fact in facts if fact[2] < 400], 200)
    corrections = []
    for correction_id in range(400):
        _, matchup, team, player, day, slot, *_ = rng.choice(targets)
        corrections.append(
            correction(
                correction_id,
                matchup,
                team,
                _maybe_inject_edge_case(rng, player, *PLAYERS, chance=0.1),
                day,
                _maybe_inject_edge_case(rng, slot, *LINEUP_SLOTS, None, chance=0.3),
                _random_points(rng, 60),
                _maybe_inject_edge_case(
                    rng, "upsert", "delete", "delete", "UPSERT", None, chance=0.3
                ),
                timestamp_at(days=(day or 0) + rng.choice([-1, 0, 0, 3, 7, 8])),
            )
        )
    corrections += rng.sample(corrections, 40)
    return rng.sample(corrections, len(corrections))


def _generate_subscribers(rng):
    def random_flag(default):
        return _maybe_inject_edge_case(rng, default, 0, 1, 2, -9, 10, None, chance=0.3)

    def random_timestamp():
        return _maybe_inject_edge_case(
            rng, timestamp_at(days=rng.randrange(4)), None, chance=0.15
        )

    subscribers = [
        (email, random_flag(1), random_flag(0), random_timestamp(), random_timestamp())
        for email in EMAIL_ADDRESSES[10:] * 2
    ]
    request_emails = [
        *EMAIL_ADDRESSES[:20],
        *EMAIL_ADDRESSES[130:],
        None,
        "x" * 255,
        "x" * 256,
        " " + "é" * 255,
    ]
    requests = [
        (
            request_id,
            rng.choice(request_emails),
            random_flag(None),
            random_flag(None),
            timestamp_at(days=rng.randrange(4)),
        )
        for request_id in range(200)
    ]
    return subscribers + subscribers[:5], requests + requests[:20]
