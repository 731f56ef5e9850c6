"""Test audits and repairs on synthetic bad records against hand-computed results."""

from pennantry.plans import audits, upkeep
from tests.support import timestamp_at, correction, player_fact, rows, team_fact


def test_schedule_faults(spark, tables):
    team_pairs = [(None, 1), (2, None), (3, 3), (4, 9), (5, 4), (6, 7)]
    source = tables(
        team=[(team, None) for team in range(1, 8)],
        matchup=[
            (matchup_id, 1, 1, *pair) for matchup_id, pair in enumerate(team_pairs, 1)
        ],
    )
    assert rows(audits.schedule_faults(spark, source), "matchup_id", "fault") == [
        (1, "unset"),
        (2, "bye"),
        (3, "self_match"),
        (4, "double_booked"),
        (4, "unknown_team"),
        (5, "double_booked"),
    ]


def test_team_name_clashes(spark, tables):
    names = {
        2: "Caf\xe9 Kings",
        10: " CAFÉ\tkings",
        11: "Caf\xe9 Kings",
        3: "Cafe Kings",
    }
    teams = [*names.items(), (4, None), (5, None), (6, " "), (7, "")]
    source = tables(team=teams, matchup=[(team, 1, 1, team, 2) for team, _ in teams])
    assert rows(audits.team_name_clashes(spark, source)) == [
        (1, "caf\xe9 kings", 3, 2, "2,10,11")
    ]


def test_weekly_daily_mismatches(spark, tables):
    daily = [(1, 0.1), (1, 0.2), (2, 2), (2, 2), (3, None), (4, 2)]
    weekly = [(1, 0.3), (2, 2), (4, 1), (4, 1)]
    facts = [team_fact(1, team, 1, points) for team, points in daily]
    facts += [
        team_fact(1, team, None, points, grain="weekly") for team, points in weekly
    ]
    assert rows(audits.weekly_daily_mismatches(spark, tables(team_facts=facts))) == [
        (1, 2, 1, 2, 2, 4, -2),
        (1, 3, 0, 1, 0, 0, 0),
        (1, 4, 2, 1, 2, 2, 0),
    ]


def test_team_player_mismatches(spark, tables):
    lineups = [(1, 0, 2), (1, 0, 2), (1, 16, 9), (2, None, 9), (3, 13, 1), (4, 0, None)]
    source = tables(
        team_facts=[
            team_fact(1, 1, day, points) for day, points in ((1, 4), (2, 5), (None, 6))
        ],
        player_facts=[player_fact(1, 1, 1, *row) for row in lineups],
    )
    assert rows(audits.team_player_mismatches(spark, source)) == [
        (1, 1, 2, 5, None, 5),
        (1, 1, 3, None, 1, -1),
    ]


def test_missing_team_days(spark, tables):
    existing_rows = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, None),
        (9, 2, 1),
        (1, 2, 1),
        (2, None, 1),
    ]
    source = tables(
        matchup=[(1, 1, 1, 1, 2), (2, 1, 1, 3, None)],
        team_facts=[team_fact(1, *row) for row in existing_rows],
    )
    missing_df = audits.missing_team_days(spark, source).drop("league_id", "week_num")
    assert rows(missing_df) == [(2, 2, 2), (3, 1, 2), (3, 2, 2)]


def test_daily_score_outliers_strictly_exceed_six_deviations(spark, tables):
    scores = [4, 9, 9, 10, 10, 10, 11, 17, 17, None]
    facts = [team_fact(1, 1, None, points) for points in scores]
    facts += [team_fact(2, 2, 1, points) for points in (5, 5, 500)]
    source = tables(matchup=[(1, 1, 1, 1, None), (2, 2, 1, 2, None)], team_facts=facts)
    assert (
        rows(audits.daily_score_outliers(spark, source))
        == [(1, 1, 1, None, 17, 10, 1)] * 2
    )


def test_load_delay_by_day(spark, tables):
    delays = [-0.5, -0.5, 86_400, 86_401]
    facts = [
        player_fact(1, 1, 1, 1, 0, None, loaded=timestamp_at(days=1, seconds=delay))
        for delay in delays
    ]
    source = tables(player_facts=[*facts, player_fact(1, 1, 1, None, 0, 1)])
    assert rows(audits.load_delay_by_day(spark, source)) == [
        (1, 4, 1, -1, 86_401, 86_401)
    ]


def test_team_facts_compaction(spark, tables):
    facts = [
        team_fact(1, 1, day, points)
        for day, points in ((1, 5), (1, 5), (1, 6), (None, 2))
    ]
    source = tables(
        team_facts=[*facts, team_fact(1, 1, None, None, loaded=timestamp_at(days=1))]
    )
    compacted_df = upkeep.team_facts_compaction(spark, source)
    assert rows(compacted_df, "scoring_period_id", "points", "versions") == [
        (1, 6, 3),
        (None, None, 2),
    ]


def test_corrected_game_flips(spark, tables):
    scores = [(1, 1, 3), (1, 1, 3), (1, 2, 5), (2, 3, 9), (2, 4, 1)]
    source = tables(
        matchup=[(1, 1, 1, 1, 2), (2, 1, 1, 3, 4)],
        player_facts=[
            player_fact(matchup, team, 1, 1, 0, points)
            for matchup, team, points in scores
        ],
        score_correction=[
            correction(1, 1, 1, 1, 1, None, None, "delete"),
            *[correction(2, 1, 1, 1, 1, 0, 5)] * 2,
            correction(3, 2, 4, 1, 1, 16, 50),
        ],
    )
    assert rows(upkeep.corrected_game_flips(spark, source)) == [
        (1, 1, 1, 6, 5, 5, 5, "home", "tie")
    ]
