"""Tests for recaps, the outbox, the weekly bundle and the archive."""

import html
import re
from collections import defaultdict
from html.parser import HTMLParser
from pathlib import Path

import pytest
from pennantry.operators import ordering
from pennantry.operators.recap import RecapTemplate
from pennantry.plans import publishing
from pennantry.plans.publishing.recaps import open_outbox_table
from pennantry.sources.releases import ReleaseStore
from tests.cases import make_single_matchup
from tests.support import (
    Stopped,
    force_large_data_plan,
    query_duckdb,
    assert_matches_reference,
    rows,
    run_reference_query,
    stop_after_write,
    team_fact,
)

SECTION_HEADINGS = {
    "top_hitters": "Top Hitters:",
    "top_pitchers": "Top Pitchers:",
    "worst": "Bum of the Week:",
}


class VisibleTextParser(HTMLParser):
    """Extract visible text from HTML as one string per heading, line or table cell."""

    def __init__(self, markup):
        super().__init__()
        self.lines = []
        self.feed(markup)

    def handle_starttag(self, tag, attrs):
        if tag in ("h1", "h2", "h3", "p", "br", "th", "td"):
            self.lines.append("")

    def handle_data(self, data):
        self.lines[-1] += data


def build_expected_recap_lines(folder) -> dict[int, list[str]]:
    """Build each active league's expected recap lines from the reference SQL results."""
    active_leagues = query_duckdb(
        folder, "SELECT league_id, league_name FROM league WHERE is_active = 1"
    )
    league_names = dict(active_leagues.fetchall())
    max_days = defaultdict(int)
    sides_by_matchup = defaultdict(dict)
    for row in run_reference_query(folder, "daily_pivot"):
        max_days[row["league_id"]] = max(max_days[row["league_id"]], row["num_days"])
    for row in run_reference_query(folder, "matchup_summaries"):
        sides_by_matchup[row["matchup_id"], row["league_id"]][row["side"]] = row
    daily_points = {
        (row["league_id"], row["team_id"], row["day_of_week"]): row["point_total"]
        for row in run_reference_query(folder, "team_daily_points")
    }

    weeks = {
        row["league_id"]: row["week_num"]
        for row in run_reference_query(folder, "current_week")
    }
    lines = defaultdict(list)
    for league, week in weeks.items():
        lines[league] += [
            f"Week {week} Summary",
            f"{league_names.get(league) or ''} members,",
        ]
        lines[league] += [RecapTemplate().introduction % week]
        lines[league] += [
            "Team Name",
            "Actual Record",
            "Adjusted Record",
            "Luck Points",
        ]
    for row in sorted(
        run_reference_query(folder, "luck_chart"), key=lambda row: row["chart_order"]
    ):
        cells = [row["team_name"] or "", row["actual_record"], row["adjusted_record"]]
        lines[row["league_id"]] += [*cells, str(row["luck_pts"])]
    for (_, league), matchup in sorted(sides_by_matchup.items()):
        sides, days = [matchup["home"], matchup["away"]], range(1, max_days[league] + 1)
        lines[league] += [
            matchup["home"]["title"],
            "Team Name",
            *(f"Day {day}" for day in days),
        ]
        lines[league] += ["Total", "Offense", "Pitching"]
        for side in (side for side in sides if side["num_days"]):
            scores = [daily_points.get((league, side["team_id"], day)) for day in days]
            scores += [side["total"], side["offense"], side["pitching"]]
            lines[league] += [side["team_name"] or ""]
            lines[league] += [
                "" if score is None else f"{score:.2f}" for score in scores
            ]
        for side in sides:
            lines[league] += [side["team_name"] or ""]
            for kind in filter(side.get, SECTION_HEADINGS):
                lines[league] += [
                    SECTION_HEADINGS[kind],
                    *map(html.unescape, side[kind].split("<br>")),
                ]
    return {league: lines[league] for league in weeks.keys() & league_names.keys()}


@pytest.fixture(scope="module")
def bodies(spark, messy):
    return dict(rows(publishing.league_recaps(spark, messy), "league_id", "body"))


def test_recap_body_is_unchanged_when_league_is_split_across_tasks(
    spark, messy, bodies
):
    with force_large_data_plan(spark, rows_per_task=15):
        assert (
            dict(rows(publishing.league_recaps(spark, messy), "league_id", "body"))
            == bodies
        )


@pytest.mark.parametrize("rows_per_task", [10**6, 5])
def test_concatenated_sections_match_recap_body(spark, messy, bodies, rows_per_task):
    with force_large_data_plan(spark, rows_per_task):
        sections = (
            publishing.recap_sections(spark, messy).toPandas().sort_values("section_no")
        )
    side_pattern = "team (top_hitters )?(top_pitchers )?(worst )?"
    recap_pattern = f"heading greeting introduction luck_chart (title box_score {side_pattern}{side_pattern})*"
    assert set(sections.league_id) == set(bodies)
    for league, league_sections in sections.groupby("league_id"):
        assert list(league_sections.section_no) == list(
            range(1, len(league_sections) + 1)
        )
        assert re.fullmatch(recap_pattern, " ".join(league_sections.kind) + " ")
        assert (
            f"<html><body>{''.join(league_sections.html)}</body></html>"
            == bodies[league]
        )
    is_league_level = sections.kind.isin(
        ["heading", "greeting", "introduction", "luck_chart"]
    )
    assert (sections.matchup_id.isna() == is_league_level).all()
    assert (
        sections.team_id.notna() == sections.kind.isin(["team", *SECTION_HEADINGS])
    ).all()


def test_pages_are_bounded_and_concatenate_to_recap_body(spark, messy, bodies):
    pages = (
        publishing.recap_pages(spark, messy, page_bytes=600)
        .toPandas()
        .sort_values("page_no")
    )
    chart_header = re.search(r"<table[^>]*><tr>.*?</tr>", bodies[1]).group()
    for league, league_pages in pages.groupby("league_id"):
        assert list(league_pages.page_no) == list(
            range(1, league_pages.page_count.max() + 1)
        )
        merged_body = "".join(league_pages.body).replace(
            "</body></html><html><body>", ""
        )
        assert merged_body.replace(f"</table>{chart_header}", "") == bodies[league]
    assert pages.matchup_count.max() == 1
    assert (pages[pages.league_id == 1].chart_rows > 0).sum() > 1


def test_message_headers_and_escaping(spark, tables):
    recaps_df = publishing.league_recaps(spark, tables(**make_single_matchup()))
    [(league, week, subject, recipients, matchup_count, body)] = rows(recaps_df)
    assert (league, week, matchup_count) == (1, 1, 1)
    assert (subject, recipients) == ("Week 1 Fantasy Recap", "a@example.com")
    assert "A &amp; &lt;B&gt; vs A &amp; &lt;B&gt;" in body
    assert "Ann Able (12.00 pts)<br>Bo B&amp;B (8.00 pts)<br>Cy Cole (4.00 pts)" in body
    assert "Flo Fox ( pts)" in body


def test_body_exceeding_max_value_size_raises(spark, messy, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_VALUE_BYTES", 500)
    with force_large_data_plan(spark, rows_per_task=5), pytest.raises(
        ValueError, match="recap_pages"
    ):
        publishing.league_recaps(spark, messy, league_ids=[1])


@pytest.mark.parametrize("query", [publishing.league_recaps, publishing.recap_pages])
def test_many_duplicate_facts_render_as_separate_days(spark, tables, query):
    season = make_single_matchup()
    season["team_facts"] += [team_fact(1, 1, 7, 1)] * 20_001
    [(body,)] = rows(query(spark, tables(**season)).where("matchup_count = 1"), "body")
    header = ["Day 20004", "Total", "Offense", "Pitching"]
    scores = ["27.50", "7.00", "-2.00", *["1.00"] * 20_001, "31.50", "28.00", "3.50"]
    assert "|".join([*header, "A & <B>", *scores]) in "|".join(
        VisibleTextParser(body).lines
    )


def test_long_recipient_list_is_not_truncated(spark, tables):
    addresses = [f"fan{number:05d}@example.com" for number in range(10_001)]
    season = {
        **make_single_matchup(),
        "email_list": [(email, 1, 0, None, None) for email in addresses],
    }
    recaps_df = publishing.league_recaps(spark, tables(**season), test_recipients=False)
    assert rows(recaps_df, "recipients") == [(";".join(addresses),)]


def test_outbox_upserts_recaps_by_league_and_week(spark, tables, output):
    season = make_single_matchup()
    season["league"].append((2, "Second", 1))

    def add_completed_matchup(matchup, league, week):
        season["matchup"].append((matchup, league, week, 1, 2))
        season["team_facts"] += [
            team_fact(matchup, 1, day, 1, league) for day in range(7)
        ]

    add_completed_matchup(matchup=2, league=2, week=1)
    publishing.league_recaps(spark, tables(**season), output)
    publishing.league_recaps(
        spark, tables(**season), output, [1], test_recipients=False
    )
    add_completed_matchup(matchup=3, league=2, week=2)
    publishing.league_recaps(spark, tables(**season), output, [2])
    assert rows(
        open_outbox_table(spark, output).read(), "league_id", "week_num", "recipients"
    ) == [
        (1, 1, "a@example.com;b@example.com;b@example.com"),
        (2, 1, "a@example.com"),
        (2, 2, "a@example.com"),
    ]
    assert {path.name for path in Path(output).rglob("week_num=*")} == {
        "week_num=1",
        "week_num=2",
    }


def test_backfill_resumes_after_interruption(spark, messy, output, monkeypatch):
    with stop_after_write(monkeypatch, skip=1), pytest.raises(Stopped):
        publishing.recap_backfill(spark, messy, output, weeks_per_step=2)
    [committed_release] = ReleaseStore(spark, output).newest_first()

    for _ in range(2):
        assert_matches_reference(
            publishing.recap_backfill(spark, messy, output), messy, "recap_backfill"
        )
        resumed_release, initial_release = ReleaseStore(spark, output).newest_first()
        assert initial_release == committed_release
    assert (
        resumed_release.read("rows")
        .join(initial_release.read("rows"), "week_num")
        .isEmpty()
    )
