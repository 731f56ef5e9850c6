"""Render the weekly recap as HTML.

Each chart row and matchup is rendered independently within its partition. Only the final step
combines these fragments into bodies, pages or sections.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_repeat,
    bool_or,
    col,
    count_if,
    format_string,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from pennantry.functions.markup import (
    TABLE_END,
    TABLE_START,
    html_element,
    escape_html,
    concat_ordered,
    table_row,
    text,
)
from pennantry.functions.points import format_points
from pennantry.functions.results import SIDES
from pennantry.keys import LEAGUE_KEY, LEAGUE_WEEK_KEY
from pennantry.operators import box_scores, luck, performers
from pennantry.operators.ordering import (
    concat_ordered_texts,
    split_groups_by_bytes,
    with_positions,
)
from pennantry.operators.skew import join_group_values
from pennantry.operators.weeks import (
    get_current_weeks,
    restrict_to_weeks,
    get_named_matchups,
)
from pennantry.runtime import materialize_as_table
from pennantry.sources.season import Season

# Display labels.
CHART_LABELS = ["Team Name", "Actual Record", "Adjusted Record", "Luck Points"]
SUM_LABELS = ["Total", "Offense", "Pitching"]
LIST_LABELS = {
    "top_hitters": "Top Hitters:",
    "top_pitchers": "Top Pitchers:",
    "worst": "Bum of the Week:",
}

# Fragment types, and the columns that fragments are sorted by.
OPENING, CHART_ROW, MATCHUP = range(3)
FRAGMENT_ORDER = ["part", "rank", "item_id"]
# The chart follows the heading, the greeting and the introduction.
CHART_SECTION = 4
SIZE_LIMIT_HINT = "Use recap_pages for a league of this size."


class RecapTemplate(NamedTuple):
    """Recap format strings. ``%s`` is the league name in the greeting and the week elsewhere."""

    subject: str = "Week %s Fantasy Recap"
    heading: str = "Week %s Summary"
    greeting: str = "%s members,"
    introduction: str = (
        "Here is the luck chart so far, followed by every matchup of Week %s."
    )


def render_fragments(
    season: Season, template: RecapTemplate = RecapTemplate()
) -> DataFrame:
    """Render each active league's current recap as fragments, each with a ``sections`` array."""
    active_leagues = season.leagues.where(col("is_active") == 1)
    leagues = materialize_as_table(
        get_current_weeks(season).join(active_leagues, LEAGUE_KEY)
    )
    weeks = leagues.select(LEAGUE_WEEK_KEY)
    openings = _render_openings(leagues, template)
    return openings.union(_render_chart_rows(season, weeks)).union(
        _matchups(restrict_to_weeks(season, weeks))
    )


def assemble_bodies(fragments: DataFrame) -> DataFrame:
    """Concatenate each league's fragments into a single ``body``, with its ``matchup_count``."""
    part = col("part")
    part_ids = {"opening": OPENING, "chart_rows": CHART_ROW, "matchups": MATCHUP}
    concatenated = concat_ordered_texts(
        _concat_section_html(fragments),
        LEAGUE_WEEK_KEY,
        FRAGMENT_ORDER,
        {
            name: when(part == part_id, col("html"))
            for name, part_id in part_ids.items()
        },
        counts={"matchup_count": part == MATCHUP},
        advice=SIZE_LIMIT_HINT,
    )
    body = _render_page(
        col("opening"), _render_chart(col("chart_rows")), col("matchups")
    )
    return concatenated.select(*LEAGUE_WEEK_KEY, "matchup_count", body.alias("body"))


def paginate(fragments: DataFrame, page_bytes: int) -> DataFrame:
    """Split each recap into self-contained pages of about ``page_bytes``.

    Chart rows and matchups are never split, and a chart that spans pages repeats its header. Page
    numbers are computed from ids and byte lengths only; the HTML is joined back afterwards.
    """
    part, html = col("part"), col("html")
    sized_fragments = materialize_as_table(
        _concat_section_html(fragments).withColumn("bytes", octet_length(html))
    )
    page_assignments = split_groups_by_bytes(
        sized_fragments.drop("html"),
        LEAGUE_WEEK_KEY,
        FRAGMENT_ORDER,
        col("bytes"),
        page_bytes,
        {"teams": (part == CHART_ROW).cast("int")},
    )
    paged_fragments = sized_fragments.join(
        page_assignments, [*LEAGUE_WEEK_KEY, *FRAGMENT_ORDER]
    )

    def concat_part(part_id: int) -> Column:
        return concat_ordered(FRAGMENT_ORDER, when(part == part_id, html))

    chart_row_count = count_if(part == CHART_ROW)
    has_chart = (chart_row_count > 0) | bool_or(
        (part == OPENING) & (col("teams_total") == 0)
    )
    chart = when(has_chart, _render_chart(concat_part(CHART_ROW)))
    page_columns = [
        col("piece_no").alias("page_no"),
        col("piece_count").alias("page_count"),
    ]
    return paged_fragments.groupBy(*LEAGUE_WEEK_KEY, *page_columns).agg(
        chart_row_count.alias("chart_rows"),
        count_if(part == MATCHUP).alias("matchup_count"),
        _render_page(concat_part(OPENING), chart, concat_part(MATCHUP)).alias("body"),
    )


def assemble_sections(fragments: DataFrame) -> DataFrame:
    """Return one numbered row per section: the opening, the full chart, then the matchups."""
    part = col("part")
    charts = concat_ordered_texts(
        _concat_section_html(fragments.where(part != MATCHUP)),
        LEAGUE_WEEK_KEY,
        FRAGMENT_ORDER,
        {"chart_rows": when(part == CHART_ROW, col("html"))},
        advice=SIZE_LIMIT_HINT,
    ).withColumn(
        "sections",
        array(_build_section("luck_chart", _render_chart(col("chart_rows")))),
    )
    matchups = with_positions(
        fragments.where(part == MATCHUP),
        LEAGUE_WEEK_KEY,
        ["item_id"],
        {"sections": size("sections")},
    )

    def explode_sections(
        df: DataFrame, first_section_no: Column | int, matchup_id: Column | None
    ) -> DataFrame:
        return df.select("*", posexplode("sections").alias("offset", "section")).select(
            *LEAGUE_WEEK_KEY,
            (col("offset").cast("long") + first_section_no).alias("section_no"),
            "section.kind",
            lit(matchup_id).cast("long").alias("matchup_id"),
            "section.team_id",
            "section.html",
        )

    return (
        explode_sections(fragments.where(part == OPENING), 1, None)
        .union(explode_sections(charts, CHART_SECTION, None))
        .union(
            explode_sections(
                matchups, CHART_SECTION + 1 + col("sections_before"), col("item_id")
            )
        )
    )


def _render_openings(leagues: DataFrame, template: RecapTemplate) -> DataFrame:
    def render_section(kind: str, tag: str, value: Column | str) -> Column:
        return _build_section(
            kind, html_element(tag, format_string(getattr(template, kind), value))
        )

    opening = array(
        render_section("heading", "h1", "week_num"),
        render_section("greeting", "p", escape_html("league_name")),
        render_section("introduction", "p", "week_num"),
    )
    return _build_fragments(leagues, OPENING, opening)


def _render_chart_rows(season: Season, weeks: DataFrame) -> DataFrame:
    team_name, *stat_columns = luck.get_chart_columns()
    sections = array(
        _build_section("luck_chart", table_row([escape_html(team_name), *stat_columns]))
    )
    standings = join_group_values(luck.compute_standings(season), weeks, LEAGUE_KEY)
    return _build_fragments(
        standings, CHART_ROW, sections, rank=-col("wins"), item_id=col("team_id")
    )


def _matchups(season: Season) -> DataFrame:
    daily_scores = materialize_as_table(
        box_scores.collect_day_arrays(box_scores.build_daily_score_runs(season))
    )
    performer_summaries = performers.summarize_performers(
        performers.compute_named_totals(season), season.rules
    )
    team_reports = box_scores.build_team_reports(daily_scores, performer_summaries)
    widths = daily_scores.groupBy(*LEAGUE_KEY).agg(
        F.max("num_days").cast("int").alias("width")
    )

    matchups = join_group_values(
        get_named_matchups(season), widths, LEAGUE_KEY, "left"
    ).fillna({"width": 0})
    for side in SIDES:
        team_id = col("team_id").alias(f"{side}_team_id")
        side_reports = team_reports.select(
            *LEAGUE_WEEK_KEY, team_id, struct("box", *LIST_LABELS).alias(side)
        )
        matchups = matchups.join(
            side_reports, [*LEAGUE_WEEK_KEY, f"{side}_team_id"], "left"
        )
    return _build_fragments(
        matchups, MATCHUP, _render_matchup_sections(), item_id=col("matchup_id")
    )


def _render_matchup_sections() -> Column:
    """Render the title, the box score, and each team's name and non-empty performer lists."""
    team_names = [escape_html(f"{side}_team_name") for side in SIDES]
    day_labels = _build_day_cells(lambda day: text("Day ", day + 1))
    header = table_row(["Team Name", day_labels, *SUM_LABELS], "th")
    box_rows = [
        _render_box_score_row(name, col(side)["box"])
        for side, name in zip(SIDES, team_names)
    ]
    sections = [
        _build_section(
            "title", html_element("h2", team_names[0], " vs ", team_names[1])
        ),
        _build_section("box_score", text(TABLE_START, header, *box_rows, TABLE_END)),
    ]
    for side, name in zip(SIDES, team_names):
        team_id = col(f"{side}_team_id")
        sections.append(_build_section("team", html_element("h3", name), team_id))
        for kind, label in LIST_LABELS.items():
            performer_list = col(side)[kind]
            list_html = html_element(
                "p", html_element("b", label), "<br>", performer_list
            )
            sections.append(
                when(
                    performer_list.isNotNull(), _build_section(kind, list_html, team_id)
                )
            )
    return array_compact(array(sections))


def _render_box_score_row(team_name: Column, box_score: Column) -> Column:
    day_cells = _build_day_cells(lambda day: format_points(get(box_score["days"], day)))
    player_sums = [format_points(box_score[field]) for field in box_scores.PLAYER_SUMS]
    return when(box_score.isNotNull(), table_row([team_name, day_cells, *player_sums]))


def _build_day_cells(render_cell: Callable[[Column], Column]) -> Column:
    """Build an array with one cell per day (zero-indexed) of the league's widest box score."""
    return transform(
        array_repeat(lit(0), col("width")), lambda _, day: render_cell(day)
    )


def _build_section(kind: str, html: Column, team_id: Column | None = None) -> Column:
    team_id_column = lit(team_id).cast("long")
    return struct(
        lit(kind).alias("kind"), team_id_column.alias("team_id"), html.alias("html")
    )


def _build_fragments(
    df: DataFrame,
    part: int,
    sections: Column,
    rank: Column | int = 0,
    item_id: Column | int = 0,
) -> DataFrame:
    sort_columns = (
        lit(value).alias(name)
        for name, value in zip(FRAGMENT_ORDER, (part, rank, item_id))
    )
    return df.select(*LEAGUE_WEEK_KEY, *sort_columns, sections.alias("sections"))


def _concat_section_html(fragments: DataFrame) -> DataFrame:
    return fragments.withColumn("html", array_join("sections.html", "")).drop(
        "sections"
    )


def _render_chart(rows_html: Column) -> Column:
    return text(TABLE_START, table_row(CHART_LABELS, "th"), rows_html, TABLE_END)


def _render_page(*parts: Column) -> Column:
    return html_element("html", html_element("body", *parts))
