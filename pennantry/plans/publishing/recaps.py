"""Build the weekly recap message for each active league."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string

from pennantry.keys import LEAGUE_WEEK_KEY
from pennantry.operators import recap
from pennantry.operators.recap import RecapTemplate
from pennantry.plans.subscribers.mailing import build_recipient_lists
from pennantry.sources.keyed_table import KeyedTable
from pennantry.sources.releases import resolve_output_folder
from pennantry.sources.season import LeagueIds, Season, Source


def open_outbox_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the outbox table, which has one recap per league-week and is partitioned by week."""
    return KeyedTable(
        spark, f"{output}/outbox", LEAGUE_WEEK_KEY, partition_by=["week_num"]
    )


def league_recaps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    league_ids: LeagueIds = None,
    test_recipients: bool = True,
    wording: RecapTemplate = RecapTemplate(),
    week: int | None = None,
) -> DataFrame:
    """Write the current recap for each active league to the outbox. No email is sent.

    A recap has a subject, recipients and an HTML body containing the luck chart followed by each
    matchup's box score and performers. Recaps are upserted by league and week.
    Returns the recaps written by this run.

    All leagues share one subscriber list, and every recap includes the full list. A body or
    recipient list that exceeds Spark's 2 GB value limit raises an error; ``recap_pages`` and
    ``recipient_batches`` have no such limit.
    """
    season = Season.open(spark, source, league_ids, week)
    output = resolve_output_folder(spark, output, "league_recaps")
    recipient_lists = build_recipient_lists(
        season, ["test" if test_recipients else "normal"]
    )
    messages = recap.assemble_bodies(recap.render_fragments(season, wording)).select(
        *LEAGUE_WEEK_KEY,
        format_string(wording.subject, "week_num").alias("subject"),
        recipient_lists.agg(F.max("recipients")).scalar().alias("recipients"),
        "matchup_count",
        "body",
    )
    return open_outbox_table(spark, output).replace(messages)


def recap_sections(
    spark: SparkSession,
    source: Source,
    wording: RecapTemplate = RecapTemplate(),
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Return each recap as numbered sections that form its body when concatenated in order."""
    return recap.assemble_sections(
        recap.render_fragments(Season.open(spark, source, league_ids, week), wording)
    )


def recap_pages(
    spark: SparkSession,
    source: Source,
    page_bytes: int = 90_000,
    wording: RecapTemplate = RecapTemplate(),
    league_ids: LeagueIds = None,
    week: int | None = None,
) -> DataFrame:
    """Paginate each recap into numbered, self-contained HTML pages small enough to email.

    A typical league fits on one page. Very large leagues span multiple pages, with the luck chart
    continued under a new header on each, so no single value or task holds the entire league.
    """
    season = Season.open(spark, source, league_ids, week)
    return recap.paginate(recap.render_fragments(season, wording), page_bytes)
