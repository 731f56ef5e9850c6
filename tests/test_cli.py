from pennantry import cli
from pennantry.catalog import QUERIES
from pennantry.plans.publishing.recaps import open_outbox_table
from tests.cases import make_single_matchup
from tests.support import rows


def test_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in QUERIES)


def test_options_are_passed_to_job(spark, tables, output, capsys):
    source = tables(**make_single_matchup())
    options = ["--league-ids", "1,2", "--test-recipients", "false"]
    wording_args = ["--wording", '{"subject": "News of week %s"}']
    cli.main(
        [
            "league_recaps",
            "--source",
            source,
            "--output",
            output,
            *options,
            *wording_args,
        ]
    )
    assert rows(open_outbox_table(spark, output).read(), "subject", "recipients") == [
        ("News of week 1", "a@example.com;b@example.com;b@example.com")
    ]
    assert "News of week 1" in capsys.readouterr().out


def test_save_option_writes_result(spark, tables, output):
    source = tables(**make_single_matchup())
    query_args = ["--text", "SELECT last_name FROM player WHERE player_id = :id"]
    options = ["--parameters", '{"id": 103}', "--save", output]
    cli.main(["named_parameter_query", "--source", source, *query_args, *options])
    assert rows(spark.read.parquet(output)) == [("Cole",)]


def test_rules_option_overrides_defaults(spark, tables, output):
    options = [
        "--rules",
        '{"top_performers": 1, "pitcher_slots": [14]}',
        "--save",
        output,
    ]
    cli.main(
        ["stream_top_performers", "--source", tables(**make_single_matchup()), *options]
    )
    top_performers_df = spark.read.parquet(output).where("team_id = 1")
    assert rows(top_performers_df, "position", "point_total") == [
        ("hitter", 12.0),
        ("pitcher", -3.0),
    ]


def test_filters_by_league_and_week(spark, messy, output):
    cli.main(
        [
            "matchups",
            "--source",
            messy,
            "--league-ids",
            "2",
            "--week",
            "1",
            "--save",
            output,
        ]
    )
    assert set(rows(spark.read.parquet(output), "league_id", "week_num")) == {(2, 1)}
