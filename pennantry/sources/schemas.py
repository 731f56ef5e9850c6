"""Input table schemas and schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEAM_FACTS = "matchup_scoring_period_team"
PLAYER_FACTS = "matchup_scoring_period_player"

# Input tables for the weekly report.
REPORT_TABLES = ("team", "player", "matchup", TEAM_FACTS, PLAYER_FACTS, "email_list")

_ID = LongType()
_INT = IntegerType()
_FLAG = ByteType()
_TEXT = StringType()
_TIME = TimestampType()
_POINTS = DecimalType(12, 2)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "league": _columns(league_id=_ID, league_name=_TEXT, is_active=_FLAG),
    "team": _columns(team_id=_ID, team_name=_TEXT),
    "player": _columns(player_id=_ID, first_name=_TEXT, last_name=_TEXT),
    "matchup": _columns(
        matchup_id=_ID,
        league_id=_ID,
        matchup_period_id=_INT,
        home_team_id=_ID,
        away_team_id=_ID,
    ),
    TEAM_FACTS: _columns(
        league_id=_ID,
        matchup_id=_ID,
        team_id=_ID,
        scoring_period_id=_INT,
        agg_type=_TEXT,
        points=_POINTS,
        loaded_at=_TIME,
    ),
    PLAYER_FACTS: _columns(
        league_id=_ID,
        matchup_id=_ID,
        team_id=_ID,
        player_id=_ID,
        scoring_period_id=_INT,
        lineup_slot_id=_INT,
        agg_type=_TEXT,
        points=_POINTS,
        loaded_at=_TIME,
    ),
    "score_correction": _columns(
        correction_id=_ID,
        matchup_id=_ID,
        team_id=_ID,
        player_id=_ID,
        scoring_period_id=_INT,
        lineup_slot_id=_INT,
        points=_POINTS,
        change_type=_TEXT,
        issued_at=_TIME,
    ),
    "email_list": _columns(
        email=_TEXT,
        is_active=_FLAG,
        is_test_email=_FLAG,
        added_at=_TIME,
        modified_at=_TIME,
    ),
    "email_request": _columns(
        request_id=_ID,
        email=_TEXT,
        is_active=_INT,
        is_test_email=_INT,
        requested_at=_TIME,
    ),
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the declared schema of ``table``, keeping any extra columns.

    Databases report names in uppercase and integers as decimals, so names are matched
    case-insensitively and exact numeric types are cast to the declared type. A lossy cast
    fails the job.
    """
    df = df.toDF(*(name.lower() for name in df.columns))
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_convertible(actual_types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
    columns = {name: col(name) for name in df.columns}
    for field in SCHEMAS[table]:
        if actual_types[field.name] != field.dataType:
            columns[field.name] = _cast_or_raise(table, field)
    # Clear column metadata from the database, such as length limits.
    return df.select(
        *(column.alias(name, metadata={}) for name, column in columns.items())
    )


def _is_convertible(actual: DataType, expected: DataType) -> bool:
    type_families = (
        (IntegralType, DecimalType),
        (TimestampType, TimestampNTZType),
        (StringType,),
    )
    return any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in type_families
    )


def _cast_or_raise(table: str, field: StructField) -> Column:
    value = col(field.name)
    cast_value = value.try_cast(field.dataType)
    error_prefix = (
        f"Table {table}: {field.name} doesn't fit {field.dataType.simpleString()}: "
    )
    return when(cast_value.eqNullSafe(value), cast_value).otherwise(
        raise_error(concat(lit(error_prefix), value.cast("string")))
    )
