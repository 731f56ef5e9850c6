"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. All
stages except the last preserve the input columns. Every stage processes full texts without
truncation and returns an empty DataFrame for empty input.

    python corpus_pipeline.py SOURCE_FOLDER NEW_OUTPUT_FOLDER [--ids]
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from pennantry.llm.frames import restore_row, row_struct
from pennantry.llm.language import identify_language, train_language_model
from pennantry.llm.memory import limit_arrow_batches
from pennantry.llm.mixing import mix_sources
from pennantry.llm.packing import split_into_pieces, assemble_sequences, pack_pieces
from pennantry.llm.quality import drop_low_quality
from pennantry.llm.queries import (
    MIXTURE,
    PACKED_END_ID,
    SEQUENCE_TOKENS,
    lay_out_sequences,
    read_documents,
)
from pennantry.llm.similarity import drop_near_duplicates
from pennantry.operators.ordering import with_positions
from pennantry.runtime import build_session, materialize_as_table, temporary_tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, are ambiguous in language or use an unseen script.

    The model is trained on the labelled documents, and a null ``lang`` is filled with the
    prediction. If there are no labels, every text containing a letter is kept. Duplicate rows are
    either all kept or all dropped.
    """
    limit_arrow_batches(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions_df = identify_language(docs.select(row_struct(), "text"), model)
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return restore_row(
        predictions_df.where(~col("ambiguous")).withColumn("row", labelled_row)
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or do not resemble prose in any language.

    Each ``lang`` has its own reference, regardless of size. Duplicate rows are either all kept or
    all dropped.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Rows with a null or empty text or a null id are never grouped and are always kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) whole documents to match each source's target weight.

    A null source is treated as its own source, a null text has zero words, and duplicate rows are
    counted separately.
    """
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence and a token id checksum.

    ``copy`` is a zero-based index over pieces with the same ``doc_id`` and ``piece``, such as
    those produced by upsampling. A null or empty text yields only the end token id.
    """
    limit_arrow_batches(spark)
    layout_df = materialize_as_table(lay_out_sequences(docs))
    numbered_df = with_positions(
        layout_df, ["doc_id", "piece"], ["sequence_id", "offset"]
    )
    return numbered_df.select(*layout_df.columns, col("rows_before").alias("copy"))


def pack_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return one row per sequence with its token ids."""
    limit_arrow_batches(spark)
    pieces_df = split_into_pieces(docs, SEQUENCE_TOKENS, PACKED_END_ID)
    return assemble_sequences(pack_pieces(pieces_df, SEQUENCE_TOKENS))


STAGES = [
    ("language_id", keep_identified),
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet for the next stage.

    A stage's input and temporary tables are dropped once its output is written.
    """
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (_, stage) = stages
    with temporary_tables(spark):
        docs = run(spark, sf_dir, upstream_stages)
        return materialize_as_table(stage(spark, docs, sf_dir), lasting=True)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    parser.add_argument(
        "--ids", action="store_true", help="store the sequences themselves"
    )
    args = parser.parse_args(argv)
    stages = [*STAGES[:-1], ("packing", pack_ids)] if args.ids else STAGES
    run(build_session(), args.source, stages).write.parquet(args.output)


if __name__ == "__main__":
    main()
