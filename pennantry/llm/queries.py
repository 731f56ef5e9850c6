"""Queries that run each corpus operator on a full source table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline_outer, lit, sha2, zeroifnull

from pennantry.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from pennantry.llm.language import identify_language, train_language_model
from pennantry.llm.licenses import scan_licenses
from pennantry.llm.manifest import build_manifest, recompute_root, verify_documents
from pennantry.llm.memory import limit_arrow_batches
from pennantry.llm.mixing import MixtureConfig, plan_mix
from pennantry.llm.neighbours import build_index, search_index
from pennantry.llm.packing import split_into_pieces, pack_pieces
from pennantry.llm.quality import assess_quality
from pennantry.llm.sentence_pieces import decode_pieces, encode_pieces
from pennantry.llm.sharding import assign_shards, text_group_key, text_size
from pennantry.llm.similarity import near_duplicates
from pennantry.llm.token_counts import count_tokens
from pennantry.llm.token_files import read_token_files, write_token_files
from pennantry.sources.releases import resolve_output_folder

NUM_SHARDS = 8
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 0
STORED_END_ID = 2
TOKEN_LIMIT = 512
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
MIXTURE = MixtureConfig(weights=(5, 2, 1), epochs=1.0, max_epochs=3)
INFILLING = InfillingConfig(seed=7, percent=100, spm_percent=50)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table and limit the Arrow batch size for the rest of the session."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{source}/documents.parquet")


def duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its near-duplicate cluster."""
    return near_duplicates(read_documents(spark, source))


def shard_layout(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's position in eight size-balanced shards, with a text checksum.

    The layout balances bytes and isn't stable under a new shard count, so ``grown_shard`` is null.
    """
    sizes = read_documents(spark, source).select(
        "doc_id",
        text_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    return assign_shards(sizes, NUM_SHARDS, col("size"), col("group")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    docs = read_documents(spark, source).select(
        "doc_id", "text", "lang", _is_held_out()
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).drop("text", "lang")


def sequence_layout(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    return lay_out_sequences(read_documents(spark, source))


def lay_out_sequences(docs: DataFrame) -> DataFrame:
    pieces = split_into_pieces(docs, SEQUENCE_TOKENS, PACKED_END_ID)
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return each licence notice with its coverage and span, or nulls if a document has none."""
    return scan_licenses(read_documents(spark, source)).select(
        "doc_id", inline_outer("notices")
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, distances from its language reference and filter result."""
    return assess_quality(read_documents(spark, source), columns=["doc_id"])


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of every 20th id."""
    embeddings = spark.read.parquet(f"{source}/embeddings.parquet")
    queries = embeddings.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search_index(build_index(embeddings), queries, NUM_NEIGHBOURS)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return how many words each document adds to the mix, with its source's size and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(read_documents(spark, source), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def stored_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the token files, and read back each document's start offset, length and checksum."""
    folder = resolve_output_folder(spark, output, "tokens")
    write_token_files(read_documents(spark, source), folder, STORED_END_ID)
    return _with_checksum(read_token_files(spark, folder))


def document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token limit."""
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    token_counts = count_tokens(read_documents(spark, source))
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of its ids and decoded text."""
    return decode_pieces(encode_pieces(read_documents(spark, source))).select(
        "doc_id", "n_tokens", _sha256_column("ids"), _sha256_column("decoded")
    )


def corpus_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Build the Merkle manifest to store alongside the documents."""
    return build_manifest(read_documents(spark, source))


def corpus_audit(
    spark: SparkSession, source: str, manifest: str, root: str | None = None
) -> DataFrame:
    """Return the documents changed, removed or added since a stored manifest was built.

    If the published ``root`` is given, raise ``ValueError`` unless it matches the Merkle root
    recomputed from the manifest's leaves.
    """
    stored_manifest = spark.read.parquet(manifest)
    if root is not None and recompute_root(stored_manifest) != root:
        raise ValueError(
            f"The leaves of the manifest in {manifest} don't give the root {root}"
        )
    audit = verify_documents(read_documents(spark, source), stored_manifest)
    return audit.where(~col("verified")).select(
        "doc_id", "source", "status", "leaf", "root"
    )


def infilled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fill-in-the-middle form and hashes of its output and restored text."""
    restored = restore_text(col("output"), col("form"), INFILLING)
    digests = _sha256_column("output"), _sha256_column("restored")
    return (
        fill_in_middle(read_documents(spark, source), INFILLING)
        .withColumn("restored", restored)
        .select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
    )


def _sha256_column(name: str) -> Column:
    return sha2(name, 256).alias(f"{name}_sha256")


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1).alias("held_out")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
