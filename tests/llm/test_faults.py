"""Test that operators tolerate mid-task failures and invalid UTF-8."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import sha2

from pennantry.llm import queries
from pennantry.llm.language import identify_language, train_language_model
from pennantry.llm.manifest import build_manifest, inclusion_proofs
from pennantry.llm.mixing import plan_mix
from pennantry.llm.neighbours import build_index, search_index
from pennantry.llm.quality import assess_quality
from pennantry.llm.sharding import assign_shards
from pennantry.llm.similarity import near_duplicates
from pennantry.llm.token_files import read_token_files, write_token_files
from pennantry.runtime import new_scratch_folder
from tests.llm.corpus import make_documents_df, make_prose
from tests.support import rows


def fail_first_attempt(docs):
    """Pass rows through unchanged, failing each task's first attempt halfway through a batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A made-up loss of an executor")
            yield batch[len(batch) // 2 :]

    return docs.mapInArrow(inject_failure, docs.schema)


def stored_tokens(docs):
    folder = new_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, end_id=2)
    return read_token_files(docs.sparkSession, folder)


def shards(docs):
    return assign_shards(docs, 3)


def mix(docs):
    return plan_mix(docs, queries.MIXTURE)


def languages(docs):
    return identify_language(docs, train_language_model(docs))


def nearest(docs):
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(sin(doc_id), cos(doc_id), 1) AS embedding"
    )
    return search_index(build_index(vectors), vectors, 3)


def proofs(docs):
    return inclusion_proofs(build_manifest(docs, docs.columns))


LAYOUTS = [stored_tokens, shards, mix, queries.lay_out_sequences]


@pytest.mark.parametrize(
    "operator", [*LAYOUTS, near_duplicates, languages, assess_quality, nearest, proofs]
)
def test_task_retries_do_not_change_results(spark, operator):
    langs = enumerate(["north", "south"] * 45)
    data = [
        (n, make_prose(n % 50, n % 50 * 2, lang), lang, "abc"[n % 3])
        for n, lang in langs
    ]
    docs = make_documents_df(spark, data)
    assert rows(operator(fail_first_attempt(docs))) == rows(operator(docs))


@pytest.fixture(scope="module")
def corrupted(spark, tmp_path_factory):
    # Simulate corrupt UTF-8 with invalid start bytes and truncated multi-byte sequences.
    clean = make_prose(1, 60).encode()
    texts = [
        clean,
        clean + b" \xff\xfe ka\xc3",
        b"\x80\x80 " + clean + b"\xe2\x82",
        b"\xf0",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, bytes binary")
    folder = tmp_path_factory.mktemp("corrupted")
    columns = ["doc_id", "string(bytes) AS text", "'north' AS lang", "'a' AS source"]
    columns.append("length(bytes) AS n_chars")
    docs.selectExpr(*columns).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_quality,
        queries.document_tokens,
        queries.license_notices,
        queries.piece_round_trip,
    ],
)
def test_invalid_utf8_documents_are_not_dropped(spark, corrupted, query):
    assert [row[0] for row in rows(query(spark, corrupted))] == [0, 1, 2, 3]


def test_invalid_utf8_round_trips_infilling_and_passes_manifest_audit(
    spark, corrupted, output
):
    digests = queries.read_documents(spark, corrupted).select(
        "doc_id", sha2("text", 256)
    )
    restored = queries.infilled_documents(spark, corrupted).select(
        "doc_id", "restored_sha256"
    )
    assert rows(restored) == rows(digests)
    queries.corpus_manifest(spark, corrupted).write.parquet(output)
    assert rows(queries.corpus_audit(spark, corrupted, output)) == []
