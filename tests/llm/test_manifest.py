"""Tests for the corpus manifest against a reference Merkle tree implementation."""

from hashlib import sha256

import pytest

from pennantry.llm.manifest import (
    TreeShape,
    build_manifest,
    inclusion_proofs,
    recompute_root,
    update_manifest,
    verify_documents,
)
from pennantry.llm.queries import corpus_audit, corpus_manifest
from tests.llm.corpus import (
    SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import force_large_data_plan, sort_rows, rows


def sha256_hex(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and an inclusion proof for each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs):
            start = position - position % fanout
            siblings = nodes[start:position], nodes[position + 1 : start + fanout]
            proof.append(dict(zip(("before", "after"), map("".join, siblings))))
        nodes = [
            sha256_hex(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_proofs(data, fanout):
    def nulls_first(value):
        return value is not None, value

    sources = sorted({row[3] for row in data}, key=nulls_first)
    sorted_rows = sorted(data, key=lambda row: (nulls_first(row[0]), leaf(row)))
    source_groups = [
        [row for row in sorted_rows if row[3] == source] for source in sources
    ]
    trees = [
        build_merkle_tree(list(map(leaf, group)), fanout) for group in source_groups
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return sort_rows(
        (row[0], row[3], position, leaf(row), proof + source_proof, subroot, root)
        for group, (subroot, leaf_proofs), source_proof in zip(
            source_groups, trees, source_proofs
        )
        for position, (row, proof) in enumerate(zip(group, leaf_proofs))
    )


def make_corpus(*sizes):
    names = "\U0001f600ＡéZzabcdefghijk"
    sources = [name for name, size in zip(names, sizes) for _ in range(size)]
    return [(1000 - n, f"text\n{n}", "north", name) for n, name in enumerate(sources)]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(2, 2)])
def test_inclusion_proofs_match_reference_across_tree_shapes(spark, shape):
    data = make_corpus(1, 2, 3, 4, 9, 10, 28, 81, 82, 244) + make_edge_case_rows()
    with force_large_data_plan(spark, rows_per_task=50):
        manifest_df = build_manifest(
            with_clashing_columns(make_documents_df(spark, data)), SCHEMA.names, shape
        )
    assert rows(inclusion_proofs(manifest_df)) == reference_proofs(data, shape.fanout)
    assert max(rows(manifest_df.selectExpr("size(doc_ids)"))) == (shape.block_nodes,)


def test_single_leaf_is_the_root(spark):
    docs_df = spark.sql(
        "SELECT 7 doc_id, '' source, string(NULL) lang, 1 n_chars, 'é' text"
    )
    leaf_hash = sha256_hex("1:7", "0:", "-", "1:1", "2:é")
    assert rows(inclusion_proofs(build_manifest(docs_df))) == [
        (7, "", 0, leaf_hash, [], leaf_hash, leaf_hash)
    ]


def test_stored_manifest_detects_changed_missing_and_added_documents(spark, output):
    data = make_corpus(5, 100) + make_edge_case_rows()
    build_manifest(make_documents_df(spark, data), SCHEMA.names).write.parquet(output)
    manifest_df = spark.read.parquet(output)
    # Simulate tampering: a text edit, a source change, a deletion and an insertion.
    tampered = [
        (1000, "forged", *data[0][2:]),
        (*data[1][:3], "other"),
        *data[3:],
        (77, "", "", ""),
    ]
    audit_df = verify_documents(
        with_clashing_columns(make_documents_df(spark, tampered)),
        manifest_df,
        SCHEMA.names,
    )
    expected_failures = [
        (77, "added"),
        (998, "missing"),
        (999, "changed"),
        (1000, "changed"),
    ]
    assert rows(audit_df.where("NOT verified"), "doc_id", "status") == expected_failures
    assert rows(audit_df.where("verified"), "status") == [("intact",)] * (len(data) - 3)

    [(proof, recomputed_root)] = rows(
        audit_df.where("doc_id = 1000"), "proof", "folded_root"
    )
    node = leaf(tampered[0])
    for step in proof:
        node = sha256_hex(step["before"], node, step["after"])
    assert recomputed_root == node


def test_forged_manifest_fails_root_verification(spark):
    data = make_corpus(4)
    # Simulate tampering with both a document and its leaf hash in the manifest.
    forged = (1000, "forged", *data[0][2:])
    replace_leaf_expr = f"transform(levels, level -> replace(level, '{leaf(data[0])}', '{leaf(forged)}'))"
    manifest_df = build_manifest(make_documents_df(spark, data), SCHEMA.names)
    manifest_df = manifest_df.selectExpr(
        "* EXCEPT (levels)", f"{replace_leaf_expr} AS levels"
    )
    audit_df = verify_documents(
        make_documents_df(spark, [forged, *data[1:]]), manifest_df, SCHEMA.names
    )
    assert rows(audit_df.where("doc_id = 1000"), "verified") == [(False,)]


def test_detects_added_and_removed_duplicate_rows(spark):
    data = make_corpus(4)
    manifest_df = build_manifest(
        make_documents_df(spark, [*data, data[0], data[1]]), SCHEMA.names
    )
    audit_df = verify_documents(
        make_documents_df(spark, [*data, data[1], data[2]]), manifest_df, SCHEMA.names
    )
    expected = [(998, leaf(data[2]), "added"), (1000, leaf(data[0]), "missing")]
    assert rows(audit_df.where("NOT verified"), "doc_id", "leaf", "status") == expected


def test_only_published_root_detects_source_removed_from_corpus_and_manifest(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, make_corpus(4, 2)).selectExpr(
        "*", "length(text) AS n_chars"
    )
    docs_df.write.parquet(f"{tmp_path}/whole/documents.parquet")
    manifest_df = corpus_manifest(spark, f"{tmp_path}/whole")
    manifest_df.write.parquet(f"{tmp_path}/whole/manifest")
    root = manifest_df.first().root
    assert (
        rows(
            corpus_audit(spark, f"{tmp_path}/whole", f"{tmp_path}/whole/manifest", root)
        )
        == []
    )

    # Simulate tampering by dropping a source from both the corpus and its manifest.
    for name, df in {"documents.parquet": docs_df, "manifest": manifest_df}.items():
        df.where("source = 'Ａ'").write.parquet(f"{tmp_path}/cut/{name}")
    assert (
        rows(corpus_audit(spark, f"{tmp_path}/cut", f"{tmp_path}/cut/manifest")) == []
    )
    with pytest.raises(ValueError, match=root):
        corpus_audit(spark, f"{tmp_path}/cut", f"{tmp_path}/cut/manifest", root)


def test_incremental_update_matches_full_rebuild(spark):
    data = make_corpus(1, 10) + make_edge_case_rows()
    removed_ids = [1000, 995, 995, 5, None, 12345]
    new_rows = [(995, "rewritten", "north", "Ａ"), (77, "", None, "fresh"), data[2]]
    manifest_df = build_manifest(make_documents_df(spark, data), SCHEMA.names)
    added_df, removed_df = (
        with_clashing_columns(make_documents_df(spark, batch))
        for batch in (new_rows, zip(removed_ids))
    )
    updated_df = update_manifest(manifest_df, added_df, removed_df, SCHEMA.names)
    retained_rows = [row for row in data if row[0] not in removed_ids]
    assert rows(inclusion_proofs(updated_df)) == reference_proofs(
        retained_rows + new_rows, 3
    )


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    manifest_df = build_manifest(empty_df, SCHEMA.names)
    assert (
        rows(manifest_df)
        == rows(verify_documents(empty_df, manifest_df, SCHEMA.names))
        == []
    )
    assert recompute_root(manifest_df) is None
