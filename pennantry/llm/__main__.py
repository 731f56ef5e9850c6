"""Command-line interface: ``python -m pennantry.llm <query> --source <folder> ...``."""

import argparse
import inspect
from collections.abc import Sequence

from pennantry.llm import queries
from pennantry.runtime import build_session

QUERIES = (
    queries.duplicate_groups,
    queries.shard_layout,
    queries.document_languages,
    queries.sequence_layout,
    queries.license_notices,
    queries.document_quality,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.stored_tokens,
    queries.document_tokens,
    queries.piece_round_trip,
    queries.corpus_manifest,
    queries.corpus_audit,
    queries.infilled_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pennantry.llm", description="Run a corpus query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--source", required=True, help="folder of the tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        if "output" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output", metavar="FOLDER", help="a new folder for the files"
            )
        if "manifest" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--manifest", required=True, help="what corpus_manifest saved"
            )
            subparser.add_argument(
                "--root", help="the published root, to check the manifest itself"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")
    result_df = query(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
