"""Run one corpus query on a data folder and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from shelftrace.llm import queries
from shelftrace.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.toxicity_scores,
    queries.document_classes,
    queries.texts_without_repeated_paragraphs,
    queries.repeated_bytes,
    queries.contamination_flags,
    queries.document_fingerprints,
    queries.packed_pieces,
    queries.shard_places,
    queries.stored_tokens,
    queries.whitened_embeddings,
    queries.repaired_turns,
    queries.conversation_audits,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelftrace.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", metavar="SOURCE")
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a new Parquet folder for the result"
        )
        if "target" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--target", required=True, help="where the token files go"
            )
    args = vars(parser.parse_args(argv))
    query, master, output = (args.pop(name) for name in ("query", "master", "output"))
    query(build_session(master), **args).write.parquet(output)


if __name__ == "__main__":
    main()
