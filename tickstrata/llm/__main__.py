"""Run one ready-made corpus report over a data folder and store its result as Parquet."""

from argparse import ArgumentParser

from tickstrata.llm import queries
from tickstrata.session import build_session

REPORTS = (
    queries.token_counts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.token_ids,
    queries.languages,
    queries.common_lines,
    queries.model_scores,
    queries.nearest_vectors,
    queries.contamination,
)


def main() -> None:
    parser = ArgumentParser(prog="tickstrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args()
    args.report(
        build_session(f"tickstrata {args.report.__name__}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
