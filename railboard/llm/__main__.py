"""Run one of the ready-made corpus queries over a folder of tables, and save its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from railboard.llm import queries
from railboard.session import build_session

RUNS = {
    "near-duplicates": queries.near_duplicate_groups,
    "packing": queries.packed_pieces,
    "language-model": queries.language_model_scores,
    "neighbours": queries.nearest_embeddings,
    "secrets": queries.secret_findings,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "main-text": queries.page_texts,
    "tokens": queries.token_digests,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m railboard.llm", description=__doc__)
    parser.add_argument("name", choices=RUNS)
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    RUNS[args.name](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
