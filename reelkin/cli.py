"""Command-line interface with one subcommand per job. Options are derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.als import FactorModel
from reelkin.plans import (
    baseline,
    factors,
    ingest,
    recommenders,
    refresh,
    studies,
    twins,
)
from reelkin.queries.catalog import discover_queries
from reelkin.session import build_session
from reelkin.sources import files
from reelkin.sources.schemas import SchemaError
from reelkin.sources.writers import write_table
from reelkin.streaming import hits
from reelkin.streaming import ingest as line_stream
from reelkin.streaming import ratings as rating_streams
from reelkin.streaming import twins as twin_streams
from reelkin.streaming.runner import TriggerConfig


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on the tables in a data directory."""
    return discover_queries()[name](spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_csv,
    "csv-to-parquet": ingest.csv_to_parquet,
    "clean": ingest.clean,
    "split": ingest.split,
    "similar-users": twins.similar_users,
    "similar-users-by-threshold": twins.similar_users_by_threshold,
    "validate-similarity": twins.validate_similarity,
    "cohort-correlation": twins.cohort_correlation,
    "merge-twin-accounts": twins.merge_twin_accounts,
    "evaluate-popularity": baseline.evaluate_popularity,
    "publish-popular": baseline.publish_popular_unseen,
    "train": factors.train,
    "evaluate-als": factors.evaluate_als,
    "tune-als": factors.tune_als,
    "publish-recommendations": factors.publish_recommendations,
    "fold-in": factors.fold_in_users,
    "predict-ratings": factors.predict_ratings,
    "cold-start-audiences": factors.cold_start_audiences,
    "movie-neighbor-recommender": recommenders.movie_neighbor_recommender,
    "hybrid-recommender": recommenders.hybrid_recommender,
    "backtest": studies.backtest_recommenders,
    "twin-study": studies.twin_study,
    "baseline-study": studies.baseline_study,
    "compare-recommenders": studies.compare_recommenders,
    "merge-changes": refresh.merge_changes,
    "refresh-movie-stats": refresh.refresh_movie_stats,
    "refresh-twin-pairs": refresh.refresh_twin_pairs,
    "stream-ingest": line_stream.ingest_lines,
    "stream-merge": rating_streams.merge_ratings,
    "stream-top-movies": rating_streams.top_movies,
    "stream-daily-stats": rating_streams.daily_movie_stats,
    "stream-user-bands": twin_streams.user_bands,
    "stream-twin-pairs": twin_streams.twin_pairs,
    "stream-list-hits": hits.list_hits,
    "query": query,
}

# These commands neither save nor log their result, so they print its first rows by default.
_COMMANDS_WITHOUT_OUTPUT = ("cohort-correlation", "cold-start-audiences", "query")

# argparse settings for each job parameter. Defaults come from the job's signature.
OPTIONS: dict[str, dict] = {
    "source": {"help": "file or folder to read"},
    "target": {"help": "folder to write"},
    "output": {"help": "folder to write"},
    "ratings": {
        "help": "ratings, as a Parquet table or, for batch jobs, headed CSV files"
    },
    "changes": {"help": "Parquet files of rating changes"},
    "pairs": {"help": "pairs of users, as a headed CSV or a Parquet table"},
    "lists": {"help": "Parquet files of served lists"},
    "genome": {"help": "Parquet table of the movies' content descriptors"},
    "coefficients": {
        "help": "Parquet table of hash coefficients; the seeded ones are used without it"
    },
    "splits": {"help": "folder of the saved train, val and test sets"},
    "model": {"help": "folder of the saved factor model"},
    "store": {"help": "folder of the tables that the job keeps current"},
    "data_dir": {"help": "folder that holds the tables as <name>.parquet"},
    "name": {
        "help": "the query: %(choices)s",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "min_movies": {"type": int, "help": "distinct movies from which a user is active"},
    "thresholds": {
        "type": int,
        "nargs": "+",
        "help": "activity thresholds, one list for each",
    },
    "min_similarity": {
        "type": float,
        "help": "Jaccard similarity from which a pair is kept",
    },
    "bands": {"type": int, "help": "number of bands of the signatures"},
    "band_width": {"type": int, "help": "hash functions per band"},
    "band_widths": {"type": int, "nargs": "+", "help": "band widths to choose from"},
    "min_recall": {
        "type": float,
        "help": "share of the close pairs that the bands should find",
    },
    "skip_counts": {
        "action": "store_true",
        "help": "do not count the candidate pairs for the log",
    },
    "n_pairs": {"type": int, "help": "number of pairs to keep"},
    "n_random": {"type": int, "help": "number of random pairs to compare with"},
    "seed": {"type": int, "help": "seed of the random choices"},
    "weights": {"type": int, "nargs": 3, "help": "shares of train, val and test"},
    "by_time": {"action": "store_true", "help": "split by time instead of at random"},
    "beta": {"type": int, "help": "damping of the popularity score"},
    "betas": {"type": int, "nargs": "+", "help": "damping values to choose from"},
    "rank": {"type": int, "help": "number of factors"},
    "ranks": {"type": int, "nargs": "+", "help": "numbers of factors to choose from"},
    "reg": {"type": float, "help": "regularization per rating"},
    "regs": {"type": float, "nargs": "+", "help": "regularizations to choose from"},
    "iterations": {"type": int, "help": "alternations of the solver"},
    "blocks": {
        "type": int,
        "help": "tasks that share the users, and the movies, in training",
    },
    "min_rating": {"type": float, "help": "stars from which a rating is relevant"},
    "min_ratings": {
        "type": float,
        "nargs": "+",
        "help": "relevance thresholds, one score for each",
    },
    "years": {"type": int, "nargs": "+", "help": "years to replay"},
    "parallelism": {"type": int, "help": "models to fit at a time"},
    "k": {"type": int, "help": "length of the lists"},
    "n_neighbors": {"type": int, "help": "neighbours to keep per movie"},
    "hold_out": {
        "action": "store_true",
        "help": "treat an eighth of the described movies as unrated",
    },
    "line_table": {
        "action": "store_true",
        "help": "the arriving files are Parquet tables of lines",
    },
    "max_delay_hours": {"type": int, "help": "hours after which a change is too late"},
    "wait_hours": {"type": int, "help": "hours within which a like credits a list"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelkin", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to FOLDER/<command or query>",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="N",
            help="print this many rows of the job's result",
        )
        subparser.set_defaults(show=20 if name in _COMMANDS_WITHOUT_OUTPUT else 0)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "pace":
        parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '1 minute'",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=TriggerConfig.files_per_batch,
            help="size of a batch",
        )
        return
    option = dict(OPTIONS[parameter.name])
    if parameter.default is parameter.empty:
        option["required"] = True
    elif "type" in option:
        option.update(
            default=parameter.default, help=option["help"] + " (default: %(default)s)"
        )
    parser.add_argument("--" + parameter.name.replace("_", "-"), **option)


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command, save_dir, n_rows_to_show = (
        args.pop(name) for name in ("command", "save", "show")
    )
    if "every" in args:
        args["pace"] = TriggerConfig(args.pop("every"), args.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    try:
        result = COMMANDS[command](build_session(f"reelkin {command}"), **args)
    except (SchemaError, FileNotFoundError) as exc:
        print(f"reelkin {command}: {exc}", file=sys.stderr)
        return 2
    result_df = result.weights() if isinstance(result, FactorModel) else result
    if save_dir:
        result_df = write_table(
            result_df, files.join(save_dir, args.get("name", command))
        )
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=60)
    return 0
