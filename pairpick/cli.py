"""Item-to-item recommendations from co-occurrence, on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pairpick.maintenance.published import PublishedPicks
from pairpick.operators.selection import DEFAULT_FLOOR
from pairpick.plans import file_run, file_stages, saved_model
from pairpick.plans.recommend import recommend
from pairpick.session import build_session
from pairpick.sources.filesystem import validate_no_path_overlap
from pairpick.sources.scratch import save_table
from pairpick.sources.staging import stage_ratings
from pairpick.sources.text_readers import BadLines

QUERY_PACKAGES = (
    "operators",
    "sources",
    "plans",
    "analytics",
    "maintenance",
    "streaming",
    "graph",
    "approx",
    "learning",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions from every query package, keyed by name."""
    modules = [
        import_module(f"pairpick.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def recommend_table(spark: SparkSession, ratings: str, dest: str, **options) -> None:
    """Compute try and buy-again picks from a Parquet ratings table and save them as a table."""
    validate_no_path_overlap(spark, [ratings], [dest])
    save_table(recommend(spark.read.parquet(ratings), **options), dest)


def refresh_picks(
    spark: SparkSession, root: str, label: str, load: str, floor: float
) -> None:
    """Add a Parquet table of new ratings to the model under root, and update its picks."""
    PublishedPicks(spark, root, floor).refresh(label, spark.read.parquet(load))


def run_query(spark: SparkSession, name: str, data_dir: str, dest: str) -> None:
    """Run a named job on the tables in a data directory and save its result as a new table."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no job {name}; choose from: {', '.join(sorted(queries))}"
        )
    save_table(queries[name](spark, data_dir), dest, replace=False)


# Maps each command to its job function, positional arguments and options.
COMMANDS = {
    "run": (file_run.run_files, "source out", "floor seed strict until"),
    "stage": (stage_ratings, "source dest", "quarantine"),
    "histories": (file_stages.build_history_files, "ratings dest", "quarantine"),
    "matrix": (file_stages.build_cooccurrence_files, "histories dest", ""),
    "products": (file_stages.build_product_files, "matrix ratings dest", "quarantine"),
    "scores": (file_stages.build_score_files, "products dest", "quarantine"),
    "picks": (
        file_stages.build_recommendation_files,
        "scores ratings dest",
        "quarantine floor seed",
    ),
    "from-model": (
        saved_model.recommend_from_saved_model,
        "matrix ratings dest",
        "quarantine floor seed",
    ),
    "recommend": (recommend_table, "ratings dest", "floor seed strict"),
    "refresh": (refresh_picks, "root label load", "floor"),
    "query": (run_query, "name data_dir dest", ""),
}

OPTIONS = {
    "floor": {
        "type": float,
        "default": DEFAULT_FLOOR,
        "help": "what a pick must exceed",
    },
    "seed": {"type": int, "help": "settle tied try picks by a repeatable lot"},
    "strict": {"action": "store_true", "help": "fail on input that can't be used"},
    "until": {
        "choices": file_run.STAGES,
        "default": "picks",
        "help": "the last stage to run",
    },
    "quarantine": {
        "dest": "bad_lines",
        "metavar": "FOLDER",
        "type": BadLines,
        "default": BadLines(strict=True),
        "help": "put malformed lines here instead of failing on them",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pairpick", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (job, positionals, options) in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for positional in positionals.split():
            subparser.add_argument(positional)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pairpick").setLevel(logging.INFO)
    args.pop("job")(build_session(), **args)
