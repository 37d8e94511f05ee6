"""End-to-end file pipeline that checkpoints every stage so an interrupted run can resume.

The output directory holds ``ratings`` and ``quarantine`` as tables, the five results
``histories``, ``matrix``, ``products``, ``scores`` and ``picks`` as text, and one completion
marker per stage in ``_receipts``. A marker is cleared before its stage starts. On success it
records the input fingerprint, the settings and the output size. Partial or corrupt output is
therefore never treated as complete, and a directory without a marker is not owned by this job.
"""

import logging
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.ratings import (
    materialize_aggregated_ratings,
    build_user_vectors,
)
from pairpick.operators.scoring import compute_partial_products, score_candidates
from pairpick.operators.selection import (
    DEFAULT_FLOOR,
    select_picks,
    select_recommendations,
)
from pairpick.sources import text_readers, text_writers
from pairpick.sources.filesystem import Location, validate_no_path_overlap
from pairpick.sources.scratch import materialize
from pairpick.sources.staging import stage_ratings
from pairpick.sources.text_formats import (
    parse_history_lines,
    parse_matrix_lines,
    parse_pick_lines,
    parse_score_lines,
)
from pairpick.sources.text_readers import BadLines

log = logging.getLogger(__name__)

STAGES = ("ratings", "histories", "matrix", "products", "scores", "picks")
QUARANTINE = "quarantine"
COMPLETION_MARKERS_DIR = "_receipts"


def run_files(
    spark: SparkSession,
    source: str,
    out: str,
    floor: float | None = DEFAULT_FLOOR,
    seed: int | None = None,
    strict: bool = False,
    until: str = STAGES[-1],
) -> list[str]:
    """Run the pipeline from rating files to picks, skipping stages completed for this input.

    Args:
        source: A file or directory of ``user,item,rating`` lines.
        out: The output directory. Only the job's own subdirectories are modified.
        floor: Threshold that a try pick's score and a buy-again pick's rating must exceed.
        seed: Seed for breaking try-pick ties pseudo-randomly instead of by smallest id.
        strict: Fail on an invalid line instead of quarantining it.
        until: The last stage to run.

    Returns:
        The names of the stages that were executed.
    """
    requested_stages = STAGES[: STAGES.index(until) + 1]
    validate_no_path_overlap(
        spark,
        [source],
        [f"{out}/{name}" for name in (*STAGES, QUARANTINE, COMPLETION_MARKERS_DIR)],
    )
    markers = {
        stage: Location(spark, f"{out}/{COMPLETION_MARKERS_DIR}/{stage}")
        for stage in requested_stages
    }
    for name, marker in {**markers, QUARANTINE: markers["ratings"]}.items():
        if not marker.exists() and Location(spark, f"{out}/{name}").count_entries():
            raise FileExistsError(
                f"{out}/{name} was not written by this job; it is left as it is"
            )

    fingerprint = source_fingerprint(spark, source)
    settings = {"ratings": f"strict={strict}", "picks": f"floor={floor} seed={seed}"}

    def build_marker_text(stage: str) -> str:
        output_size = Location(spark, f"{out}/{stage}").extent()
        return f"{output_size} from input {fingerprint} {settings.get(stage, '')}"

    run = _PipelineRun(spark, source, out, floor, seed, strict)
    executed_stages = []
    for stage, marker in markers.items():
        if marker.read_note() == build_marker_text(stage):
            log.info("stage %s is already finished", stage)
            continue
        log.info("running stage %s", stage)
        marker.write_note("")
        run.steps[stage](f"{out}/{stage}")
        marker.write_note(build_marker_text(stage))
        executed_stages.append(stage)
    return executed_stages


def source_fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the source files' paths, sizes and modification times without reading their content."""
    files = spark.read.load(source, format="binaryFile", recursiveFileLookup=True)
    digest = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files.selectExpr(f"concat_ws('-', count(*), sum(length), {digest})").first()[
        0
    ]


class _PipelineRun:
    """Stage implementations and shared state for one pipeline run.

    Stages pass results downstream as typed DataFrames. Text output is only parsed again when an
    earlier run completed the stage, so the products, by far the largest result, are never read
    back.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        out: str,
        floor: float | None,
        seed: int | None,
        strict: bool,
    ):
        self._spark = spark
        self._source = source
        self._out = out
        self._floor = floor
        self._seed = seed
        self._strict = strict
        self._candidates: DataFrame | None = None
        self.steps = {
            "ratings": self._stage_ratings,
            "histories": self._save_histories,
            "matrix": self._save_matrix,
            "products": self._save_products,
            "scores": self._save_scores,
            "picks": self._save_picks,
        }

    @cached_property
    def _ratings(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._out}/ratings")

    @cached_property
    def _tally(self) -> DataFrame:
        return materialize_aggregated_ratings(self._ratings)

    @cached_property
    def _matrix(self) -> DataFrame:
        return materialize(
            text_readers.read_cooccurrence(self._spark, f"{self._out}/matrix")
        )

    def _stage_ratings(self, dest: str) -> None:
        bad_lines = BadLines(f"{self._out}/{QUARANTINE}", self._strict)
        self._ratings = stage_ratings(
            self._spark, self._source, dest, bad_lines, allow_colons=False
        )

    def _save_histories(self, dest: str) -> None:
        text_writers.write_user_vectors(build_user_vectors(self._ratings), dest)

    def _save_matrix(self, dest: str) -> None:
        self._matrix = materialize(count_pairs(self._tally), compression="zstd")
        text_writers.write_cooccurrence(self._matrix, dest)

    def _save_products(self, dest: str) -> None:
        text_writers.write_scores(
            compute_partial_products(self._matrix, self._tally), dest, ordered=False
        )

    def _save_scores(self, dest: str) -> None:
        candidates = score_candidates(self._matrix, self._tally)
        self._candidates = materialize(candidates, compression="zstd")
        text_writers.write_scores(self._candidates, dest)

    def _save_picks(self, dest: str) -> None:
        if self._candidates is None:
            scores = text_readers.read_scores(self._spark, f"{self._out}/scores")
            picks = select_recommendations(
                scores, self._ratings, self._floor, self._seed
            )
        else:
            picks = select_picks(self._candidates, self._floor, self._seed)
        text_writers.write_recommendations(materialize(picks), dest)


def summarize_run(spark: SparkSession, out: str) -> DataFrame:
    """Return ``stage, n_lines, total`` for the five text outputs, computed from their files.

    ``total`` sums the ratings, counts, products or scores; for picks it counts the non-null ones.
    In a correct run, products and scores have the same total.
    """
    formats = {
        "histories": (parse_history_lines, "reduce(items.rating, 0d, (a, b) -> a + b)"),
        "matrix": (parse_matrix_lines, "cnt"),
        "products": (parse_score_lines, "score"),
        "scores": (parse_score_lines, "score"),
        "picks": (
            parse_pick_lines,
            "nvl2(try_item, 1, 0) + nvl2(buy_again_item, 1, 0)",
        ),
    }
    summaries = [
        parse(text_readers.read_lines(spark, f"{out}/{stage}")).selectExpr(
            f"'{stage}' AS stage",
            "count(*) AS n_lines",
            f"nvl(sum(double({value_expr})), 0) AS total",
        )
        for stage, (parse, value_expr) in formats.items()
    ]
    return reduce(DataFrame.union, summaries)
