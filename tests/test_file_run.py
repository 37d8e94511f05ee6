import pytest

from pairpick.plans import file_stages
from pairpick.plans.file_run import STAGES, run_files, summarize_run
from pairpick.sources import text_writers
from pairpick.sources.text_readers import MalformedLineError
from tests.support import assert_rows_equal, read_output_lines, write_lines

LINES = """1,101,5.0 1,102,4.5 1,103,3.5  2,101,3.0 2,102,4.0 2,104,4.0  3,101,2.0 3,103,5.0
    3,105,1.5  4,101,4.0 4,102,1.0 4,103,2.5 4,104,4.5  5,100,3.0 5,104,3.0  10,107,2.0""".split()
# Synthetic invalid input: a header row, and an item ID the text output formats cannot represent.
INVALID_LINES = ["user,item,rating", "6,set:1,5.0"]
EXPECTED_PICKS = [
    "1\tT:104, BA:101",
    "10\tT:, BA:107",
    "2\tT:103, BA:102",
    "3\tT:102, BA:103",
    "4\tT:105, BA:104",
    "5\tT:101, BA:104",
]
OUTPUT_STAGES = STAGES[1:]


def read_stage_outputs(output_dir) -> dict[str, list[str]]:
    return {
        stage: sorted(read_output_lines(output_dir / stage)) for stage in OUTPUT_STAGES
    }


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline uninterrupted and return its output directory, which also holds the input."""
    output_dir = tmp_path_factory.mktemp("run")
    write_lines(output_dir, INVALID_LINES + LINES, "upload.csv")
    assert run_files(spark, str(output_dir / "upload.csv"), str(output_dir)) == list(
        STAGES
    )
    return output_dir


def test_run_writes_every_stage(spark, finished):
    assert read_output_lines(finished / "picks") == EXPECTED_PICKS
    assert read_output_lines(finished / "histories")[0] == "1\t101:5.0,102:4.5,103:3.5"
    assert "101:102\t3" in read_output_lines(finished / "matrix")
    assert "1:101\t13.5" in read_output_lines(finished / "products")
    assert "1:101\t44.0" in read_output_lines(finished / "scores")
    quarantine_df = spark.read.parquet(str(finished / "quarantine"))
    assert_rows_equal(quarantine_df.select("line"), [(line,) for line in INVALID_LINES])
    assert_rows_equal(
        summarize_run(spark, str(finished)),
        [
            ("histories", 6, 52.5),
            ("matrix", 25, 48.0),
            ("products", 68, 503.0),
            ("scores", 28, 503.0),
            ("picks", 6, 11.0),
        ],
    )


def test_rerun_skips_completed_stages(spark, finished):
    assert run_files(spark, str(finished / "upload.csv"), str(finished)) == []
    assert read_output_lines(finished / "picks") == EXPECTED_PICKS


def test_running_stages_individually_matches_full_run(spark, finished, tmp_path):
    input_path = write_lines(tmp_path / "in", LINES)
    histories_path, matrix_path, products_path, scores_path, picks_path = (
        str(tmp_path / stage) for stage in OUTPUT_STAGES
    )
    file_stages.build_history_files(spark, input_path, histories_path)
    file_stages.build_cooccurrence_files(spark, histories_path, matrix_path)
    file_stages.build_product_files(spark, matrix_path, input_path, products_path)
    file_stages.build_score_files(spark, products_path, scores_path)
    file_stages.build_recommendation_files(spark, scores_path, input_path, picks_path)
    assert read_stage_outputs(tmp_path) == read_stage_outputs(finished)


def test_run_resumes_after_failure_and_detects_corruption_and_config_or_input_changes(
    spark, finished, tmp_path, monkeypatch
):
    input_path = write_lines(tmp_path / "in", LINES)
    output_dir = tmp_path / "out"

    def fail_after_partial_write(*args, **kwargs):
        write_lines(output_dir / "products", ["1:101\t999.0", "1:1"], "part-torn")
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(text_writers, "write_scores", fail_after_partial_write)
        with pytest.raises(OSError, match="disk full"):
            run_files(spark, input_path, str(output_dir))
    assert run_files(spark, input_path, str(output_dir)) == [
        "products",
        "scores",
        "picks",
    ]
    assert read_stage_outputs(output_dir) == read_stage_outputs(finished)

    max((output_dir / "matrix").glob("part-*")).write_text("")
    assert run_files(spark, input_path, str(output_dir)) == ["matrix"]
    assert read_stage_outputs(output_dir) == read_stage_outputs(finished)

    assert run_files(spark, input_path, str(output_dir), floor=21.0) == ["picks"]
    assert read_output_lines(output_dir / "picks")[:3] == [
        "1\tT:104, BA:",
        "10\tT:, BA:",
        "2\tT:, BA:",
    ]

    write_lines(tmp_path / "in", ["7,x,1"])
    assert run_files(spark, input_path, str(output_dir)) == list(STAGES)
    assert read_output_lines(output_dir / "picks") == ["7\tT:, BA:x"]


def test_strict_mode_fails_before_writing_results(spark, tmp_path):
    input_path = write_lines(tmp_path / "in", [*LINES, INVALID_LINES[1]])
    with pytest.raises(MalformedLineError, match="colon_in_item.*6,set:1,5.0"):
        run_files(spark, input_path, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out" / "ratings").exists()


@pytest.mark.parametrize(
    "source", ["out/matrix/in", "out/../out/matrix/*/*.txt", "out", "."]
)
def test_rejects_source_path_overlapping_output(spark, tmp_path, source):
    write_lines(tmp_path / "out" / "matrix" / "in", LINES)
    with pytest.raises(ValueError, match="overlaps"):
        run_files(spark, f"{tmp_path}/{source}", f"file:{tmp_path}/out/")
    assert read_output_lines(tmp_path / "out" / "matrix" / "in") == LINES


def test_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    write_lines(tmp_path / "out" / "scores", ["someone else's"])
    with pytest.raises(FileExistsError, match="scores"):
        run_files(spark, write_lines(tmp_path / "in", LINES), str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out" / "scores") == ["someone else's"]
