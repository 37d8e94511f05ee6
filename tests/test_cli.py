import inspect

import pytest

from pairpick.cli import COMMANDS, build_parser, main
from tests import brute_force
from tests.support import assert_rows_equal, read_output_lines, write_lines


@pytest.mark.parametrize("command", COMMANDS)
def test_command_arguments_match_job_signature(command):
    args = vars(build_parser().parse_args([command, *COMMANDS[command][1].split()]))
    inspect.signature(args.pop("job")).bind("spark", **args)


def test_stage_command_quarantines_malformed_lines(spark, tmp_path):
    input_path = write_lines(
        tmp_path / "in", ["1:a\t2.0", "01:a,3", "a made-up broken line"]
    )
    main(
        [
            "scores",
            input_path,
            str(tmp_path / "out"),
            "--quarantine",
            str(tmp_path / "bad"),
        ]
    )
    assert read_output_lines(tmp_path / "out") == ["1:a\t5.0"]
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_query_command_runs_named_job_on_data_directory(
    spark, tmp_path, shop, shop_rows
):
    shop.write.parquet(str(tmp_path / "ratings.parquet"))
    main(["query", "recommend", str(tmp_path), str(tmp_path / "out")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), brute_force.picks(shop_rows)
    )
