"""Tests for the command-line interface."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from touchline import cli


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help() and "--save" in capsys.readouterr().out


def test_options_are_parsed_using_type_annotations():
    def parse(*args: str):
        return cli.build_parser().parse_args([args[0], "raw", *args[1:]])

    assert parse("league_flows", "--horizons", "2", "4").horizons == [2, 4]
    assert parse("kmeans_warm_start", "--centres", "[[0, 1]]").centres == [[0, 1]]
    assert parse("player_tiers", "--tolerance", "1e-3").tolerance == 0.001
    assert parse("player_tiers", "--conf", "a=b=c").conf == [("a", "b=c")]
    predict_args = parse("predict_transfers", "--feature-end", "2024", "--scale-on-all")
    assert (predict_args.feature_end, predict_args.scale_on_all, predict_args.k) == (
        2024,
        True,
        3,
    )


def test_result_is_printed_or_saved_as_pivot_table(spark, small, tmp_path, capsys):
    cli.main(["agent_club_top_pairs", small, "--n", "2"])
    assert capsys.readouterr().out.count("|\n") == 3

    command = [
        "teammate_top_countries_matrix",
        small,
        "--n",
        "4",
        "--save",
        f"{tmp_path}/matrix",
    ]
    cli.main([*command, "--pivot", "row_country", "col_country", "n"])
    matrix = pd.read_parquet(tmp_path / "matrix").set_index("row_country").sort_index()
    assert matrix.shape == (4, 4) and (matrix.to_numpy() == matrix.to_numpy().T).all()
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


def test_missing_table_exits_with_clear_error_message(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="league_flows: table transfer_history not found"
    ):
        cli.main(["league_flows", str(tmp_path)])
