import pandas as pd
import pytest

from tickerloom import cli


def test_options_configure_study(spark, odd_market, tmp_path):
    options = ["--start", "2023-01-02", "--end", "2023-01-08", "--weekend", "5", "6"]
    cli.main(
        [
            "trading_calendar",
            odd_market,
            *options,
            "--to-csv",
            str(tmp_path / "calendar"),
        ]
    )
    calendar = pd.concat(map(pd.read_csv, tmp_path.glob("calendar/*.csv"))).sort_values(
        "date"
    )
    assert list(calendar["is_session"]) == [True] * 5 + [False] * 2


def test_options_configure_trading_rules(spark, odd_market, tmp_path):
    options = ["--starting-cash", "5000", "--close-at-end", "--fee-percents", "0"]
    cli.main(
        [
            "fee_sensitivity",
            odd_market,
            *options,
            "--to-parquet",
            str(tmp_path / "fees"),
        ]
    )
    result = pd.read_parquet(tmp_path / "fees").set_index("ticker")
    assert (result.loc["never", "final_value"], result.loc["always", "fills"]) == (
        5000,
        2,
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["read_universes", str(tmp_path)])
    assert "the input table 'universes' is missing" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())
