import pytest

from holdfast.cli import main
from holdfast.plans.catalog import QUERIES


def test_list_prints_every_query_with_its_docstring(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(
        f"{name}(" in output and query.__doc__ in output
        for name, query in QUERIES.items()
    )


def test_run_passes_settings_to_query(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    settings = ["--set", 'costs={"offer_cost": 0}', "--set", "thresholds=[0.5]"]
    main(
        [
            "run",
            "threshold_costs",
            "--data",
            odd_dir,
            *settings,
            "--result",
            result_path,
        ]
    )
    rows = spark.read.parquet(result_path).collect()
    assert rows and all(
        row.threshold == 0.5 and row.net_savings == 500 * row.tp for row in rows
    )


def test_run_rejects_unknown_setting(odd_dir):
    with pytest.raises(SystemExit, match="no setting 'colour'"):
        main(["run", "rule_score", "--data", odd_dir, "--set", "colour=red"])
