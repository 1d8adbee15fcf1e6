import pytest

from stockloom.cli import JOBS, main
from stockloom.plans.dashboard.sql import STORE_PERFORMANCE
from tests.support import assert_matches_sql


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    )
    assert set(descriptions) == set(JOBS)


def test_reports_run_on_loaded_warehouse(
    spark, session_names, awkward_dir, warehouse, tmp_path, capsys
):
    output_dir = str(tmp_path / "out")
    tables = ["fact_sales", "dim_store", "dim_product", "dim_category"]
    main(["setup", "--warehouse", warehouse.root])
    main(["load", *tables, "--data", awkward_dir, "--warehouse", warehouse.root])
    main(["run", "store_performance", "--data", warehouse.root, "--out", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), awkward_dir, STORE_PERFORMANCE)

    main(["sql", "SELECT max(store_name) FROM {dim_store}", "--data", warehouse.root])
    assert "Pop-up" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(
            [
                "load",
                "dim_store",
                "--mode",
                "fail",
                "--data",
                awkward_dir,
                "--warehouse",
                warehouse.root,
            ]
        )


def test_user_errors_exit_with_clear_message(spark, awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="Table fact_sales is not in"):
        main(["run", "revenue_mom", "--data", str(tmp_path)])
    with pytest.raises(SystemExit, match="takes no --warehouse"):
        main(
            ["run", "revenue_mom", "--data", awkward_dir, "--warehouse", str(tmp_path)]
        )
