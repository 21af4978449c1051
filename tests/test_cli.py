"""Test the CLI against an isolated store."""

import pytest

from seatsweep.cli import PASSWORD_ENV_VAR, main
from seatsweep.sources.store import Store
from tests.builders import values

AS_OF = ["--as-of", "2024-06-30"]


def test_audit_loads_data_flags_subscriptions_and_writes_reports(
    spark, sample, tmp_path, capsys
):
    store_path, reports_path, result_path = (
        str(tmp_path / name) for name in ("store", "reports", "result")
    )
    main(
        [
            "audit",
            store_path,
            "--source",
            sample.root,
            "--checks",
            "skip",
            "--output",
            reports_path,
            *AS_OF,
        ]
    )
    assert "66520.00" in capsys.readouterr().out
    report_texts = [
        path.read_text(encoding="utf-8") for path in tmp_path.glob("reports/*/part-*")
    ]
    assert "[Sub #13 ] Natter           team=4  cost=₹12654.00\n" in "".join(
        report_texts
    )

    main(["query", "spend_summary", store_path, "--output", result_path])
    assert values(spark.read.parquet(result_path)) == [("158264.00", "53074.00")]


def test_flag_command_uses_given_threshold(spark, store, capsys):
    main(["flag", store.root, "--idle-days", "61", *AS_OF])
    main(["reset", store.root, "--from-status", "UNDER_REVIEW"])
    assert capsys.readouterr().out == "2 flagged\n3 reset\n"
    main(["truncate", store.root])
    assert Store(spark, store.root).teams.isEmpty()


def test_invalid_store_path_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no table 'subscriptions'"):
        main(["flag", str(tmp_path)])


def test_database_audit_requires_password(edge, monkeypatch):
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="password"):
        # The JDBC URL and username are dummy values for this test.
        main(["audit-database", edge.root, "jdbc:derby:memory:none", "someone"])


def test_list_queries_describes_every_query(capsys):
    main(["list-queries"])
    lines = capsys.readouterr().out.splitlines()
    assert (
        "spend_summary: The monthly bill, and how much of it is under review." in lines
    )
    assert all(line.endswith(".") for line in lines)
