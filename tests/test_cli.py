"""The command line runs a report and the whole export on the hand-worked tables."""

from tests.fixture_tables import write_fixture
from vitrine.__main__ import main


def test_report_command(spark, scratch, capsys):
    base = write_fixture(spark, scratch + "/fixture")
    main(["report", "E_recebiveis_longos", base])
    out = capsys.readouterr().out
    assert "200.0" in out and "16.67" in out


def test_run_all_command(spark, scratch, capsys):
    base = write_fixture(spark, scratch + "/fixture")
    main(["run-all", base, "--out", scratch + "/reports"])
    out = capsys.readouterr().out
    assert "M_motivos_nota1" in out and "true" in out
