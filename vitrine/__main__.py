"""Command line: ``python -m vitrine run-all BASE_DIR [--out DIR]`` runs the whole batch
(read, clean, enrich, thirteen reports, CSV export); ``python -m vitrine report KEY BASE_DIR``
prints one report (A_gmv ... M_motivos_nota1)."""

from __future__ import annotations

import argparse

from vitrine.plans.jobs import export_reports
from vitrine.plans.reports import REPORTS
from vitrine.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vitrine")
    sub = parser.add_subparsers(dest="command", required=True)
    run_all = sub.add_parser("run-all", help="write all thirteen reports as CSV")
    run_all.add_argument("base_dir", help="folder with one <table>.parquet per raw table")
    run_all.add_argument("--out", help="output folder (default: under the work folder)")
    run_all.add_argument("--master", default="local[*]")
    report = sub.add_parser("report", help="print one report")
    report.add_argument("key", choices=[k for k, _ in REPORTS])
    report.add_argument("base_dir")
    report.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "run-all":
        export_reports(spark, args.base_dir, args.out).show(len(REPORTS), truncate=False)
    else:
        dict(REPORTS)[args.key](spark, args.base_dir).show(1000, truncate=False)


if __name__ == "__main__":
    main()
