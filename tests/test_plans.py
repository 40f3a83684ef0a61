"""Physical plans keep filters and column pruning at the Parquet scan."""

from __future__ import annotations

from tableguard.plans import jobs


def scan_lines(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_listing_filter_reaches_the_scan(spark, sf_dir):
    scans = scan_lines(jobs.latest_listing(spark, sf_dir))
    assert scans and all("Not(EqualTo(is_temporary,true))" in s for s in scans)


def test_script_summary_reads_only_needed_columns(spark, sf_dir):
    scans = [s for s in scan_lines(jobs.approval_gate(spark, sf_dir)) if "migration_files" in s]
    assert scans and all("path:" not in s and "size_bytes" not in s for s in scans)
