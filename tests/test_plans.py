"""Plan checks: no Python UDFs, a broadcast KEV join, filters pushed to the scan."""

from __future__ import annotations

from vulnspark.operators.documents import current_versions, dedupe_by_id, version_keys
from vulnspark.plans import published, records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_has_no_python_udf_and_broadcasts_kev(spark, small_dir):
    plan = _plan(records.catalog_rows(spark, small_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_flagship_pushes_filters_and_prunes_columns(spark, small_dir):
    df = published.exploited_critical_report(spark, small_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(cisa_kev), EqualTo(cisa_kev,1)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "title" not in scan and "cpes" not in scan


def test_versions_are_chosen_without_shuffling_documents(spark, small_dir):
    # With as many partitions as cores the scan is not spread, so the only exchange is that of the choice.
    scanned = records.scanned_record_files(spark, small_dir)
    plan = version_keys(scanned)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate [cve_id"):]
    inner = below[below.index("\n", below.rindex("Aggregate [cve_id")):].splitlines()[1]
    assert "Project" in inner and "body" not in inner


def test_versions_equal_those_chosen_with_their_documents(spark):
    # Made-up versions: repeats, ties that only the document decides, and missing times and states.
    rows = [("CVE-1", "a", 1, "PUBLISHED", "x"), ("CVE-1", "a", 1, "PUBLISHED", "x"), ("CVE-1", "b", None, "REJECTED", "z"),
            ("CVE-2", "a", 2, "PUBLISHED", "y"), ("CVE-2", "a", 2, "REJECTED", "x"), ("CVE-2", "a", 1, "RESERVED", "z"),
            ("CVE-3", "a", 2, None, "b"), ("CVE-3", "a", 2, "PUBLISHED", "a"), ("CVE-4", "a", None, None, "b"),
            (None, "a", 1, "PUBLISHED", "x")]
    scanned = spark.createDataFrame([(*row, True) for row in rows] + [("CVE-5", "a", 1, "PUBLISHED", "x", False)],
                                    "cve_id string, file_path string, landed_at long, state string, body string, valid boolean")
    chosen, expected = current_versions(scanned), dedupe_by_id(scanned).drop("body")
    assert chosen.columns == expected.columns
    assert sorted(map(str, chosen.collect())) == sorted(map(str, expected.collect()))
