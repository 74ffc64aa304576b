"""Record periods and product exposure against plain versions of the same rules, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import re

from vulnspark.operators.exposure import inventory_exposure
from vulnspark.operators.history import content_as_of, record_history
from vulnspark.plans import records
from vulnspark.sources.records import scan_records


def _body(cve_id: str, title: str, state: str = "PUBLISHED") -> str:
    return json.dumps({"cveMetadata": {"cveId": cve_id, "state": state}, "containers": {"cna": {"title": title}}})


def _landed(spark, rows):
    return spark.createDataFrame([(f"cves/2024/1xxx/{name}.json", dt.datetime(2026, 1, day), "feed", body)
                                  for name, day, body in rows], "file_path string, landed_at timestamp, source string, body string")


def test_periods_follow_the_content(spark):
    a, b = "CVE-2024-1001", "CVE-2024-1002"
    rows = [(a, 1, _body(a, "one")), (a, 2, _body(a, "one")), (a, 3, _body(a, "two")), (a, 3, _body(a, "two")),
            (a, 4, _body(a, "one")), (a, 5, _body(a, "x", "REJECTED")), (a, 6, _body(a, "y", "REJECTED")),
            (a, 7, '{"cut off'), (b, 2, _body(b, "z")), (b, 2, _body(b, "a")), ("README", 1, "text")]
    found = record_history(scan_records(_landed(spark, rows))).orderBy("cve_id", "version").collect()
    assert [(r.cve_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.state, r.title) for r in found] == [
        (a, 1, 1, 3, "PUBLISHED", "one"), (a, 2, 3, 4, "PUBLISHED", "two"), (a, 3, 4, 5, "PUBLISHED", "one"),
        (a, 4, 5, None, "REJECTED", None), (b, 1, 2, None, "PUBLISHED", "z")]


def test_open_periods_hold_the_current_catalog(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        periods = records.record_periods(spark, folder).cache()
        content = [c for c in periods.columns if c not in ("version", "valid_from", "valid_to", "state")]
        current = periods.where("valid_to is null and state = 'PUBLISHED'").select(*content)
        expected = records.catalog_rows(spark, folder).select(*content)
        assert current.exceptAll(expected).count() == expected.exceptAll(current).count() == 0
        history = {}
        for r in periods.select("cve_id", "version", "valid_from", "valid_to").orderBy("cve_id", "version").collect():
            history.setdefault(r.cve_id, []).append(r)
        for periods_of_id in history.values():
            assert [r.version for r in periods_of_id] == list(range(1, len(periods_of_id) + 1))
            assert all(x.valid_to == y.valid_from for x, y in itertools.pairwise(periods_of_id))
            assert periods_of_id[-1].valid_to is None
        latest = periods.agg({"valid_from": "max"}).first()[0]
        assert content_as_of(periods, latest).count() == len(history)


def _fields(cpe):
    return [f.lower() for f in re.split(r"(?<!\\):", cpe)]


def _concerns(listed: str, installed: str) -> bool:
    x, y = _fields(listed)[2:5], _fields(installed)[2:5]
    return listed == installed or (len(x) == 3 and "" not in x and x == y)


def _same_version(listed: str, installed: str) -> bool:
    x, y = _fields(listed), _fields(installed)
    return listed == installed or (_concerns(listed, installed) and (x[5:6] == ["*"] or x[5:6] == y[5:6]))


def test_exposure_equals_a_comparison_of_all_pairs(spark):
    cpes = [r"cpe:2.3:a:ac\:me:tool:1.0:*", r"cpe:2.3:a:AC\:ME:Tool:1.0:x", r"cpe:2.3:a:ac\:me:tool:*:*", r"cpe:2.3:a:ac:me:tool:1.0",
            r"cpe:2.3:a:ac\:me:tool:2.0:*", "cpe:2.3:o:sys:os:-:*", "cpe:2.3:o:sys:os", "cpe:2.3:o:sys", "cpe:2.3:a::x:1", "odd", "cpe:2.3:a:b:c:9"]
    rows = [("cve_2023_to_2025", f"CVE-2024-{i}", " | ".join(c), "1" if i % 3 == 0 else "0", "" if i % 4 == 0 else str(i % 10))
            for i, c in enumerate(itertools.chain(itertools.combinations(cpes[:-1], 1), itertools.combinations(cpes[:-1], 2)))]
    rows.append(("cve_2022_and_before", "CVE-2024-1", cpes[0], "1", "10"))
    due = {f"CVE-2024-{i}": dt.date(2026, 1, 1 + i % 28) for i in range(0, 50, 5)}
    found = inventory_exposure(
        spark.createDataFrame([(h, c) for h in range(3) for c in cpes], "host long, cpe string"),
        spark.createDataFrame(rows, "shard string, cve_id string, cpes string, cisa_kev string, cvss_base_score string"),
        spark.createDataFrame(list(due.items()), "cve_id string, due_date date")).collect()
    assert len(found) == 3 * len(cpes)
    for r in found:
        own = [x for x in rows[:-1] if any(_concerns(c, r.cpe) for c in x[2].split(" | "))]
        assert (r.records, r.same_version, r.kev_records, r.max_score, r.next_due) == (
            len(own), sum(any(_same_version(c, r.cpe) for c in x[2].split(" | ")) for x in own), sum(x[3] == "1" for x in own),
            max((float(x[4]) for x in own if x[4]), default=None), min((due[x[1]] for x in own if x[1] in due), default=None)), r.cpe
