"""Reading landed files from disk gives the same rows as the landed tables.

The record and feed documents written here are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

from vulnspark.operators import changes, documents
from vulnspark.sources.feed import batches_from_files, scan_change_feed
from vulnspark.sources.records import landed_from_folder, scan_records


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_record_tree_from_disk(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    record = {"cveMetadata": {"cveId": "CVE-2024-0100", "state": "PUBLISHED"}, "containers": {"cna": {}}}
    _write(os.path.join(root, "cves", "2024", "0xxx", "CVE-2024-0100.json"), json.dumps(record))
    _write(os.path.join(root, "cves", "2024", "0xxx", "CVE-2024-0101.json"), '{"cveMetadata": {"cveId"')
    _write(os.path.join(root, "cves", "2024", "0xxx", "CVE-2024-0100.json.bak"), json.dumps(record))
    _write(os.path.join(root, "cves", "deltaLog.json"), "[]")
    _write(os.path.join(root, "cves", "recent", "CVE-2024-0100.json"), json.dumps(record))
    scanned = scan_records(landed_from_folder(spark, os.path.join(root, "cves")))
    rows = {r["file_path"]: r for r in scanned.collect()}
    assert set(rows) == {"cves/2024/0xxx/CVE-2024-0100.json", "cves/2024/0xxx/CVE-2024-0101.json"}
    assert rows["cves/2024/0xxx/CVE-2024-0100.json"]["valid"] is True
    assert rows["cves/2024/0xxx/CVE-2024-0100.json"]["year_folder"] == 2024
    assert rows["cves/2024/0xxx/CVE-2024-0101.json"]["valid"] is False
    reasons = {r["reason"] for r in documents.quarantine_reasons(scanned).collect()}
    assert reasons == {"invalid_json"}


def test_feed_files_from_disk(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    item = {"cveId": "CVE-2024-0100", "githubLink": "https://example.invalid/0100",
            "cveOrgLink": "https://example.invalid/o/0100", "dateUpdated": "2026-06-25T00:00:00Z"}
    batches = [
        {"fetchTime": "2026-06-25T07:00:00.000Z", "numberOfChanges": 2,
         "new": [item, {"cveId": "", "githubLink": "x"}], "updated": [], "error": [{"reason": "timeout"}]},
        {"fetchTime": "2026-06-24T07:00:00.000Z", "numberOfChanges": 1, "new": None,
         "updated": [dict(item, cveId="CVE-2024-0102")], "error": []},
    ]
    _write(os.path.join(root, "2026-06-25.json"), json.dumps(batches))
    landed = batches_from_files(spark, root)
    assert landed.count() == 2
    items = scan_change_feed(landed).collect()
    assert sorted((r["cve_id"], r["list"], r["item_pos"]) for r in items) == \
        [("CVE-2024-0100", "new", 0), ("CVE-2024-0102", "updated", 0)]
    since = changes.changes_since(landed, "2026-06-24T07:00:00.000Z").collect()
    assert [r["cve_id"] for r in since] == ["CVE-2024-0100"]
    errors = changes.feed_errors(landed, None).collect()
    assert [(json.loads(r["error_item"]), r["occurrences"]) for r in errors] == [({"reason": "timeout"}, 1)]


def test_catalog_files_from_disk(spark):
    from vulnspark.sources.kev import entries_from_files, scan_kev_catalog
    root = tempfile.mkdtemp(prefix="kev-")
    catalog = {"catalogVersion": "2026.06.30", "dateReleased": "2026-06-30T12:00:00Z",
               "vulnerabilities": [{"cveID": "CVE-2024-0100", "dateAdded": "2026-06-01",
                                    "knownRansomwareCampaignUse": "Known", "cwes": ["CWE-79"]},
                                   {"cveID": "", "dateAdded": "2026-06-02"},
                                   {"cveID": "CVE-2024-0100", "dateAdded": "2026-06-03"}]}
    _write(os.path.join(root, "kev-2026.06.30.json"), json.dumps(catalog, indent=2))
    rows = scan_kev_catalog(entries_from_files(spark, root)).collect()
    assert [(r["cve_id"], r["date_added"], r["ransomware"], r["entry_pos"], r["catalog_date"]) for r in rows] == \
        [("CVE-2024-0100", "2026-06-03", "", 2, "2026-06-30T12:00:00Z")]


def test_description_cap(spark):
    from vulnspark.operators.flatten import flatten_documents
    # A made-up record with a long description.
    body = json.dumps({"cveMetadata": {"cveId": "CVE-2024-0200"},
                       "containers": {"cna": {"descriptions": [{"lang": "en", "value": "abcd efgh"}]}}})
    docs = spark.createDataFrame([("CVE-2024-0200", body)], "cve_id string, body string")
    assert flatten_documents(docs, max_desc_chars=5).first()["description_en"] == "abcd …"
    assert flatten_documents(docs).first()["description_en"] == "abcd efgh"
