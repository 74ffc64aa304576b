"""Hand-written record documents exercising the record rules' edge cases.

All records here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from vulnspark.operators import documents, flatten, kev
from vulnspark.operators.layout import export_text
from vulnspark.operators.parse import parse_header_sql
from vulnspark.sources.records import scan_records


def _record(cve_id="CVE-2024-0001", state="PUBLISHED", cna=None, adp=None, **meta):
    body = {"cveMetadata": {"cveId": cve_id, "state": state, "assignerShortName": "acme",
                            "datePublished": "2024-01-31T10:00:00.000Z",
                            "dateUpdated": "2025-10-21T00:00:00.000Z", **meta},
            "containers": {"cna": cna if cna is not None else {}}}
    if adp is not None:
        body["containers"]["adp"] = adp
    return body


def _rows(spark, bodies, files=None):
    data = []
    for n, body in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body)
        cve_id = files[n] if files else json.loads(text)["cveMetadata"]["cveId"]
        data.append((f"cves/2024/0xxx/{cve_id}.json", dt.datetime(2026, 6, 24, 6, 20, n), "clone", text))
    landed = spark.createDataFrame(data, "file_path string, landed_at timestamp, source string, body string")
    return documents.filter_published(documents.dedupe_by_id(scan_records(landed)))


def _flat(spark, bodies, catalog=None):
    flat = flatten.flatten_documents(_rows(spark, bodies))
    if catalog is not None:
        cat = spark.createDataFrame(catalog, "cve_id string, date_added string")
        flat = kev.enrich_kev(flat, cat)
    return {r["cve_id"]: r.asDict() for r in flat.collect()}


def cvss(version, score, vector="CVSS:3.1/AV:N"):
    return {"version": version, "baseScore": score, "vectorString": vector}


def test_score_precedence_and_spelling(spark):
    cna = {"metrics": [{"cvssV3_1": cvss("3.1", 5.0)}, {"cvssV4_0": {"baseScore": 10, "vectorString": " x "}},
                       {"cvssV4_0": cvss("4.0", 9.9)}]}
    cisa = {"providerMetadata": {"shortName": "CISA-ADP"}, "metrics": [{"cvssV3_1": cvss("3.1", 0)}]}
    only_cisa = _record("CVE-2024-0002", cna={}, adp=[{"providerMetadata": {"shortName": "other"},
                                                        "metrics": [{"cvssV4_0": cvss("4.0", 8.0)}]}, cisa])
    rows = _flat(spark, [_record(cna=cna, adp=[cisa]), only_cisa])
    first = rows["CVE-2024-0001"]
    # The first 4.0 block wins the tie; its missing version falls back to the key's.
    assert (first["cvss_version"], first["cvss_score_text"], first["cvss_base_score"],
            first["cvss_vector"], first["cvss_source"]) == ("4.0", "10", 10.0, "x", "cna")
    second = rows["CVE-2024-0002"]
    assert (second["cvss_score_text"], second["cvss_base_score"], second["cvss_source"]) == ("0", 0.0, "cisa-adp")


@pytest.mark.parametrize("part,column,value", [
    ({"descriptions": [3, {"lang": "en", "value": "one"}, None, {"lang": "en-GB", "value": "\ttwo "}]}, "description_en", "one two"),
    ({"affected": ["?", {"vendor": " n/a ", "product": "Kite"}, {"vendor": "Wind"}]}, "vendors", ["Wind"]),
    ({"problemTypes": [[], {"descriptions": ["?", {"cweId": "CWE-5"}, {"cweId": "CWE-5"}]}]}, "cwe_ids_all", ["CWE-5"]),
    ({"metrics": [True, {"cvssV3_0": {"baseScore": 3}}]}, "cvss_version", "3.0"),
])
def test_values_of_the_wrong_kind_are_passed_over(spark, part, column, value):
    assert _flat(spark, [_record(cna=part)])["CVE-2024-0001"][column] == value


def test_dates_and_kev(spark):
    same_day = _record("CVE-2024-0003", cna={"providerMetadata": {"dateUpdated": "2024-01-31"}})
    no_provider = _record("CVE-2024-0004", cna={})
    earlier = _record("CVE-2024-0005", cna={"providerMetadata": {"dateUpdated": "2023-05-01T00:00:00Z"}})
    rows = _flat(spark, [same_day, no_provider, earlier],
                 catalog=[("CVE-2024-0003", "2024-02-05T00:00:00"), ("CVE-2024-0004", None)])
    assert rows["CVE-2024-0003"]["date_updated"] is None
    assert rows["CVE-2024-0004"]["date_updated"] == dt.date(2025, 10, 21)
    assert rows["CVE-2024-0005"]["date_updated"] == dt.date(2023, 5, 1)
    assert (rows["CVE-2024-0003"]["cisa_kev"], rows["CVE-2024-0003"]["kev_date_added"]) == (True, dt.date(2024, 2, 5))
    assert (rows["CVE-2024-0004"]["cisa_kev"], rows["CVE-2024-0004"]["kev_date_added"]) == (True, None)
    assert rows["CVE-2024-0005"]["cisa_kev"] is False


def test_long_lists_stay_whole_in_rows_and_export(spark):
    names = [f"cpe:/a:kite:{n}" for n in range(120)]
    flat = kev.enrich_kev(flatten.flatten_documents(_rows(spark, [_record(cna={"affected": [{"cpes": names}]})])),
                          spark.createDataFrame([], "cve_id string, date_added string"))
    assert flat.first()["cpes"] == names
    assert export_text(flat).first()["cpes"] == " | ".join(names)


@pytest.mark.parametrize("body,reason", [
    ('{"cveMetadata": {"cveId": "CVE-2024-0009"', "invalid_json"),
    ('{"cveMetadata": {"cveId": "CVE-2024-0009"}} trailing', "invalid_json"),
    ('{"cveMetadata": {"cveId": "CVE-2024-0009"}} {"second": 1}', "invalid_json"),
    ('{"cveMetadata": {"cveId": 9}}', "missing_id"),
    ('{"cveMetadata": {"cveId": "CVE-2024-0010"}}', "id_mismatch"),
])
def test_quarantine_reasons(spark, body, reason):
    landed = spark.createDataFrame([("cves/2024/0xxx/CVE-2024-0009.json", dt.datetime(2026, 6, 24), "feed", body)],
                                   "file_path string, landed_at timestamp, source string, body string")
    got = [r["reason"] for r in documents.quarantine_reasons(scan_records(landed)).collect()]
    assert got == [reason]


def test_latest_valid_version_wins(spark):
    good = json.dumps(_record("CVE-2024-0011", state="PUBLISHED"))
    rejected = json.dumps(_record("CVE-2024-0011", state="REJECTED"))
    landed = spark.createDataFrame([
        ("cves/2024/0xxx/CVE-2024-0011.json", dt.datetime(2026, 6, 24), "clone", good),
        ("cves/2024/0xxx/CVE-2024-0011.json", dt.datetime(2026, 6, 25), "feed", good[:40]),
        ("cves/2024/0xxx/CVE-2024-0012.json", dt.datetime(2026, 6, 24), "clone",
         json.dumps(_record("CVE-2024-0012"))),
        ("cves/2024/0xxx/CVE-2024-0012.json", dt.datetime(2026, 6, 26), "feed",
         json.dumps(_record("CVE-2024-0012", state="REJECTED"))),
        ("cves/recent/CVE-2024-0013.json", dt.datetime(2026, 6, 26), "feed", rejected),
    ], "file_path string, landed_at timestamp, source string, body string")
    current = {r["cve_id"]: r for r in documents.dedupe_by_id(scan_records(landed)).collect()}
    assert set(current) == {"CVE-2024-0011", "CVE-2024-0012"}
    assert current["CVE-2024-0011"]["state"] == "PUBLISHED" and current["CVE-2024-0011"]["versions"] == 1
    assert current["CVE-2024-0012"]["state"] == "REJECTED" and current["CVE-2024-0012"]["versions"] == 2


def test_the_header_check_parses_a_body_once():
    assert parse_header_sql("body").count("concat('[', body, ']')") == 1
