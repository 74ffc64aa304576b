"""Whole catalog rows of hand-written documents, column by column."""

from __future__ import annotations

import datetime as dt
import json

from vulnspark.operators import flatten, kev

# Made up for the test: one record that uses every column, and one with next to nothing.
FULL = {
    "cveMetadata": {"cveId": "CVE-2023-700", "state": "PUBLISHED", "assignerShortName": "harbor",
                    "datePublished": "2023-03-04T05:06:07Z", "dateUpdated": "2023-03-05"},
    "containers": {
        "cna": {"providerMetadata": {"shortName": "harbor", "dateUpdated": "2023-06-01T00:00:00Z"},
                "title": "Gate left open", "descriptions": [{"lang": "de", "value": "Tor"}, {"lang": "en", "value": "A gate."}],
                "metrics": [{"cvssV2_0": {"version": "2.0", "baseScore": 9.0, "vectorString": "AV:L"}},
                            {"cvssV3_1": {"version": " ", "baseScore": 4.2, "vectorString": "CVSS:3.1/AV:P"}}],
                "problemTypes": [{"descriptions": [{"cweId": "CWE-284"}]}],
                "affected": [{"vendor": "Harbor", "product": "Gate", "cpes": ["cpe:/h:gate"]}]},
        "adp": [{"providerMetadata": {"shortName": "CISA-ADP", "dateUpdated": "2023-05-01"},
                 "metrics": [{"other": {"type": "ssvc", "content": {"options": [
                     {"Exploitation": "poc"}, {"Automatable": "no"}, {"Technical Impact": "partial"}]}}}]}]}}
BARE = {"cveMetadata": {"cveId": "CVE-2020-8", "state": "PUBLISHED"}, "containers": {}}


def test_every_column_of_a_full_and_a_bare_record(spark):
    docs = spark.createDataFrame([(d["cveMetadata"]["cveId"], json.dumps(d)) for d in (FULL, BARE)],
                                 "cve_id string, body string")
    catalog = spark.createDataFrame([("CVE-2023-700", "2023-07-08")], "cve_id string, date_added string")
    rows = {r["cve_id"]: r.asDict() for r in kev.enrich_kev(flatten.flatten_documents(docs), catalog).collect()}
    expected = {
        "assigner_short_name": "harbor", "date_published": dt.date(2023, 3, 4), "date_updated": dt.date(2023, 6, 1),
        "title": "Gate left open", "description_en": "A gate.", "cvss_version": "3.1", "cvss_base_score": 4.2,
        "cvss_score_text": "4.2", "cvss_vector": "CVSS:3.1/AV:P", "cvss_source": "cna", "cwe_ids_all": ["CWE-284"],
        "cisa_kev": True, "kev_date_added": dt.date(2023, 7, 8), "ssvc_exploitation": "poc", "ssvc_automatable": "no",
        "ssvc_technical_impact": "partial", "vendors": ["Harbor"], "products": ["Gate"], "cpes": ["cpe:/h:gate"]}
    assert {c: rows["CVE-2023-700"][c] for c in expected} == expected
    bare = {c: v for c, v in rows["CVE-2020-8"].items() if c != "cve_id" and v not in (None, [], False)}
    assert bare == {}
