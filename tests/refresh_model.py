"""A plain-Python model of the refresh rules: change capture, resolution, classification.

It reads the landing tables with pandas and applies the
rules record by record, to check the distributed implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

RECORD_FILE = re.compile(r"cves/\d+/(?:.+/)?CVE-[^/]*\.json")
WELL_FORMED = re.compile(r"CVE-[0-9]{4}-[0-9]+")


def iso_date(text):
    """The day of an ISO time as a date, or None."""
    try:
        return dt.date.fromisoformat(str(text).strip().split("T")[0])
    except ValueError:
        return None


def obj(value):
    return value if isinstance(value, dict) else {}


def parse(body):
    """The JSON object in a body, or None."""
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def update_date(record):
    """Latest day that the CNA or an ADP names, else the record's own; None if it is the publication day."""
    boxes = obj(record.get("containers"))
    adps = boxes.get("adp") if isinstance(boxes.get("adp"), list) else []
    named = [obj(obj(box).get("providerMetadata")) for box in (boxes.get("cna"), *adps)]
    days = [iso_date(n.get("dateUpdated")) for n in named if n.get("shortName") != "CVE"]
    meta = obj(record.get("cveMetadata"))
    latest = max((d for d in days if d), default=iso_date(meta.get("dateUpdated")))
    return None if latest == iso_date(meta.get("datePublished")) else latest


def band(cve_id):
    parts = cve_id.split("-")
    if len(parts) < 2 or not re.fullmatch(r"[0-9]+", parts[1]):
        return None
    year = int(parts[1])
    return "cve_2022_and_before" if year <= 2022 else "cve_2023_to_2025" if year <= 2025 else "cve_2026_to_now"


def reduce_snapshot(kev: pd.DataFrame, version) -> dict:
    snap = kev[(kev["catalog_version"] == version) & kev["cve_id"].notna() & (kev["cve_id"] != "")]
    out = {}
    for rec in snap.sort_values("entry_pos").itertuples():
        out[rec.cve_id] = (rec.date_added or "", rec.known_ransomware_campaign_use or "")
    return out


def refresh(base: str) -> dict:
    feed = pd.read_parquet(f"{base}/feed_batches.parquet")
    ledger = pd.read_parquet(f"{base}/run_ledger.parquet").sort_values("run_id")
    records = pd.read_parquet(f"{base}/cve_records.parquet")
    kev = pd.read_parquet(f"{base}/kev_entries.parquet")
    published = pd.read_parquet(f"{base}/published_rows.parquet")
    last = ledger.iloc[-1]
    cursor, previous = last["cursor_fetch_time"], last["kev_catalog_version"]
    after = pd.Timestamp(dt.datetime.fromisoformat(cursor.replace("Z", "+00:00"))) if cursor else None

    changed = {}
    for row in feed.itertuples():
        if not (row.fetch_time is None or cursor is None or row.fetch_time > cursor):
            continue
        for order, items in ((0, row.new_items), (1, row.updated_items)):
            for pos, item in enumerate(items if items is not None else []):
                if not item["cve_id"] or not item["github_link"]:
                    continue
                key = (pd.Timestamp(row.landed_at), row.feed_file, row.batch_pos, order, pos)
                entry = changed.setdefault(item["cve_id"], {"key": None, "last": None})
                if entry["key"] is None or key > entry["key"]:
                    entry["key"], entry["link"] = key, item["github_link"]
                if row.fetch_time is not None and (entry["last"] is None or row.fetch_time > entry["last"]):
                    entry["last"] = row.fetch_time

    candidates = {}
    for rec in records.itertuples():
        if not RECORD_FILE.match(rec.file_path):
            continue
        name = rec.file_path.rsplit("/", 1)[1][:-len(".json")]
        if name in changed and (after is None or pd.Timestamp(rec.landed_at) > after):
            candidates.setdefault(name, []).append(rec)

    latest_catalog = kev["catalog_version"].max()
    current = reduce_snapshot(kev, latest_catalog)
    keys = set(zip(published["cve_id"], published["shard"]))
    resolved, classified, docs = {}, {}, {}
    for cve_id in changed:
        cands = sorted(candidates.get(cve_id, []), key=lambda r: (pd.Timestamp(r.landed_at), r.file_path, r.body))
        good = []
        for rec in cands:
            doc = parse(rec.body)
            if doc is not None and obj(doc.get("cveMetadata")).get("cveId") == cve_id:
                good.append((rec, doc))
        if good:
            rec, doc = good[-1]
            state = obj(doc.get("cveMetadata")).get("state")
            resolved[cve_id] = ("resolved", pd.Timestamp(rec.landed_at), state if isinstance(state, str) else None)
            docs[cve_id] = doc
        elif not cands:
            resolved[cve_id] = ("missing", None, None)
        else:
            latest = cands[-1]
            status = "unparsable" if parse(latest.body) is None else "mismatch"
            resolved[cve_id] = (status, pd.Timestamp(latest.landed_at), None)
    for cve_id, doc in docs.items():
        shard = band(cve_id)
        if shard is None:
            continue
        present = (cve_id, shard) in keys
        state = resolved[cve_id][2]
        if state == "PUBLISHED":
            row = {"date_updated": update_date(doc)}
            classified[cve_id] = ("updated" if present else "added", row["date_updated"], shard)
        elif present:
            classified[cve_id] = ("removed", None, shard)

    prev = reduce_snapshot(kev, previous) if previous is not None else {}
    diff = {i for i in set(prev) | set(current) if prev.get(i) != current.get(i)}
    patches = {}
    old_rows = {(r.cve_id, r.shard): r for r in published.itertuples()}
    for cve_id in diff:
        if not WELL_FORMED.fullmatch(cve_id) or resolved.get(cve_id, ("",))[0] == "resolved":
            continue
        shard = band(cve_id)
        if (cve_id, shard) not in old_rows:
            continue
        entry = current.get(cve_id)
        patches[cve_id] = (entry is not None, iso_date(entry[0]) if entry else None,
                           iso_date(old_rows[(cve_id, shard)].date_updated), shard)
    unresolved = {i: (s[0], changed[i]["last"]) for i, s in resolved.items() if s[0] != "resolved"}
    return {"changed": changed, "resolved": resolved, "classified": classified, "patches": patches,
            "unresolved": unresolved}
