"""Sketches, product families and learned estimates meet their accuracy promises."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vulnspark.functions.lists import unpack
from vulnspark.operators.analytics import current_rows
from vulnspark.operators.models import with_holdout
from vulnspark.plans import published
from vulnspark.sources.landing import Landing


def _current(spark, base):
    return current_rows(Landing(spark, base).published_rows()).toPandas()


def _split(cell):
    return [x for x in (cell or "").split(" | ") if x]


def test_distinct_cpes_within_bounds(spark, small_dir):
    cur = _current(spark, small_dir)
    exact = {}
    for rec in cur.itertuples():
        cpes = {c for c in _split(rec.cpes) if not c.startswith("…(+")}
        for vendor in set(_split(rec.vendors)):
            exact.setdefault(vendor, set()).update(cpes)
    got = {r["vendor"]: r["approx_cpes"] for r in published.vendor_cpe_estimates(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for vendor, cpes in exact.items():
        n = len(cpes)
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[vendor] - n) <= allowed, (vendor, got[vendor], n)


def test_score_quantiles_within_rank_bounds(spark, small_dir):
    cur = _current(spark, small_dir)
    cur["year"] = cur["cve_id"].str.split("-").str[1]
    cur["score"] = pd.to_numeric(cur["cvss_base_score"], errors="coerce")
    got = {r["id_year"]: r for r in published.score_quantiles_by_year(spark, small_dir).collect()}
    for year, group in cur[cur["year"].str.fullmatch(r"[0-9]+") & cur["score"].notna()].groupby("year"):
        scores = sorted(group["score"])
        row = got[int(year)]
        assert row["scored"] == len(scores)
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            tolerance = max(1, 0.01 * len(scores))
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks and min(abs(r - q * len(scores)) for r in ranks) <= tolerance + 1


def test_families_match_union_find(spark, odd_dir):
    cur = _current(spark, odd_dir)
    parent = {c: c for c in cur["cve_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for rec in cur.itertuples():
        for cpe in {c for c in _split(rec.cpes) if not c.startswith("…(+")}:
            if cpe in owner:
                parent[find(rec.cve_id)] = find(owner[cpe])
            else:
                owner[cpe] = rec.cve_id
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    got = {r["cve_id"]: (r["family"], r["family_size"]) for r in published.product_families(spark, odd_dir).collect()}
    for members in groups.values():
        families = {got[m][0] for m in members}
        assert len(families) == 1 and got[members[0]][1] == len(members)
        assert families.pop() in members


def test_models_meet_quality_bars(spark, small_dir):
    rows = Landing(spark, small_dir).published_rows()
    cur = with_holdout(current_rows(rows).select(
        "cve_id", "cisa_kev", F.get(unpack(F.col("cwe_ids_all")), 0).alias("cwe")))
    kev = published.kev_likelihood_scores(spark, small_dir)
    held = kev.join(cur, "cve_id").where("holdout").select(
        F.col("probability").alias("rawPrediction"), (F.col("cisa_kev") == "1").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held) >= 0.6
    assert kev.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    cwe = published.suggested_weaknesses(spark, small_dir).join(cur, "cve_id").where("holdout AND cwe IS NOT NULL")
    assert cwe.where("predicted_cwe = cwe").count() >= 0.8 * cwe.count()
    imputed = published.imputed_scores(spark, small_dir)
    assert imputed.where((F.col("predicted_score") < 0) | (F.col("predicted_score") > 10)).count() == 0
    assert not math.isnan(imputed.agg(F.avg("predicted_score")).first()[0])
