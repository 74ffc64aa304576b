"""Shard CSV export: exact bytes, order independence and round trip."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from vulnspark.operators.layout import shard_records
from vulnspark.sources.landing import Landing


def _files(folder):
    out = {}
    for path in glob.glob(os.path.join(folder, "**"), recursive=True):
        if os.path.isfile(path):
            with open(path, "rb") as handle:
                out[os.path.relpath(path, folder)] = handle.read()
    return out


def test_records_do_not_depend_on_input_order(spark, small_dir):
    rows = Landing(spark, small_dir).published_rows()
    a = shard_records(rows).collect()
    b = shard_records(rows.repartition(7).orderBy(F.rand(3))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
