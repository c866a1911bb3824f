"""The command-line load and report handlers."""

from __future__ import annotations

import argparse
import os

from silverloom.__main__ import _load, _report
from silverloom.plans.reports import REPORTS
from silverloom.schema import LIVE_TABLES, SILVER
from silverloom.sources.catalog import read_live_layer
from silverloom.sources.layers import current_run_id, publish_validated


def test_load_refuses_a_faulty_export(spark, small_dir, scratch):
    args = argparse.Namespace(
        export=os.path.join(small_dir, "game_export.parquet"),
        csv=False,
        work=os.path.join(scratch, "work"),
        target=os.path.join(scratch, "layer"),
    )
    assert _load(spark, args) == 1
    assert current_run_id(spark, args.target) is None


def test_report_writes_every_report(spark, small_dir, scratch):
    layer_root = os.path.join(scratch, "layer")
    candidate = read_live_layer(spark, small_dir)
    _, _, ok = publish_validated(spark, candidate, layer_root, SILVER)
    assert ok and len(candidate) == len(LIVE_TABLES)
    out = os.path.join(scratch, "reports")
    args = argparse.Namespace(layer=layer_root, out=out, as_of="2026-12-31")
    assert _report(spark, args) == 0
    assert sorted(os.listdir(out)) == sorted(REPORTS)
