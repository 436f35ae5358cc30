"""Tests that a study scans trades for features and for labels in separate tasks."""

import pytest

from spyhop.models.problems import Problem
from spyhop.queries import experiments
from spyhop.scratch import materialize
from spyhop.sources.tables import RawTables
from tests.helpers import get_physical_plan


@pytest.mark.parametrize("problem", [Problem.BINARY, Problem.REGRESSION])
def test_features_and_labels_scan_trades_in_separate_plans(
    spark, odd_dir, monkeypatch, problem
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(experiments, "materialize", record_plan_and_materialize)
    tables = RawTables.in_folder(spark, odd_dir)
    examples_df = experiments._build_trade_examples(tables, problem)
    scan_flags = [("EqualTo(fee," in plan, "return_pct" in plan) for plan in plans]
    assert scan_flags == [(True, False), (False, True)]
    assert examples_df.count() == tables["app_users"].dropna(subset="signup_ts").count()
