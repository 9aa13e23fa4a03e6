"""Physical plan properties that matter at scale."""

import pytest

from giftlens.plans import daily, funnel, marketplace, wallets
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize(
    "fn",
    [
        marketplace.marketplace_share,
        marketplace.weekly_marketplace_trend,
        marketplace.trade_labels_multi,
        marketplace.attribution_by_prefix,
        marketplace.label_priority_share,
    ],
)
def test_attribution_has_no_nested_loop_join(spark, root, fn):
    text = plan_text(fn(spark, root))
    assert "BroadcastNestedLoopJoin" not in text
    assert "CartesianProduct" not in text


@pytest.mark.parametrize(
    "fn", [daily.daily_volume, marketplace.marketplace_share, wallets.whale_leaderboard, funnel.conversion_funnel]
)
def test_no_python_in_plans(spark, root, fn):
    text = plan_text(fn(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_filters_and_columns_reach_the_scan(spark, root):
    text = plan_text(daily.volume_anomaly(spark, root))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,sale)" in text or "EqualTo(type,sale)" in text
    assert "price_nano" in text  # part of the event identity used for de-duplication
    assert "ingested_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_holdings_avoid_full_outer_join(spark, root):
    text = plan_text(wallets.holder_concentration(spark, root))
    assert "FullOuter" not in text
