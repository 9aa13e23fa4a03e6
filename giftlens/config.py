"""Default parameters and the fixed label texts the marts emit.

All dates and thresholds of the marts are keyword parameters of the plan
functions; the defaults live here so that a deployment can see them in one place.
"""

from __future__ import annotations

import datetime as dt

# Lower time bound of the dashboard series (inclusive).
DEFAULT_START = dt.datetime(2025, 8, 1)
# Reference date for "last N days" windows; the feed covers 2025 up to New Year's Eve.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Whale definition: buyers with at least this many purchases in the last 90 days.
WHALE_CUT = 100
WHALE_LOOKBACK_DAYS = 90
HEATMAP_DAYS = 60
# Fixed offset of the local (Beijing) clock from UTC, in hours.
LOCAL_OFFSET_HOURS = 8

# Marketplace labels used when a transaction matches no known contract.
OTHER_UNKNOWN = "Other/Unknown"
OTHER = "Other"
NOT_CLASSIFIED = "Not Yet Classified"

# Wallet tiers by total buys (current leaderboard): super whale, big whale, mid-size trader, retail.
WALLET_TIERS = [(500, "超级鲸鱼"), (100, "大鲸鱼"), (30, "中型交易者")]
WALLET_TIER_DEFAULT = "散户"
# Same tiers with the emoji prefixes of the older leaderboard.
WALLET_TIERS_EMOJI = [(500, "🐋 超级鲸鱼"), (100, "🐳 大鲸鱼"), (30, "🐬 中型交易者")]
WALLET_TIER_EMOJI_DEFAULT = "🐟 散户"
# Wallet status: active / dormant.
STATUS_ACTIVE = "活跃"
STATUS_DORMANT = "休眠"

# Funnel sentiment by rounded 7-day flip percentage (strictly greater than the cut):
# highly speculative, actively traded, normal circulation, collector dominated.
SENTIMENT_CUTS = [(50, "🔥 高度投机"), (20, "🔶 交易活跃"), (5, "🟢 正常流通")]
SENTIMENT_DEFAULT = "⚪ 收藏主导"

# Collection heat by 7-day sales: very hot, hot, mild, has trades (> 0), quiet.
HEAT_CUTS = [(500, "🔥 极热"), (100, "🔶 热门"), (20, "🟡 温和")]
HEAT_ANY = "🟢 有交易"
HEAT_NONE = "⚪ 沉寂"
# Collection trend: accelerating, cooling, stable, no data.
TREND_UP = "📈 加速中"
TREND_DOWN = "📉 降温中"
TREND_FLAT = "➡️ 稳定"
TREND_NONE = "—"
TREND_WEEKS_PER_MONTH = 4.3
TREND_COOL_FACTOR = 0.5

# Whale heatmap: weekday names Sunday..Saturday, and the activity levels peak / low liquidity / normal.
DAY_NAMES_CN = ["周日", "周一", "周二", "周三", "周四", "周五", "周六"]
ACTIVITY_PEAK = "🔴 鲸鱼高峰"
ACTIVITY_LOW = "🟢 低流动性窗口"
ACTIVITY_NORMAL = "🟡 正常"
PEAK_FACTOR = 1.5
VALLEY_FACTOR = 0.5

# Volume anomaly signals: high activity, low activity, retail dominated, whale dominated, normal.
SIGNAL_HIGH = "📈 高活跃 — 关注跨市场机会"
SIGNAL_LOW = "📉 低活跃 — 可能地板价下跌"
SIGNAL_RETAIL = "👥 散户主导 — 无明显庄家痕迹"
SIGNAL_WHALE = "🐋 鲸鱼主导 — 大户可能在出货"
SIGNAL_NORMAL = "➡️ 正常"
Z_CUT = 2.0
RETAIL_RATIO = 0.85
WHALE_RATIO = 0.40

# Older ratio-band alert: abnormally active, abnormally quiet, normal.
BAND_HIGH = "📈 异常活跃 — 注意套利窗口"
BAND_LOW = "📉 异常冷清 — 可能地板价下跌"
BAND_NORMAL = "正常"

# Curated-label priority of the older marketplace view: (namespace, label), first match wins.
LABEL_PRIORITY = [
    ("bazaar", "Bazaar"),
    ("quay", "Quay"),
    ("atrium", "Atrium"),
    ("relay", "Relay"),
    ("harbor", "Harbor"),
    ("lantern", "Lantern"),
]

# Coins are quoted in 1e-9 units on chain.
NANO = 1_000_000_000
