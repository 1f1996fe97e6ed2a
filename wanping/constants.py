"""Business dictionaries shared by every job.

The values below are domain facts of the Taipei housing market (names, codes,
postal order, default coordinates, fixed candidate layouts). They are stated as
plain text, in their natural order, so a reader can check them against public
sources.
"""

from __future__ import annotations

# The 12 Taipei districts in model-code order (code 0 .. 11); this is also the
# order of the dist_* one-hot columns of the sale table.
DISTRICTS = (
    "中山區", "中正區", "信義區", "內湖區", "北投區", "南港區",
    "士林區", "大同區", "大安區", "文山區", "松山區", "萬華區",
)

# One-hot column names, in the same order as DISTRICTS.
DISTRICT_FLAGS = (
    "dist_zhongshan", "dist_zhongzheng", "dist_xinyi", "dist_neihu",
    "dist_beitou", "dist_nangang", "dist_shilin", "dist_datong",
    "dist_daan", "dist_wenshan", "dist_songshan", "dist_wanhua",
)

# Postal (zip) order, used to break ties when ranking districts.
# 中正 100, 大同 103, 中山 104, 松山 105, 大安 106, 萬華 108,
# 信義 110, 士林 111, 北投 112, 內湖 114, 南港 115, 文山 116.
ZIP_ORDER = (
    "中正區", "大同區", "中山區", "松山區", "大安區", "萬華區",
    "信義區", "士林區", "北投區", "內湖區", "南港區", "文山區",
)

# House types: flag column name and the Chinese type word.
HOUSE_TYPES = (
    ("type_apartment", "公寓"),
    ("type_building", "大樓"),
    ("type_mansion", "華廈"),
    ("type_house", "透天"),
    ("type_studio", "套房"),
)
TYPE_WORDS = tuple(w for _, w in HOUSE_TYPES)

# Broker A property-type codes.
TYPE_CODES = {"A": "公寓", "L": "大樓", "M": "華廈", "C": "套房", "D": "透天"}

# Broker B type detection: first word found in type text + title, in this order.
TYPE_SEARCH_ORDER = ("透天", "華廈", "套房", "大樓", "公寓")

# Title keywords that mark a non-residential broker B advert.
TITLE_EXCLUDE_WORDS = ("商辦", "店面", "土地", "店辦", "車位", "辦公", "住辦")

# Style keywords that mark a non-residential broker B API item.
STYLE_EXCLUDE_WORDS = ("店面", "辦公", "工作室", "土地", "車位", "廠房", "倉庫", "商辦", "地下室")

# Parking words that count as a parking space.
PARKING_WORDS = ("私有", "公有", "可購", "抽籤")

# Name given to a point outside every district polygon.
UNKNOWN_DISTRICT = "未知區域"

# Default district centre coordinates (lat, lon) for band-mode budget requests.
DISTRICT_CENTRES = {
    "中正區": (25.0323, 121.5186), "萬華區": (25.0331, 121.4994), "大同區": (25.0630, 121.5133),
    "中山區": (25.0685, 121.5282), "松山區": (25.0597, 121.5583), "大安區": (25.0263, 121.5283),
    "信義區": (25.0324, 121.5668), "內湖區": (25.0688, 121.5898), "南港區": (25.0548, 121.6068),
    "士林區": (25.0922, 121.5255), "北投區": (25.1321, 121.4987), "文山區": (24.9897, 121.5768),
}
UNKNOWN_CENTRE = (25.03, 121.53)

# Default point of a scenario-mode budget request without coordinates.
SCENARIO_DEFAULT_POINT = (25.04, 121.53)

# Model features, in model order.
FEATURES = (
    "building_area", "house_age", "district_enc", "mrt_cluster_enc",
    "rooms", "halls", "bathrooms", "has_parking", "transaction_month",
    "latitude", "longitude", "coord_interact", "distance_to_mrt", "floor_ratio",
    "type_apartment", "type_building", "type_mansion", "type_house", "type_studio",
)
CATEGORICAL_FEATURES = ("district_enc", "mrt_cluster_enc")

# Anchor of the coordinate interaction feature.
ANCHOR_LAT = 24.0
ANCHOR_LON = 120.0

# Metres per degree used for station distances.
METRES_PER_DEGREE = 111320.0

# Earth radius in metres for great-circle distances.
EARTH_RADIUS_M = 6371000.0

# Month index used when serving (2026-03).
SERVING_MONTH = 1383

# Scenario-mode candidate layouts: label, (apartment, building, mansion, house,
# studio) flags, rooms, halls, bathrooms.
SCENARIO_LAYOUTS = (
    ("電梯大樓 (2房)", (0, 1, 0, 0, 0), 2, 1, 1),
    ("家庭大樓 (3房)", (0, 1, 0, 0, 0), 3, 2, 2),
    ("傳統公寓 (3房)", (1, 0, 0, 0, 0), 3, 2, 1),
    ("精巧套房", (0, 0, 0, 0, 1), 1, 1, 1),
)

# Band-mode candidate layouts by floor-area band (ping): band, lower bound,
# upper bound, then layouts as above.
AREA_BANDS = (
    (1, 0.0, 15.0, (
        ("精巧套房 (大樓)", (0, 1, 0, 0, 1), 1, 1, 1),
        ("傳統套房 (公寓)", (1, 0, 0, 0, 1), 1, 1, 1),
    )),
    (2, 15.0, 30.0, (
        ("電梯大樓 (2房)", (0, 1, 0, 0, 0), 2, 1, 1),
        ("實惠公寓 (2房)", (1, 0, 0, 0, 0), 2, 2, 1),
        ("溫馨華廈 (2房)", (0, 0, 1, 0, 0), 2, 1, 1),
    )),
    (3, 30.0, float("inf"), (
        ("家庭大樓 (3房)", (0, 1, 0, 0, 0), 3, 2, 2),
        ("寬廣公寓 (3房)", (1, 0, 0, 0, 0), 3, 2, 2),
        ("透天別墅 (4房)", (0, 0, 0, 1, 0), 4, 2, 3),
    )),
)

# Valuation request defaults for NULL fields.
VALUATION_DEFAULTS = {
    "house_type": "大樓", "house_age": 0, "total_floors": 12, "start_floor": 5,
    "rooms": 2, "halls": 1, "bathrooms": 1, "distance_to_mrt": 500.0,
}

# Asking-price blend of the listing quantiles (P10, P50, P90).
ASK_WEIGHTS = (0.2, 0.7, 0.1)

# Gap (percent) under which the market is called hot.
HOT_GAP_PCT = 5.0
HEAT_HOT = "中偏熱"
HEAT_STABLE = "穩定"

QUANTILES = (0.1, 0.5, 0.9)
