"""Constants and schema definitions for the feeds and summary files."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

# The two daily feeds. A completed file is named <feed>_YYYYMMDD.csv.
STOCKS = "stocks"
INDICES = "indices"

# Sector value that marks an index listed as a stock in the stock feed.
PSEUDO_SECTOR = "株価指数"

# Market cap bands: exclusive upper bounds in millions of yen, and the labels used in files and worksheets.
BAND_LIMITS = {"small": 10_000, "mid": 100_000, "large": 1_000_000}
LARGEST_BAND = "mega"
TOTAL_BAND = "all"
BAND_LABELS = {
    "small": "小型",
    "mid": "中型",
    "large": "大型",
    "mega": "超大型",
    "all": "全体",
}
BANDS_BY_LABEL = {label: band for band, label in BAND_LABELS.items()}
TOTAL_LABEL = BAND_LABELS[TOTAL_BAND]

# CSV headers of the feeds, keyed by column name.
STOCK_HEADERS = {
    "stock_code": "コード",
    "stock_name": "名称",
    "market": "市場",
    "sector": "業種",
    "row_date": "日付",
    "price": "株価",
    "price_change": "前日比",
    "change_pct": "前日比（％）",
    "volume": "出来高",
    "turnover": "売買代金",
    "market_cap": "時価総額（百万円）",
}
INDEX_HEADERS = {
    "index_name": "指数名",
    "row_date": "日付",
    "index_level": "終値",
    "change_pct": "前日比（％）",
}


def feed_file_name(feed: str, trade_date: date) -> str:
    return f"{feed}_{trade_date:%Y%m%d}.csv"


@dataclass(frozen=True, eq=False)
class Product:
    """Definition of one of the two daily summaries. ``fields`` maps each column to its data type and CSV header."""

    name: str
    fields: Mapping[str, tuple[str, str]]

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def headers(self) -> dict[str, str]:
        return {column: header for column, (_, header) in self.fields.items()}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {dtype}" for column, (dtype, _) in self.fields.items()
        )

    @property
    def file_suffix(self) -> str:
        return f"_{self.name}_summary.csv"

    def file_name(self, trade_date: date) -> str:
        return f"{trade_date:%Y%m%d}{self.file_suffix}"


SECTOR = Product(
    "sector",
    {
        "trade_date": ("date", "日付"),
        "sector": ("string", "業種"),
        "cap_band": ("string", "時価総額帯"),
        "advancers": ("bigint", "上昇銘柄数"),
        "decliners": ("bigint", "下落銘柄数"),
        "return_pct": ("double", "時価総額加重平均騰落率"),
        "turnover": ("bigint", "売買代金合計"),
        "return_rank": ("bigint", "平均騰落率順位"),
    },
)
MOMENTUM = Product(
    "momentum",
    {
        "trade_date": ("date", "日付"),
        "sector": ("string", "業種"),
        "turnover": ("double", "売買代金（千円）"),
        "ma_3": ("double", "売買代金3日平均"),
        "ma_5": ("double", "売買代金5日平均"),
        "ma_10": ("double", "売買代金10日平均"),
        "ma_20": ("double", "売買代金20日平均"),
        "ratio_5_20": ("double", "売買代金5日平均/20日平均比率"),
        "ratio_3_10": ("double", "売買代金3日平均/10日平均比率"),
    },
)
PRODUCTS = (SECTOR, MOMENTUM)
