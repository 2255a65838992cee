"""Built-in ``sector_names`` lookup table for the Tokyo Stock Exchange."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sectorflow.sources.tables import SCHEMAS

# Maps the quote feed's abbreviated name to the official name for all 33 sectors, in the exchange's order.
TOKYO_SECTORS = {
    "水産・農林": "水産・農林業",
    "鉱業": "鉱業",
    "建設": "建設業",
    "食料品": "食料品",
    "繊維製品": "繊維製品",
    "パルプ・紙": "パルプ・紙",
    "化学": "化学",
    "医薬品": "医薬品",
    "石油・石炭": "石油・石炭製品",
    "ゴム製品": "ゴム製品",
    "ガラス土石": "ガラス・土石製品",
    "鉄鋼": "鉄鋼",
    "非鉄金属": "非鉄金属",
    "金属製品": "金属製品",
    "機械": "機械",
    "電気機器": "電気機器",
    "輸送用機器": "輸送用機器",
    "精密機器": "精密機器",
    "その他製品": "その他製品",
    "電気・ガス": "電気・ガス業",
    "陸運": "陸運業",
    "海運": "海運業",
    "空運": "空運業",
    "倉庫・運輸": "倉庫・運輸関連業",
    "情報通信": "情報・通信業",
    "卸売": "卸売業",
    "小売": "小売業",
    "銀行": "銀行業",
    "証券・先物": "証券、商品先物取引業",
    "保険": "保険業",
    "その他金融": "その他金融業",
    "不動産": "不動産業",
    "サービス": "サービス業",
}


def build_tokyo_sector_names(spark: SparkSession) -> DataFrame:
    columns = {
        "raw_sector": list(TOKYO_SECTORS),
        "sector": list(TOKYO_SECTORS.values()),
        "sector_ord": range(1, len(TOKYO_SECTORS) + 1),
    }
    return spark.createDataFrame(pa.table(columns), SCHEMAS["sector_names"]).coalesce(1)
