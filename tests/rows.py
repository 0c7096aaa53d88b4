"""Small order-line frames built inside tests; every value here is made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.layers import Layers, build_layers
from orderlake.sources.schema import RAW_COLUMNS, RAW_SCHEMA
from orderlake.sources.warehouse import Warehouse

BASE_LINE = {
    "Customer_Id": "7", "Order_Customer_Id": "7", "Customer_Fname": "Ana", "Customer_Lname": "Lopez",
    "Customer_Segment": "Consumer", "Customer_City": "Town", "Customer_State": "ST", "Customer_Country": "Land",
    "Product_Card_Id": "100", "Order_Item_Cardprod_Id": "100", "Product_Name": "Kit", "Category_Id": "5",
    "Category_Name": "Gear", "Department_Id": "2", "Department_Name": "Outdoors", "Order_Item_Product_Price": "10.00",
    "Product_Price": "10.00", "Order_City": "Port", "Order_State": "North", "Order_Country": "Land",
    "Order_Region": "West", "Market": "Europe", "Shipping_Mode": "Standard Class", "Days_for_shipment_scheduled": "4",
    "Order_Item_Discount": "0.00", "Order_Item_Discount_Rate": "0.00", "Late_delivery_risk": "0",
    "Delivery_Status": "Shipping on time", "Order_Status": "COMPLETE", "Type": "DEBIT",
}


def raw_frame(spark: SparkSession, lines: list[dict]) -> DataFrame:
    rows = []
    for line in lines:
        full = {**BASE_LINE, **line}
        unknown = set(full) - set(RAW_COLUMNS)
        assert not unknown, unknown
        rows.append(tuple(full.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def build(spark: SparkSession, raw: DataFrame) -> Layers:
    return build_layers(raw, Warehouse(spark, tempfile.mkdtemp(prefix="orderlake-test-", dir="/tmp")))
