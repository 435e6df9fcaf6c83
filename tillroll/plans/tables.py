"""Access to the raw sources in one folder and to the loaded star built from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import load
from tillroll.schemas import CARDS, RAW_SCHEMAS
from tillroll.session import scratch_path
from tillroll.sources.files import read_json_columns, read_json_records, read_products_csv


class Retail:
    """Raw tables read from ``source_dir/<name>.parquet`` and the six load jobs over them.

    Loaded tables are lazy DataFrames built once per object; nothing is computed until a
    report runs an action.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def orders(self) -> DataFrame:
        return load.load_orders(self.raw("order_rows"))

    @cached_property
    def users(self) -> DataFrame:
        return load.load_users(self.raw("user_rows"))

    @cached_property
    def cards(self) -> DataFrame:
        return load.load_cards(self.raw("card_pages"))

    @cached_property
    def card_rows(self) -> DataFrame:
        """Cards whose ``index`` orders them but isn't a dense number, which takes a sort."""
        return load.without_flags(load.cards_with_flags(self.raw("card_pages"), numbered=False), CARDS)

    @cached_property
    def stores(self) -> DataFrame:
        return load.load_stores(self.raw("store_responses"))

    @cached_property
    def products(self) -> DataFrame:
        return load.load_products(self.raw("product_rows"))

    @cached_property
    def date_times(self) -> DataFrame:
        return load.load_date_times(self.raw("date_records"))


def as_retail(spark: SparkSession, source) -> Retail:
    return source if isinstance(source, Retail) else Retail(spark, source)


class SourceFiles(Retail):
    """Raw sources as they are delivered: products as CSV, sale times as JSON, stores from an API.

    The other tables come from ``source_dir``. ``date_records`` holds one JSON object per line, or,
    with ``by_column``, documents of the form ``{column: {row: value}}``. ``store_calls`` is the
    result of ``fetch_store_pages``; it is written once, so that no call is repeated.
    """

    def __init__(self, spark: SparkSession, source_dir: str, products_csv: str, date_records: str,
                 store_calls: DataFrame, by_column: bool = False, null_value: str | None = None):
        super().__init__(spark, source_dir)
        read = read_json_columns if by_column else read_json_records
        path = scratch_path(spark, "store-calls")
        store_calls.write.parquet(path)
        self._delivered = {
            "product_rows": read_products_csv(spark, products_csv, null_value=null_value),
            "date_records": read(spark, date_records).select(*RAW_SCHEMAS["date_records"].names),
            "store_responses": spark.read.schema(store_calls.schema).parquet(path),
        }

    def raw(self, name: str) -> DataFrame:
        return self._delivered[name] if name in self._delivered else super().raw(name)


class Arrivals(Retail):
    """Rows of the raw tables that arrived together; a table not named has no new rows."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._tables = tables

    def raw(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self.spark.createDataFrame([], RAW_SCHEMAS[name])


class PublishedStar(Retail):
    """The star schema as last published to a warehouse, for reports that should not redo the
    loads. Tables are read from the newest committed snapshot. Works with both publishing jobs' table names."""

    NAMES = {
        "orders": ("orders", "orders_table"),
        "users": ("users", "dim_users"),
        "cards": ("cards", "dim_card_details"),
        "stores": ("stores", "dim_store_details"),
        "products": ("products", "dim_products"),
        "date_times": ("date_times", "dim_date_times"),
    }

    def __init__(self, spark: SparkSession, warehouse_root: str, source_dir: str | None = None):
        super().__init__(spark, source_dir or warehouse_root)
        from tillroll.sources.warehouse import Warehouse
        self.warehouse = Warehouse(spark, warehouse_root)

    def _published(self, table: str) -> DataFrame:
        for name in self.NAMES[table]:
            df = self.warehouse.table(name)
            if df is not None:
                return df
        raise ValueError(f"no published {table} table under {self.warehouse.root}")

    @cached_property
    def orders(self) -> DataFrame:
        return self._published("orders")

    @cached_property
    def users(self) -> DataFrame:
        return self._published("users")

    @cached_property
    def cards(self) -> DataFrame:
        return self._published("cards")

    @property
    def card_rows(self) -> DataFrame:
        return self.cards

    @cached_property
    def stores(self) -> DataFrame:
        return self._published("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self._published("products")

    @cached_property
    def date_times(self) -> DataFrame:
        return self._published("date_times")
