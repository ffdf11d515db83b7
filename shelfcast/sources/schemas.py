"""Schema definitions for all input tables."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A Parquet file or folder called `<name>.parquet` inside a data folder."""

    name: str
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"


# Demand
INVOICE_LINES = Table(
    "invoice_lines",
    """invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz,
    unit_price double, customer_id bigint, country string""",
)
FORECAST_REQUESTS = Table(
    "forecast_requests",
    "request_id bigint, requested_at timestamp_ntz, stock_code string, target_date string",
)
FOLD_SCORES = Table(
    "fold_scores",
    """model string, stock_code string, fold bigint, run_no bigint, params string, mae double, mse double,
    rmse double, r2 double, mape double, loss double, val_loss double, training_time double, epochs_run int""",
)

# Web store
STORE_PRODUCTS = Table(
    "store_products",
    """id string, stock_code string, name string, description string, price double, stock bigint,
    image_data string, created_at string""",
)
STORE_ORDERS = Table(
    "store_orders",
    """id string, customer_name string, customer_email string, customer_phone string, shipping_address string,
    total_amount double, status string, items_json string, created_at string""",
)
ORDER_REQUESTS = Table(
    "order_requests",
    """request_id bigint, received_at timestamp_ntz, customer_name string, customer_email string,
    customer_phone string, shipping_address string,
    item_list array<struct<name: string, quantity: bigint, price: double>>""",
)
SELLER_ACTIONS = Table(
    "seller_actions",
    """seq bigint, ts timestamp_ntz, op string, product_id string, stock_code string, name string,
    description string, price double, stock bigint, image_data string, remove_image boolean, order_id string,
    status string""",
)
CART_EVENTS = Table(
    "cart_events",
    "seq bigint, ts timestamp_ntz, cart_id bigint, op string, product_id string, quantity bigint, price double",
)

# Inventory
PRODUCT_LINES = Table(
    "product_lines",
    "id string, name string, description string, created_at timestamp_ntz, updated_at timestamp_ntz",
)
INVENTORY_PRODUCTS = Table(
    "inventory_products",
    """id string, line_id string, name string, sku string, stock decimal(12,2), min_stock decimal(12,2),
    price decimal(12,2), created_at timestamp_ntz, updated_at timestamp_ntz""",
)
INVENTORY_ORDERS = Table(
    "inventory_orders",
    """id string, product_id string, quantity decimal(12,2), total decimal(14,2), status string, note string,
    created_at timestamp_ntz, updated_at timestamp_ntz""",
)
INVENTORY_ACTIONS = Table(
    "inventory_actions",
    """seq bigint, ts timestamp_ntz, op string, product_id string, line_id string, name string, sku string,
    stock decimal(12,2), min_stock decimal(12,2), price decimal(12,2), quantity decimal(12,2), status string,
    note string""",
)
# A request, identified by `seq`, may contain several changes, ordered by `part`.
LINE_ACTIONS = Table(
    "line_actions",
    "seq bigint, part int, ts timestamp_ntz, op string, line_id string, name string, description string",
)
