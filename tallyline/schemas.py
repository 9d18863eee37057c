"""Input table schemas and the allowed values of their enum columns.

Timestamps are ``timestamp_ntz`` in UTC. Monetary amounts are decimals, never doubles.
"""

# Order matters: each value's index is its protobuf enum number.
EVENT_TYPES = (
    "VIEW_STARTED",
    "VIEW_FINISHED",
    "VIEW_PAUSED",
    "VIEW_RESUMED",
    "LIKED",
    "SEARCHED",
)
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TV", "TABLET")

# Allowed values of the status and type columns.
PRODUCT_STATUSES = ("ACTIVE", "INACTIVE", "ARCHIVED")
ORDER_STATUSES = (
    "CREATED",
    "PAYMENT_PENDING",
    "PAID",
    "SHIPPED",
    "COMPLETED",
    "CANCELED",
)
DISCOUNT_TYPES = ("PERCENTAGE", "FIXED_AMOUNT")
OPERATION_TYPES = ("CREATE_ORDER", "UPDATE_ORDER")
FLIGHT_STATUSES = ("SCHEDULED", "DEPARTED", "CANCELLED", "COMPLETED")
RESERVATION_STATUSES = ("ACTIVE", "RELEASED", "EXPIRED")
BOOKING_STATUSES = ("CONFIRMED", "CANCELLED")

_EVENT_SCHEMA = (
    "event_id string, user_id string, movie_id string, event_type string, event_time timestamp_ntz, "
    "device_type string, session_id string, progress_seconds int"
)

TABLE_SCHEMAS = {
    "movie_events": _EVENT_SCHEMA,
    "partner_events": f"delivery_id bigint, arrived_at timestamp_ntz, {_EVENT_SCHEMA}",
    "event_messages": "msg_offset bigint, partition_no int, appended_at timestamp_ntz, msg_key string, payload binary",
    "products": (
        "id string, name string, description string, price decimal(12,2), stock int, category string, "
        "status string, seller_id string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "promo_codes": (
        "id string, code string, discount_type string, discount_value decimal(12,2), "
        "min_order_amount decimal(12,2), max_uses int, current_uses int, valid_from timestamp_ntz, "
        "valid_until timestamp_ntz, active boolean"
    ),
    "shop_orders": (
        "id string, user_id string, status string, promo_code_id string, total_amount decimal(12,2), "
        "discount_amount decimal(12,2), created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "order_items": "id string, order_id string, product_id string, quantity int, price_at_order decimal(12,2)",
    "user_operations": "id string, user_id string, operation_type string, created_at timestamp_ntz",
    "flights": (
        "id bigint, flight_number string, airline string, origin string, destination string, "
        "departure_time timestamp_ntz, arrival_time timestamp_ntz, total_seats int, available_seats int, "
        "price decimal(10,2), status string"
    ),
    "seat_reservations": (
        "id bigint, flight_id bigint, booking_id string, seat_count int, status string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "bookings": (
        "id string, user_id string, flight_id bigint, passenger_name string, passenger_email string, "
        "seat_count int, total_price decimal(12,2), status string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "api_requests": (
        "seq bigint, requested_at timestamp_ntz, operation string, user_id string, target_id string, "
        "movie_id string, event_type string, device_type string, session_id string, progress_seconds int, "
        "name string, description string, price decimal(12,2), stock int, category string, status string, "
        "page_no int, page_size int, cart array<struct<product_id:string,quantity:int>>, promo_code string, "
        "flight_id bigint, seat_count int, passenger_name string, passenger_email string, origin string, "
        "destination string, travel_date string"
    ),
    "access_log": "line_id bigint, instance_id string, line_text string",
    "cancellation_notices": (
        "notice_id bigint, received_at timestamp_ntz, order_id string, cancelled_at timestamp_ntz, reason string"
    ),
}

# Tables sourced from the services' relational databases.
ENTITY_TABLES = (
    "products",
    "promo_codes",
    "shop_orders",
    "order_items",
    "user_operations",
    "flights",
    "seat_reservations",
    "bookings",
)

# Columns that jobs write with a wider type, because sums and returns can overflow the declared one.
WIDENED_TYPES = {
    "stock": "bigint",
    "total_amount": "decimal(20,2)",
    "discount_amount": "decimal(20,2)",
    "total_price": "decimal(20,2)",
}


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of a table's column names to their types, in schema order."""
    return dict(column.split(" ") for column in TABLE_SCHEMAS[table].split(", "))


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return list(column_types(table))
