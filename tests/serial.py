"""Serial, pure-Python reference implementation of the services' business rules, used to verify the batch jobs."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support import read_rows

OPEN = ("CREATED", "PAYMENT_PENDING")


class RequestRejected(Exception):
    """Raised when a request is rejected without changing state; carries the outcome and any details."""

    def __init__(self, outcome: str, **details):
        self.row = {"outcome": outcome, **details}


def require(condition, outcome: str, **details) -> None:
    if not condition:
        raise RequestRejected(outcome, **details)


def is_uuid(text: str | None) -> bool:
    return bool(
        re.fullmatch("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", text or "")
    )


def has_text(text: str | None) -> bool:
    return any(character > " " for character in text or "")


def round_to_cents(amount: Decimal) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


class Service:
    """Base class that dispatches requests for the selected operations to the method named after each operation."""

    def __init__(self, data_dir):
        self.requests = sorted(
            read_rows(data_dir, "api_requests"), key=lambda request: request["seq"]
        )

    def apply(self, *operations: str) -> list[dict]:
        outcomes = []
        for request in self.requests:
            if request["operation"] in operations:
                try:
                    row = getattr(self, request["operation"].lower())(request)
                except RequestRejected as rejection:
                    row = rejection.row
                outcomes.append(
                    defaultdict(
                        lambda: None,
                        seq=request["seq"],
                        operation=request["operation"],
                        **row,
                    )
                )
        return outcomes


class Shop(Service):
    def __init__(self, data_dir):
        super().__init__(data_dir)
        self.products, self.promos, self.orders = (
            {row["id"]: row for row in read_rows(data_dir, table)}
            for table in ("products", "promo_codes", "shop_orders")
        )
        self.codes = {promo["code"]: promo for promo in self.promos.values()}
        self.lines = defaultdict(list)
        self.operations = defaultdict(list)
        for line in read_rows(data_dir, "order_items"):
            self.lines[line["order_id"]].append(line)
        for operation in read_rows(data_dir, "user_operations"):
            self.operations[operation["user_id"], operation["operation_type"]].append(
                operation
            )
        self.taken = Counter()
        self.returned = Counter()
        self.short = Counter()

    def tables(self) -> dict[str, list[dict]]:
        return {
            "products": list(self.products.values()),
            "promo_codes": list(self.promos.values()),
            "shop_orders": list(self.orders.values()),
            "order_items": [line for lines in self.lines.values() for line in lines],
            "user_operations": [
                op for operations in self.operations.values() for op in operations
            ],
        }

    @staticmethod
    def _product_fields(request: dict) -> dict:
        validators = {
            "name": lambda value: 1 <= len(value) <= 255,
            "description": lambda value: len(value) <= 4000,
            "price": lambda value: value > 0,
            "stock": lambda value: value >= 0,
            "category": lambda value: 1 <= len(value) <= 100,
            "status": lambda value: value in ("ACTIVE", "INACTIVE", "ARCHIVED"),
        }
        provided_fields = {
            name: request[name] for name in validators if request[name] is not None
        }
        require(
            all(validators[name](value) for name, value in provided_fields.items()),
            "VALIDATION_ERROR",
        )
        return provided_fields

    def _edit(self, request: dict, values: dict) -> dict:
        require(is_uuid(request["target_id"]), "VALIDATION_ERROR")
        require(request["target_id"].lower() in self.products, "PRODUCT_NOT_FOUND")
        self.products[request["target_id"].lower()].update(
            values, updated_at=request["requested_at"]
        )
        return {"outcome": "OK"}

    def create_product(self, request: dict) -> dict:
        values = {"description": None, **self._product_fields(request)}
        require(len(values) == 6, "VALIDATION_ERROR")
        new_id = f"new {request['seq']}"
        now = request["requested_at"]
        self.products[new_id] = dict(
            values, id=new_id, seller_id=None, created_at=now, updated_at=now
        )
        return {"outcome": "OK"}

    def update_product(self, request: dict) -> dict:
        return self._edit(request, self._product_fields(request))

    def archive_product(self, request: dict) -> dict:
        return self._edit(request, {"status": "ARCHIVED"})

    def _admit(self, request: dict) -> list[tuple[str, int]]:
        cart = request["cart"] or []
        line_checks = [
            line and is_uuid(line["product_id"]) and 1 <= (line["quantity"] or 0) <= 999
            for line in cart
        ]
        require(
            is_uuid(request["user_id"]) and 1 <= len(cart) <= 50 and all(line_checks),
            "VALIDATION_ERROR",
        )
        require(
            request["promo_code"] is None
            or re.fullmatch("[A-Z0-9_]{4,20}", request["promo_code"]),
            "VALIDATION_ERROR",
        )
        cutoff = request["requested_at"] - timedelta(seconds=60)
        prior_ops = self.operations[request["user_id"].lower(), request["operation"]]
        require(
            not any(op["created_at"] and op["created_at"] > cutoff for op in prior_ops),
            "ORDER_LIMIT_EXCEEDED",
        )
        return [(line["product_id"].lower(), line["quantity"]) for line in cart]

    def _own_order(self, request: dict, allowed_statuses: tuple[str, ...]) -> dict:
        order = self.orders.get(request["target_id"].lower())
        require(order, "ORDER_NOT_FOUND")
        require(
            order["user_id"] == request["user_id"].lower(), "ORDER_OWNERSHIP_VIOLATION"
        )
        require(order["status"] in allowed_statuses, "INVALID_STATE_TRANSITION")
        return order

    def _held(self, order: dict) -> Counter:
        reserved = Counter()
        for line in self.lines[order["id"]]:
            if line["product_id"] in self.products:
                reserved[line["product_id"]] += line["quantity"]
        return reserved

    def _subtotal(self, cart: list[tuple[str, int]], reserved: Counter) -> Decimal:
        for product_id, _ in cart:
            require(product_id in self.products, "PRODUCT_NOT_FOUND")
            require(self.products[product_id]["status"] == "ACTIVE", "PRODUCT_INACTIVE")
        available = {
            product_id: self.products[product_id]["stock"] + reserved[product_id]
            for product_id, _ in cart
        }
        shortages = []
        for product_id, quantity in cart:
            if quantity > available[product_id]:
                shortages.append((product_id, quantity, available[product_id]))
            available[product_id] -= quantity
        self.short.update({shortage[0] for shortage in shortages})
        require(not shortages, "INSUFFICIENT_STOCK", shortages=tuple(shortages))
        return sum(
            self.products[product_id]["price"] * quantity
            for product_id, quantity in cart
        )

    def _move_stock(
        self, request: dict, returned: Counter, cart: list[tuple[str, int]]
    ) -> None:
        self.returned.update(returned)
        stock_deltas = Counter(returned)
        for product_id, quantity in cart:
            self.taken[product_id] += quantity
            stock_deltas[product_id] -= quantity
        for product_id, delta in stock_deltas.items():
            if delta:
                self.products[product_id]["stock"] += delta
                self.products[product_id]["updated_at"] = request["requested_at"]

    @staticmethod
    def _is_usable(promo: dict | None, request: dict) -> bool:
        in_validity_period = (
            promo
            and promo["valid_from"] <= request["requested_at"] <= promo["valid_until"]
        )
        return bool(
            in_validity_period
            and promo["active"]
            and (promo["current_uses"] or 0) < promo["max_uses"]
        )

    @staticmethod
    def _free_use(promo: dict | None) -> None:
        if promo:
            promo["current_uses"] = max((promo["current_uses"] or 0) - 1, 0)

    def _fill(
        self,
        order: dict,
        request: dict,
        cart: list[tuple[str, int]],
        subtotal: Decimal,
        promo: dict | None,
    ) -> dict:
        discount = 0
        if promo and promo["discount_type"] == "PERCENTAGE":
            discount = subtotal * min(promo["discount_value"], 70) / 100
        elif promo:
            discount = min(promo["discount_value"], subtotal)
        amounts = {
            "promo_code_id": promo and promo["id"],
            "discount_amount": round_to_cents(discount),
            "total_amount": round_to_cents(subtotal - discount),
        }
        self._move_stock(request, self._held(order), cart)
        order.update(amounts, updated_at=request["requested_at"])
        self.lines[order["id"]] = [
            {
                "order_id": order["id"],
                "product_id": product_id,
                "quantity": quantity,
                "price_at_order": self.products[product_id]["price"],
            }
            for product_id, quantity in cart
        ]
        log_entry = {
            "user_id": order["user_id"],
            "operation_type": request["operation"],
            "created_at": request["requested_at"],
        }
        self.operations[order["user_id"], request["operation"]].append(log_entry)
        return {"outcome": "OK", **amounts}

    def create_order(self, request: dict) -> dict:
        merged_cart = Counter()
        for product_id, quantity in self._admit(request):
            merged_cart[product_id] += quantity
        user_id = request["user_id"].lower()
        require(
            not any(
                order["user_id"] == user_id and order["status"] in OPEN
                for order in self.orders.values()
            ),
            "ORDER_HAS_ACTIVE",
        )
        subtotal = self._subtotal(list(merged_cart.items()), Counter())
        promo = self.codes.get(request["promo_code"])
        if request["promo_code"]:
            require(self._is_usable(promo, request), "PROMO_CODE_INVALID")
            require(
                subtotal >= (promo["min_order_amount"] or 0), "PROMO_CODE_MIN_AMOUNT"
            )
            promo["current_uses"] = (promo["current_uses"] or 0) + 1
        order = {
            "id": f"new {request['seq']}",
            "user_id": user_id,
            "status": "CREATED",
            "created_at": request["requested_at"],
        }
        self.orders[order["id"]] = order
        return self._fill(order, request, list(merged_cart.items()), subtotal, promo)

    def update_order(self, request: dict) -> dict:
        require(is_uuid(request["target_id"]), "VALIDATION_ERROR")
        cart = self._admit(request)
        order = self._own_order(request, ("CREATED",))
        subtotal = self._subtotal(cart, self._held(order))
        promo = self.promos.get(order["promo_code_id"])
        if not (
            self._is_usable(promo, request)
            and subtotal >= (promo["min_order_amount"] or 0)
        ):
            self._free_use(promo)
            promo = None
        return self._fill(order, request, cart, subtotal, promo)

    def cancel_order(self, request: dict) -> dict:
        require(
            is_uuid(request["user_id"]) and is_uuid(request["target_id"]),
            "VALIDATION_ERROR",
        )
        order = self._own_order(request, OPEN)
        order.update(status="CANCELED", updated_at=request["requested_at"])
        self._move_stock(request, self._held(order), [])
        promo = self.promos.get(order["promo_code_id"])
        self._free_use(promo)
        return {
            "outcome": "OK",
            "discount_amount": order["discount_amount"] or 0,
            "total_amount": order["total_amount"],
            "units_returned": sum(self._held(order).values()),
            "promo_uses_after": promo and promo["current_uses"],
        }


class Airline(Service):
    def __init__(self, data_dir):
        super().__init__(data_dir)
        self.flights = {row["id"]: row for row in read_rows(data_dir, "flights")}
        self.reservations = {
            row["booking_id"]: row for row in read_rows(data_dir, "seat_reservations")
        }
        self.bookings = {row["id"]: row for row in read_rows(data_dir, "bookings")}

    def tables(self) -> dict[str, list[dict]]:
        return {
            "flights": list(self.flights.values()),
            "seat_reservations": list(self.reservations.values()),
            "bookings": list(self.bookings.values()),
        }

    def _take(self, request: dict, booking_id) -> dict:
        flight = self.flights.get(request["flight_id"])
        require(flight, "NOT_FOUND")
        require(
            flight["available_seats"] >= request["seat_count"],
            "RESOURCE_EXHAUSTED",
            seats_left=flight["available_seats"],
        )
        flight["available_seats"] -= request["seat_count"]
        now = request["requested_at"]
        self.reservations[booking_id] = dict(
            request,
            booking_id=booking_id,
            status="ACTIVE",
            created_at=now,
            updated_at=now,
        )
        return {"reservation_status": "ACTIVE", "seats_left": flight["available_seats"]}

    def _release(self, request: dict, booking_id) -> dict | None:
        reservation = self.reservations.get(booking_id)
        if (
            not reservation
            or reservation["status"] != "ACTIVE"
            or reservation["flight_id"] not in self.flights
        ):
            return None
        reservation.update(status="RELEASED", updated_at=request["requested_at"])
        flight = self.flights[reservation["flight_id"]]
        flight["available_seats"] = min(
            flight["available_seats"] + reservation["seat_count"], flight["total_seats"]
        )
        return {
            "flight_id": flight["id"],
            "seat_count": reservation["seat_count"],
            "seats_released": reservation["seat_count"],
            "seats_left": flight["available_seats"],
        }

    def _booking_key(self, request: dict):
        return request["target_id"]

    def reserve_seats(self, request: dict) -> dict:
        require(
            has_text(request["target_id"]) and (request["seat_count"] or 0) >= 1,
            "INVALID_ARGUMENT",
        )
        key = self._booking_key(request)
        if key in self.reservations:
            return {
                "outcome": "REPLAYED",
                "reservation_status": self.reservations[key]["status"],
            }
        return {"outcome": "RESERVED", **self._take(request, key)}

    def release_seats(self, request: dict) -> dict:
        require(has_text(request["target_id"]), "INVALID_ARGUMENT")
        release_details = self._release(request, self._booking_key(request))
        require(release_details, "NOT_FOUND")
        return {"outcome": "RELEASED", **release_details}

    def create_booking(self, request: dict) -> dict:
        name = request["passenger_name"] or ""
        email = request["passenger_email"] or ""
        email_valid = (
            email.count("@") == 1
            and min(email) > " "
            and all(re.split("[@.]", email))
            and len(email) <= 255
        )
        trip_valid = (
            request["flight_id"] is not None and (request["seat_count"] or 0) >= 1
        )
        require(
            has_text(request["user_id"])
            and has_text(name)
            and len(name) <= 255
            and email_valid
            and trip_valid,
            "VALIDATION_ERROR",
        )
        new_id = f"new {request['seq']}"
        reservation_details = self._take(request, new_id)
        price = self.flights[request["flight_id"]]["price"] * request["seat_count"]
        self.bookings[new_id] = dict(
            self.reservations[new_id], id=new_id, status="CONFIRMED", total_price=price
        )
        return {"outcome": "CONFIRMED", "total_price": price, **reservation_details}

    def cancel_booking(self, request: dict) -> dict:
        booking = self.bookings.get(request["target_id"])
        require(booking, "NOT_FOUND")
        require(booking["status"] == "CONFIRMED", "CONFLICT")
        booking.update(status="CANCELLED", updated_at=request["requested_at"])
        return {
            "outcome": "CANCELLED",
            **(self._release(request, booking["id"]) or {"seats_released": 0}),
        }


class FlightLedgers(Airline):
    """Airline variant that scopes booking IDs per flight and reports the remaining seats in every response."""

    def __init__(self, data_dir):
        super().__init__(data_dir)
        self.reservations = {
            (row["flight_id"], booking_id): row
            for booking_id, row in self.reservations.items()
        }

    def _booking_key(self, request: dict):
        require(request["flight_id"] in self.flights, "NOT_FOUND")
        return request["flight_id"], request["target_id"]

    def answers(self) -> list[dict]:
        responses = []
        for request in list(self.requests):
            self.requests = [request]
            for outcome in self.apply("RESERVE_SEATS", "RELEASE_SEATS"):
                seats_left = self.flights.get(request["flight_id"], {}).get(
                    "available_seats"
                )
                responses.append(
                    {
                        **outcome,
                        "flight_id": request["flight_id"],
                        "seats_left": seats_left,
                    }
                )
        return responses
