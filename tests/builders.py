"""Test data builders. All names, addresses, ids and log lines are synthetic, and some are intentionally malformed."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

from tallyline.schemas import DEVICE_TYPES, EVENT_TYPES

T0 = datetime(2025, 4, 14)
LONG_AGO = datetime(2025, 1, 1)

_row_numbers = count(1)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def uid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def product(number: int, stock: int = 100, price: str = "10.00", **values) -> dict:
    row = {
        "id": uid(number),
        "name": f"product {number}",
        "price": Decimal(price),
        "stock": stock,
        "category": "tools",
    }
    return {
        **row,
        "status": "ACTIVE",
        "created_at": LONG_AGO,
        "updated_at": LONG_AGO,
        **values,
    }


def promo(number: int, value: str = "10", **values) -> dict:
    row = {
        "id": uid(number),
        "code": f"CODE_{number}",
        "discount_type": "PERCENTAGE",
        "discount_value": Decimal(value),
    }
    return {
        **row,
        "max_uses": 100,
        "current_uses": 0,
        "valid_from": LONG_AGO,
        "valid_until": at(86_400),
        "active": True,
        **values,
    }


def order(number: int, user: int, **values) -> dict:
    row = {
        "id": uid(number),
        "user_id": uid(user),
        "status": "CREATED",
        "total_amount": Decimal("1.00"),
    }
    return {**row, "created_at": LONG_AGO, "updated_at": LONG_AGO, **values}


def item(
    order_no: int, product_no: int, quantity: int = 1, price: str = "10.00"
) -> dict:
    ids = {
        "id": uid(next(_row_numbers)),
        "order_id": uid(order_no),
        "product_id": uid(product_no),
    }
    return {**ids, "quantity": quantity, "price_at_order": Decimal(price)}


def operation(user: int, kind: str, seconds: float | None) -> dict:
    return {
        "id": uid(next(_row_numbers)),
        "user_id": uid(user),
        "operation_type": kind,
        "created_at": None if seconds is None else at(seconds),
    }


def cart(*line_items: tuple[int, int]) -> list[dict]:
    return [
        {"product_id": uid(number), "quantity": quantity}
        for number, quantity in line_items
    ]


def sequence_requests(*requests: dict) -> list[dict]:
    """Assign sequence numbers in argument order, with default timestamps one second apart."""
    return [
        {"seq": seq, "requested_at": at(seq), **request}
        for seq, request in enumerate(requests, start=1)
    ]


def flight(number: int, seats: int = 5, **values) -> dict:
    row = {
        "id": number,
        "flight_number": f"XX{number}",
        "airline": "Example Air",
        "origin": "AAA",
        "destination": "BBB",
    }
    times = {"departure_time": at(3600), "arrival_time": at(7200)}
    return {
        **row,
        **times,
        "total_seats": max(seats, 1),
        "available_seats": seats,
        "price": Decimal("100.00"),
        "status": "SCHEDULED",
        **values,
    }


def reservation(
    booking_id: str, flight_no: int, seats: int = 1, status: str = "ACTIVE"
) -> dict:
    row = {
        "id": next(_row_numbers),
        "flight_id": flight_no,
        "booking_id": booking_id,
        "seat_count": seats,
    }
    return {**row, "status": status, "created_at": LONG_AGO, "updated_at": LONG_AGO}


def passenger(flight_no: int | None, seats: int = 1, **values) -> dict:
    person = {
        "user_id": "traveller",
        "passenger_name": "Pat Example",
        "passenger_email": "pat@example.test",
    }
    return {**person, "flight_id": flight_no, "seat_count": seats, **values}


def booking(booking_id: str, flight_no: int = 1, seats: int = 1, **values) -> dict:
    row = {
        "id": booking_id,
        "total_price": Decimal("100.00"),
        "status": "CONFIRMED",
        "created_at": LONG_AGO,
        "updated_at": LONG_AGO,
    }
    return {**passenger(flight_no, seats), **row, **values}


def event(
    user: str,
    kind: str,
    time: str | datetime,
    movie: str = "m1",
    progress: int = 0,
    **values,
) -> dict:
    row = {
        "event_id": f"e{next(_row_numbers)}",
        "user_id": user,
        "movie_id": movie,
        "event_type": kind,
    }
    event_time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return {
        **row,
        "event_time": event_time,
        "device_type": "TV",
        "session_id": "s",
        "progress_seconds": progress,
        **values,
    }


def random_events(seed: int, size: int = 600) -> list[dict]:
    """Generate shuffled events for a few users, with edge-case ids, tied timestamps, duplicates and boundary-value gaps."""
    rng = random.Random(seed)
    users = ["guest"] * 8 + [
        "",
        " ",
        "Ann",
        "ann",
        "ann ",
        "ünï",
        "😀",
        *(f"u{number}" for number in range(12)),
    ]
    events = []
    for _ in range(size):
        # The date range covers the start of daylight saving time in the test session's time zone.
        event_time = datetime(2025, 3, 3) + timedelta(
            days=rng.choice([0, 1, 2, 5, 6, 7, 8, 9, 17, 40]),
            hours=rng.choice([0, 2, 3, 6, 21]),
        )
        event_time += timedelta(seconds=rng.choice([-1, 0, 0, 1, 600, 601]))
        event_type = rng.choice(EVENT_TYPES + ("VIEW_STARTED",))
        movie = (
            "search"
            if event_type == "SEARCHED"
            else rng.choice(["m1", "m1", "M1", 'quo"te\\', "é"])
        )
        details = {
            "device_type": rng.choice(DEVICE_TYPES),
            "session_id": rng.choice(["undefined", "undefined", "s"]),
        }
        events.append(
            event(
                rng.choice(users),
                event_type,
                event_time,
                movie,
                rng.choice([-5, 0, 30, 90, 2**31 - 1]),
                **details,
            )
        )
    events += rng.choices(events, k=size // 10)
    rng.shuffle(events)
    return events


def _assign_seq_and_timestamps(
    rng: random.Random, requests: list[dict], interval_seconds: int
) -> list[dict]:
    """Assign sparse sequence numbers and jittered timestamps that may be tied or out of order."""
    return [
        {
            "seq": 300_000 * index - 5_000_000,
            "requested_at": at(interval_seconds * (index + rng.randint(-3, 3))),
            **request,
        }
        for index, request in enumerate(requests)
    ]


def high_contention_shop(seed: int, size: int = 250) -> dict[str, list[dict]]:
    """Generate shop tables where nearly every request contends on stock, promo usage or per-user limits."""
    rng = random.Random(seed)
    products = [
        product(number, rng.randint(0, 30), rng.choice(["0.01", "10.05", "999999.99"]))
        for number in range(6)
    ]
    products += [product(6, 10**6), product(7, status="INACTIVE")]
    promos = [
        promo(0, "90", max_uses=4, current_uses=3),
        promo(
            1,
            "25",
            discount_type="FIXED_AMOUNT",
            max_uses=2,
            current_uses=None,
            min_order_amount=Decimal("20"),
        ),
        promo(2, max_uses=3, current_uses=5),
        promo(3, valid_until=at(size * 5), current_uses=1),
        promo(4, active=None),
    ]
    user_by_order = {number: rng.choice([0, 0, 0, *range(16)]) for number in range(24)}
    statuses = ["CREATED"] * 6 + ["PAYMENT_PENDING", "PAID"]
    orders = [
        order(
            number,
            user,
            status=rng.choice(statuses),
            promo_code_id=rng.choice([None, *map(uid, range(6))]),
        )
        for number, user in user_by_order.items()
    ]

    def random_cart() -> list[dict]:
        choices = [0, 0, 0, *range(7)] * 4 + [7, 8]
        return cart(
            *(
                (rng.choice(choices), rng.randint(1, 4))
                for _ in range(rng.randint(1, 3))
            )
        )

    def random_request() -> dict:
        order_no = rng.choice([0, 0, 0, *range(25)])
        target = {
            "target_id": rng.choice([uid(order_no), uid(order_no).upper()]),
            "user_id": uid(
                user_by_order.get(order_no, 0) if rng.random() < 0.95 else 99
            ),
        }
        promo_code = rng.choice(
            [
                None,
                None,
                "bad",
                *(f"CODE_{number}" for number in [0, 0, 1, 1, 2, 3, 4, 5]),
            ]
        )
        patch = rng.choice(
            [
                {"stock": rng.randint(0, 12)},
                {"price": Decimal("3.33")},
                {"status": "ACTIVE"},
                {"stock": -1},
            ]
        )
        weighted_payloads = {
            "CREATE_ORDER": (
                40,
                {
                    "user_id": uid(rng.randint(0, 50)).upper(),
                    "cart": random_cart(),
                    "promo_code": promo_code,
                },
            ),
            "UPDATE_ORDER": (40, {**target, "cart": random_cart()}),
            "CANCEL_ORDER": (6, target),
            "UPDATE_PRODUCT": (10, {"target_id": uid(rng.randint(0, 8)), **patch}),
            "ARCHIVE_PRODUCT": (1, {"target_id": uid(rng.randint(3, 8))}),
            "CREATE_PRODUCT": (1, product(0)),
        }
        [operation_type] = rng.choices(
            list(weighted_payloads),
            [weight for weight, _ in weighted_payloads.values()],
        )
        return {"operation": operation_type, **weighted_payloads[operation_type][1]}

    return {
        "products": products,
        "promo_codes": promos,
        "shop_orders": orders,
        "order_items": [
            item(
                rng.randint(0, 25),
                rng.randint(0, 8),
                rng.choice([-1, 0, 1, 1, 2, 3, 5]),
            )
            for _ in range(50)
        ],
        "user_operations": [
            operation(
                rng.randint(0, 20),
                rng.choice(["CREATE_ORDER", "UPDATE_ORDER"]),
                rng.choice([None, -60, -1, 300]),
            )
            for _ in range(12)
        ],
        "api_requests": _assign_seq_and_timestamps(
            rng, [random_request() for _ in range(size)], 10
        ),
    }


def high_contention_flights(seed: int, size: int = 300) -> dict[str, list[dict]]:
    """Generate low-capacity flights and requests that retry booking ids across flights, interleaved with releases."""
    rng = random.Random(seed)

    def random_flight_id() -> int | None:
        return rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 9, None])

    def random_request() -> dict:
        operation_type = rng.choice(
            ["RESERVE_SEATS"] * 5
            + ["RELEASE_SEATS"] * 5
            + ["CANCEL_BOOKING"] * 2
            + ["CREATE_BOOKING"]
        )
        target_id = rng.choice(
            [None, " ", "B1", *["b50"] * 12, *(f"b{number}" for number in range(60))]
        )
        return {
            "operation": operation_type,
            "target_id": target_id,
            **passenger(
                random_flight_id(), rng.choice([0, 1, 1, 1, 2, 2, 3, 5, 2**31 - 1])
            ),
        }

    statuses = ["ACTIVE", "ACTIVE", "ACTIVE", "RELEASED", "EXPIRED"]
    return {
        "flights": [
            flight(number, rng.randint(0, 8), total_seats=8) for number in range(1, 5)
        ],
        "seat_reservations": [
            reservation(
                f"b{number}",
                random_flight_id() or 9,
                rng.randint(1, 6),
                rng.choice(statuses),
            )
            for number in range(15)
        ],
        "bookings": [
            booking(f"b{number}", status=rng.choice(["CONFIRMED"] * 3 + ["CANCELLED"]))
            for number in range(5, 30)
        ],
        "api_requests": _assign_seq_and_timestamps(
            rng, [random_request() for _ in range(size)], 1
        ),
    }


def log_line(request_id: str = "r", **values) -> str:
    fields = {
        "request_id": request_id,
        "method": "GET",
        "endpoint": "/products",
        "status_code": 200,
        "duration_ms": 5,
    }
    return json.dumps({**fields, "timestamp": "2025-04-14T00:00:00Z", **values})


def random_log(seed: int, size: int = 400) -> list[dict]:
    """Generate logs for three servers with failure bursts, truncated lines, duplicates and unevenly spaced line ids."""
    rng = random.Random(seed)
    lines, line_id = [], -3_000_000
    for index in range(size):
        line_id += rng.choice([1] * 12 + [900_000, 5_000_000])
        text = log_line(
            f"r{rng.randrange(size)}",
            method=rng.choice(["GET", "POST", "POST"]),
            endpoint=rng.choice(
                [
                    "/orders",
                    "/orders",
                    "/orders/",
                    f"/a/{uid(1)}/{uid(2).upper()}",
                    f"/a/{uid(1)}x",
                    uid(3),
                ]
            ),
            status_code=rng.choice(
                [503, 504, 503, 200]
                if index // 40 % 2
                else [200, 201, 429, 429, 500, 503]
            ),
            duration_ms=rng.choice([0, 1, 7, 250, 3_000_000, 90_000_000])
            + rng.randrange(5),
            timestamp=f"{at(rng.randint(-90, 400)).isoformat()}{rng.choice(['', '.5', '.123456789'])}Z",
            user_id=rng.choice(
                [None, uid(rng.randint(0, 20)), uid(rng.randint(0, 20)).upper()]
            ),
        )
        lines.append(
            {
                "line_id": line_id,
                "instance_id": rng.choice("aaabc"),
                "line_text": rng.choice([text] * 20 + [text[:-1], ""]),
            }
        )
    return lines


def random_timetable(seed: int, size: int = 160) -> list[dict]:
    """Generate flights around one hub, scheduled so that layover durations hit their exact boundary values."""
    rng = random.Random(seed)
    airports = ["HUB"] * 3 + ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG", "hub"]
    flights = []
    for number in range(100, 100 + size):
        departure = at(3600 * rng.randrange(0, 120, 3))
        times = {
            "departure_time": departure,
            "arrival_time": departure
            + timedelta(minutes=rng.choice([-5, 135, 135, 136, 179, 180, 180])),
        }
        route = {
            "origin": rng.choice(airports),
            "destination": rng.choice(airports),
            "price": Decimal(rng.choice([10, 10, 20, 30, 500])),
        }
        flights.append(
            flight(
                number,
                rng.randint(0, 9),
                status=rng.choice(["SCHEDULED"] * 9 + ["scheduled", "CANCELLED"]),
                **times,
                **route,
            )
        )
    return flights


def all_searches(flights: list[dict]) -> list[dict]:
    airports = sorted({row["origin"] for row in flights})
    return [
        {
            "operation": "SEARCH_FLIGHTS",
            "origin": origin,
            "destination": destination,
            "travel_date": day,
        }
        for origin in airports
        for destination in airports
        for day in ("2025-04-14", "2025-04-15", "2025-04-17")
    ]


def _edge_case_requests(rng: random.Random, size: int) -> list[dict]:
    """Generate requests across operations, with fields sampled from valid, boundary and invalid values."""
    choices = {
        "user_id": [uid(0), uid(1).upper(), "traveller", None, "\t ", uid(0) + "\n"],
        "target_id": [uid(1), uid(2).upper(), uid(77), "b6", None, "", f" {uid(1)}"],
        "name": ["new name", " ", "😀" * 255, None, "", "x" * 256],
        "description": [None, "", "d" * 4000, "d" * 4001],
        "price": [Decimal("0.01"), Decimal("10.05"), None, Decimal("0")],
        "stock": [0, 2**31 - 1, None, -1],
        "category": ["tools", None, None, "Tools", "", "c" * 101],
        "status": ["ACTIVE", None, None, "INACTIVE", "active", ""],
        "page_no": [None, 0, 1, 2, -1, 2**31 - 1],
        "page_size": [None, 1, 3, 100, 0, 101],
        "cart": [
            cart((1, 999)),
            cart(*[(2, 1)] * 50),
            None,
            [],
            [None],
            cart((1, None)),
            cart((1, 1000)),
            cart(*[(2, 1)] * 51),
        ],
        "promo_code": [None, "CODE_0", "", "code_0", "CODE_0\n"],
        "flight_id": [1, 101, 102, 9, None],
        "seat_count": [1, 2**31 - 1, 0, None],
        "passenger_name": ["Pat Example", " ", "n" * 256, " ", None],
        "passenger_email": [
            "pat@example.test",
            "Ü@host",
            "a..b@c",
            "a@b@c",
            "a b@c",
            "a@c.",
            "a@c\n",
            "a." * 9000 + "a@c",
            None,
        ],
        "origin": ["HUB", "AAA", " ", None],
        "destination": ["BBB", "HUB", "bbb", ""],
        "travel_date": [
            "2025-04-14",
            None,
            " ",
            "2025-02-30",
            "2025-4-14",
            "2025-04-14 ",
            "any",
        ],
    }
    operations = [
        *(f"{verb}_PRODUCT" for verb in ("CREATE", "UPDATE", "ARCHIVE", "GET")),
        *("LIST_PRODUCTS", "SEARCH_FLIGHTS", "GET_FLIGHT"),
        *(f"{verb}_ORDER" for verb in ("CREATE", "UPDATE", "CANCEL")),
        *("CREATE_BOOKING", "GET_BOOKING", "LIST_BOOKINGS"),
    ]
    return [
        {
            "operation": rng.choice(operations),
            **{
                name: values[0] if rng.random() < 0.5 else rng.choice(values)
                for name, values in choices.items()
            },
        }
        for _ in range(size)
    ]


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small edge-case dataset for every table except the topic."""
    shop = high_contention_shop(seed)
    flights = high_contention_flights(seed)
    timetable = random_timetable(seed)
    extra_requests = sequence_requests(
        *_edge_case_requests(random.Random(seed), 900), *all_searches(timetable)
    )
    requests = shop["api_requests"] + flights["api_requests"] + extra_requests
    return {
        **shop,
        **flights,
        "flights": flights["flights"] + timetable,
        "api_requests": [
            {**request, "seq": 70_000 * index} for index, request in enumerate(requests)
        ],
        "movie_events": random_events(seed),
        "access_log": random_log(seed),
    }
