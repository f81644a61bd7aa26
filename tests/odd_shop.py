"""Generate a small shop dataset full of edge cases. All data, including the malformed text, is synthetic.

IDs and timestamps are drawn from small pools to produce duplicate keys, tied timestamps, and time gaps that
fall exactly on the jobs' thresholds or one tick past them.
"""

import datetime
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import to_epoch_millis
from tillstream.schemas import (
    MONEY,
    ORDER_DETAIL_SCHEMA,
    ORDER_INFO_SCHEMA,
    TABLE_SCHEMAS,
    TIME,
)
from tillstream.sources.tables import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY: pa.decimal128(16, 2),
    TIME: pa.timestamp("us"),
}
_MISSING = object()
_MALFORMED_PAYLOADS = [
    None,
    "",
    "plain text",
    "null",
    "[]",
    "7",
    '"text"',
    '[{"id":1}]',
    '{"id":1} x',
    '{"id":1}{"id":2}',
    "{}",
]
_PAGES = ["home", "product", "cart", "checkout", "payment"]
_WORDS = [
    "Red",
    "RED",
    "red手机",
    "手机",
    "机 手",
    "infrared",
    "ＲＥＤ",
    "Café",
    "cafe",
    "wireless",
    "绿茶",
    "<em>",
    "😀",
    "\t",
]
_DAYS = [
    (2, 20),
    (2, 27),
    (2, 28),
    (2, 29),
    (3, 1),
    (3, 1),
    (3, 1),
    (3, 2),
    (3, 5),
    (3, 7),
    (3, 8),
    (3, 10),
]


class _DataGenerator(random.Random):
    def one_of(self, *choices):
        return self.choice(choices)

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.85 else self.choice(edge_cases)

    def fields(self, **fields) -> dict:
        present = [
            (name, value) for name, value in fields.items() if value is not _MISSING
        ]
        return dict(self.sample(present, len(present)))

    def time(self) -> datetime.datetime:
        start = datetime.datetime(2024, *self.choice(_DAYS), self.one_of(0, 0, 2, 20))
        return start + datetime.timedelta(
            seconds=self.one_of(-1, 0, 0, 1, 5, 59, 60, 600, 601, 1800)
        )

    def later(self, time: datetime.datetime) -> datetime.datetime:
        delay = self.one_of(
            0,
            0,
            0,
            0,
            1.5,
            5,
            600,
            600.000001,
            -600,
            86400,
            86400.001,
            -86400,
            3 * 86400,
        )
        return time + datetime.timedelta(seconds=delay)

    def title(self) -> str | None:
        return self.mostly(
            self.one_of(" ", "-", "  ").join(
                self.choices(_WORDS, k=self.randint(1, 7))
            ),
            None,
            "",
            "!",
        )

    def number(self, value: int):
        edge_cases = (
            _MISSING,
            None,
            "",
            "x-1",
            f" {value}",
            f"00{value}",
            f"{value}.0",
            "9" * 20,
            -value,
        )
        return self.mostly(self.one_of(value, str(value)), *edge_cases)

    def amount(self):
        edge_cases = (_MISSING, None, "", "n/a", "1.005", "-1.005", 2.5, 7, "1" * 17)
        return self.mostly(
            f"{self.randint(-5, 40)}.{self.one_of('00', '50', '99')}", *edge_cases
        )

    def written(self, time: datetime.datetime):
        edge_cases = (
            _MISSING,
            None,
            "",
            "0000-00-00 00:00:00",
            "2024-02-30 01:00:00",
            str(time.date()),
            time.isoformat(),
        )
        return self.mostly(str(time), *edge_cases)

    def near_order(self, order_id: int) -> datetime.datetime:
        offset_seconds = self.one_of(
            0, 0, 0, 1, -1, 300, 600, -600, 601, -601, 1200, 86400
        )
        return _DataGenerator(order_id).time() + datetime.timedelta(
            seconds=offset_seconds
        )

    def header(self) -> tuple[datetime.datetime, dict]:
        order_id = self.randint(50, 90)
        created_at = self.near_order(order_id)
        return created_at, self.fields(
            id=self.number(order_id),
            user_id=self.number(self.randint(1, 16)),
            province_id=self.number(self.randint(1, 5)),
            order_status=self.mostly(
                self.one_of("UNPAID", "PAID", "PAID", "CANCELLED", "REFUNDED"),
                None,
                "",
                "paid",
            ),
            **{
                name: self.amount()
                for name, dtype in ORDER_INFO_SCHEMA.items()
                if dtype == MONEY
            },
            **{
                name: self.written(self.near_order(order_id))
                for name in ("expire_time", "operate_time")
            },
            refundable_time=self.written(self.time()),
            create_time=self.written(created_at),
        )

    def line(self) -> tuple[datetime.datetime, dict]:
        order_id = self.randint(55, 95)
        created_at = self.near_order(order_id)
        return created_at, self.fields(
            id=self.number(self.randint(280, 400)),
            order_id=self.number(order_id),
            sku_id=self.number(self.randint(1, 30)),
            sku_num=self.number(self.randint(1, 3)),
            sku_name=self.title(),
            create_time=self.written(created_at),
            **{
                name: self.amount()
                for name, dtype in ORDER_DETAIL_SCHEMA.items()
                if dtype == MONEY
            },
        )

    def user(self) -> tuple[datetime.datetime, dict]:
        return self.time(), self.fields(
            id=self.number(self.mostly(self.randint(1, 16), 123456789012)),
            birthday=self.one_of(
                "1990-03-01",
                "2004-03-06",
                "2030-01-01",
                "0000-00-00",
                "1990-3-1",
                "",
                None,
                _MISSING,
            ),
            gender=self.one_of("M", "F", " ", "", None, _MISSING),
            motto=self.mostly(_MISSING, "加油", ""),
            name=self.mostly(_MISSING, "a user's name"),
        )

    def province(self) -> tuple[datetime.datetime, dict]:
        name = self.one_of("North", "South", "", None)
        code = self.one_of("XZ-1", "XZ-2", "", _MISSING)
        return self.time(), self.fields(
            id=self.number(self.randint(1, 5)), name=name, iso_3166_2=code
        )

    def change(self) -> tuple[datetime.datetime, dict]:
        row_factories = {
            "order_info": self.header,
            "order_detail": self.line,
            "user_info": self.user,
        }
        name, make_row = self.mostly(
            self.choice(list(row_factories.items())), ("base_province", self.province)
        )
        times, rows = zip(*(make_row() for _ in range(self.one_of(1, 1, 2, 4))))
        return times[0], self.fields(
            table=self.mostly(
                name, name, name.upper(), "order_info_archive", None, _MISSING
            ),
            type=self.mostly(
                self.one_of("INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE"),
                "insert",
                "ALTER",
                _MISSING,
            ),
            pkNames=self.mostly(
                ["id"],
                ["id", "other"],
                ["gender", "id"],
                ["user_id"],
                [],
                "id",
                None,
                _MISSING,
            ),
            data=self.mostly(
                rows,
                [],
                None,
                _MISSING,
                "rows",
                rows[0],
                [5, *rows, None, "text", [], {}],
            ),
        )

    def visit(self) -> list[tuple[datetime.datetime, dict]]:
        time, device = self.time(), self.randint(1, 14)
        mid = self.mostly(
            f"d{device}", "d1", "D1", "d1 ", "设备😀", "ｄ", 7, "7", "", None, _MISSING
        )
        uid = self.one_of(
            _MISSING,
            self.mostly(self.one_of(device, str(device)), None, "", f"0{device}", "d1"),
        )
        events = []
        last_page_id = self.mostly(_MISSING, None, None, "")
        for page_id in _PAGES[self.one_of(0, 0, 1) : self.randint(2, 5)]:
            time += datetime.timedelta(
                milliseconds=self.one_of(0, 0, 1, 1, -1, 60_000, 1_800_000, 1_800_001)
            )
            ts = to_epoch_millis(time)
            page = self.fields(
                page_id=self.mostly(page_id, "", None, "Cart", "home"),
                last_page_id=last_page_id,
                keyword=self.one_of(
                    _MISSING, _MISSING, self.choice(_WORDS), self.title()
                ),
                item=self.one_of(_MISSING, "", 1, "1", "2"),
            )
            common = self.fields(
                mid=mid,
                uid=uid,
                ar=self.one_of(1, "2", None),
                ch=self.one_of("web", "WEB", "", None),
            )
            event = self.fields(
                common=self.mostly(common, common, common, None, "text", [common]),
                page=self.mostly(page, {}, None, _MISSING, "home", "", []),
                start=self.mostly(
                    _MISSING,
                    {"page": {"last_page_id": "nested"}},
                    {"last_page_id": "nested"},
                ),
                ts=self.mostly(
                    ts,
                    str(ts),
                    ts * 1000,
                    -ts,
                    "soon",
                    None,
                    _MISSING,
                    5,
                    ts + 366 * 86_400_000,
                    1.5,
                ),
            )
            events.append((time, event))
            last_page_id = page_id
        return events

    def payload(self, body: dict) -> str | None:
        text = json.dumps(
            body,
            ensure_ascii=self.random() < 0.5,
            separators=self.one_of((",", ":"), (" , ", " : ")),
        )
        escaped = text.replace("page", "p\\u0061ge").replace("_info", "_\\u0069nfo")
        malformed = (
            text[:-1],
            text[: len(text) // 2],
            self.choice(_MALFORMED_PAYLOADS),
        )
        return self.mostly(text, escaped, escaped, f" {text}\n", *malformed)

    def topic(
        self, name: str, messages: list[tuple[datetime.datetime, dict]]
    ) -> list[tuple]:
        deliveries = [(self.later(time), self.payload(body)) for time, body in messages]
        deliveries += [
            (self.later(time), payload)
            for time, payload in self.sample(deliveries, len(deliveries) // 10)
        ]
        deliveries.sort(key=lambda message: message[0])
        rows = [
            (10 * i, self.randrange(3), name, time, None, payload)
            for i, (time, payload) in enumerate(deliveries)
        ]
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def snapshot_row(self, schema, **overrides) -> tuple:
        def generate_value(dtype: str):
            if dtype == TIME:
                return self.time() + datetime.timedelta(
                    microseconds=self.mostly(0, 1, 999_999)
                )
            return Decimal(self.one_of(0, 0, 250, 1000, 1000, -500, 333)) / 100

        values = (
            self.mostly(
                overrides[name] if name in overrides else generate_value(schema[name]),
                None,
            )
            for name in schema
        )
        return overrides["id"], *list(values)[1:]


def tables(seed: int) -> dict[str, list[tuple]]:
    generator = _DataGenerator(seed)
    random_id = generator.randint
    birthdays = [
        datetime.date(year, 3, 6)
        for year in (1901, 1994, 2004, 2030, *range(1980, 2012, 3))
    ]
    return {
        "app_log": generator.topic(
            "log", [event for _ in range(350) for event in generator.visit()]
        ),
        "db_changes": generator.topic(
            "changes", [generator.change() for _ in range(500)]
        ),
        "order_info_feed": generator.topic(
            "headers", [generator.header() for _ in range(130)]
        ),
        "order_detail_feed": generator.topic(
            "lines", [generator.line() for _ in range(300)]
        ),
        "order_info": [
            generator.snapshot_row(
                ORDER_INFO_SCHEMA,
                id=key,
                user_id=random_id(1, 16),
                province_id=random_id(1, 13),
                order_status="PAID",
            )
            for key in range(-2, 70)
        ],
        "order_detail": [
            generator.snapshot_row(
                ORDER_DETAIL_SCHEMA,
                id=key,
                order_id=random_id(1, 75),
                sku_id=random_id(-2, random_id(0, 14)),
                sku_num=2,
                sku_name=generator.title(),
            )
            for key in range(-150, 320)
        ],
        "user_info": [
            (
                key,
                generator.mostly(generator.choice(birthdays), None),
                generator.one_of("M", "M", "F", "F", "m", "", None),
            )
            for key in (*range(1, 15), -3, 123456789012)
        ],
        "base_province": [
            (1, "North", "100", "XZ-10", "XZ-N"),
            (2, "North", "", None, "XZ-S"),
            (3, "", "3", "", None),
        ],
        "saved_offsets": [
            ("dau_app_group", "log", 0, 4000),
            ("dau_app_group", "log", 1, 10**9),
            ("dau_app_group", "retired", 2, 0),
            ("audit", "log", 2, 0),
            ("audit", "changes", 9, 5),
        ],
    }


def write_tables(data_dir: str, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every shop table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()]
        )
        rows = [dict(zip(schema, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), table_path(data_dir, name)
        )
