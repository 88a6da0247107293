"""Builders for small marketplace test datasets. All ids, addresses and comments are synthetic."""

import csv
import io
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS

Rows = list[dict]


def write_part(data_dir: Path | str, table: str, part: int, rows: Rows) -> None:
    """Write one Parquet part file to a table. Columns missing from a row are written as null."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])),
        path / f"part-{part}.parquet",
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables. Omitted tables are empty, and tables over 100 rows are split into three part files."""
    for name in INPUT_SCHEMAS:
        rows = tables.get(name, [])
        num_parts = 3 if len(rows) > 100 else 1
        for part in range(num_parts):
            write_part(data_dir, name, part, rows[part::num_parts])
    return str(data_dir)


def read_rows(data_dir: Path | str, table: str) -> Rows:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_exports(export_dir: Path, data_dir: str, line_ending: str = "\n") -> str:
    """Export each raw table of ``data_dir`` as one CSV file."""
    for table, schema in RAW_SCHEMAS.items():
        with (export_dir / f"{table}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, schema.names, lineterminator=line_ending)
            writer.writeheader()
            writer.writerows(read_rows(data_dir, table))
    return str(export_dir)


def at(time: str | None) -> datetime | None:
    return time and datetime.fromisoformat(time)


def order(
    order_id: str,
    status: str | None = "delivered",
    customer: str | None = None,
    purchase: str | None = "2018-01-01 10:00",
    approval: str | None = None,
    handover: str | None = None,
    delivery: str | None = None,
    estimate: str | None = None,
) -> dict:
    timestamps = map(at, (purchase, approval, handover, delivery, estimate))
    return dict(
        zip(
            RAW_SCHEMAS["raw_orders"].names,
            (order_id, customer, status, *timestamps),
            strict=True,
        )
    )


def item(
    order_id: str | None,
    price: str | None = "10",
    product: str | None = None,
    seller: str | None = None,
    number: int | None = 1,
    freight: str = "0",
) -> dict:
    values = (
        order_id,
        number,
        product,
        seller,
        None,
        price and Decimal(price),
        Decimal(freight),
    )
    return dict(zip(RAW_SCHEMAS["raw_order_items"].names, values, strict=True))


def review(
    review_id: str | None,
    order_id: str | None,
    score: int | None,
    answered_at: str | None = None,
) -> dict:
    values = (review_id, order_id, score, None, None, None, at(answered_at))
    return dict(zip(RAW_SCHEMAS["raw_order_reviews"].names, values, strict=True))


def update(
    update_id: int, changed_at: str, received_at: str, changed_order: dict
) -> dict:
    return {
        "update_id": update_id,
        "changed_at": at(changed_at),
        "received_at": at(received_at),
        **changed_order,
    }


def landed(file_id: int, table: str, content: str) -> dict:
    return {
        "file_id": file_id,
        "table_name": table,
        "landed_at": at("2018-10-01"),
        "content": content,
    }


def edge_case_marketplace(seed: int, orders: int = 1500) -> dict[str, Rows]:
    """Generate tables with nulls, ties, duplicates, orphaned foreign keys and hot keys covering a third of the rows."""
    return _Generator(seed, orders).tables()


class _Generator:
    CITIES = (
        "São Tomé",
        "sao tome",
        "SÃO TOMÉ ",
        "São Tomé",
        "Søo Tome",
        'Vila, "Nova"',
        "",
    )
    STATES = ("AA", "AA", "BB", "CC", "DD", "EE", "aa", "ÉÉ")
    STATUSES = ("delivered",) * 14 + (
        "shipped",
        "shipped",
        "canceled",
        "unavailable",
        "Delivered",
        "delivered ",
    )
    COMMENTS = (
        "ok",
        "a,b",
        'said "no"',
        "two\nlines",
        "two\r\nlines ",
        "back\\slash\\",
        "😀",
        "￥",
        " ",
    )
    CATEGORIES = ("casa",) * 12 + (
        "moda",
        "MODA",
        "jogos",
        "livros",
        "água",
        "som",
        "arte",
        "Unknown",
    )
    # The first date has a DST gap: the test session's time zone skips from 00:00 to 01:00.
    DAYS = (
        "2017-10-15",
        "2016-12-30",
        "2017-02-27",
        "2017-12-31",
        "2018-05-29",
        "2018-08-27",
    )

    def __init__(self, seed: int, orders: int):
        self.random = random.Random(seed)
        self.sizes = {
            "o": orders,
            "c": orders,
            "u": orders // 2,
            "r": orders,
            "p": 400,
            "s": 37,
            "z": 60,
        }

    def tables(self) -> dict[str, Rows]:
        num_orders = self.sizes["o"]
        raw_tables = {
            "raw_customers": [
                (f"c{n}", self.key("u"), *self.address()) for n in range(num_orders)
            ],
            "raw_geolocation": self.with_copies([self.point() for _ in range(300)]),
            "raw_sellers": [(f"s{n}", *self.address()) for n in range(self.sizes["s"])],
            "raw_products": [self.product(n) for n in range(self.sizes["p"])],
            "raw_orders": [self.order(f"o{n}") for n in range(num_orders)],
            "raw_order_items": self.with_copies(
                [self.item() for _ in range(4 * num_orders)]
            ),
            "raw_order_payments": self.with_copies(
                [self.payment() for _ in range(2 * num_orders)]
            ),
            "raw_order_reviews": self.with_copies(
                [self.review() for _ in range(3 * num_orders)]
            ),
            "raw_category_translation": [
                ("casa", "home"),
                ("casa", "home"),
                ("casa", "House"),
                ("moda", None),
                (None, "nothing"),
                ("jogos", "leisure"),
                ("livros", "leisure"),
                ("som", "Écoute"),
            ],
        }
        all_tables = {
            **raw_tables,
            "order_updates": self.updates(num_orders),
            "landing_files": self.files(raw_tables),
        }
        return {
            name: [
                dict(zip(INPUT_SCHEMAS[name].names, row, strict=True)) for row in rows
            ]
            for name, rows in all_tables.items()
        }

    def maybe(self, value: object) -> object:
        return None if self.random.random() < 0.06 else value

    def pick(self, values: Sequence) -> object:
        return self.maybe(self.random.choice(values))

    def key(self, prefix: str) -> object:
        """Return a random key: the hot key about a third of the time, and occasionally an orphaned key or null."""
        is_hot = self.random.random() < 1 / 3
        return self.maybe(
            f"{prefix}{7 if is_hot else self.random.randrange(int(self.sizes[prefix] * 1.1))}"
        )

    def amount(self) -> object:
        return self.pick(
            [
                Decimal(text)
                for text in (
                    "0",
                    "0.01",
                    "5.50",
                    "10",
                    "10",
                    "19.99",
                    "1234.50",
                    "-5.50",
                )
            ]
        )

    def moment(self) -> datetime:
        return at(self.random.choice(self.DAYS)) + self.delay()

    def delay(self) -> timedelta:
        days = self.random.choice((-1, 0, 0, 0, 1, 2, 3, 5, 10))
        return timedelta(
            days=days, seconds=self.random.choice((0, 0, 0.25, 59.5, 1800, 3599, 86399))
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def address(self) -> tuple:
        return self.key("z"), self.pick(self.CITIES), self.pick(self.STATES)

    def point(self) -> tuple:
        zip_prefix, city, state = self.address()
        spread = self.random.choice((1, 1, 1, 40))
        lat, lng = (
            Decimal(f"{centre + self.random.uniform(-spread, spread):.15f}")
            for centre in (-20, -45)
        )
        return zip_prefix, self.maybe(lat), self.maybe(lng), city, state

    def product(self, number: int) -> tuple:
        return (
            f"p{number}",
            self.pick(self.CATEGORIES),
            *(self.pick(range(0, 900, 50)) for _ in range(7)),
        )

    def order(self, order_id: str) -> tuple:
        timestamps = [self.moment()]
        for _ in range(3):
            timestamps.append(timestamps[-1] + self.delay())
        timestamps.append(timestamps[-1] + self.delay() - self.delay())
        return (
            order_id,
            self.key("c"),
            self.pick(self.STATUSES),
            *map(self.maybe, timestamps),
        )

    def item(self) -> tuple:
        ids = self.key("o"), self.pick((1, 2, 3)), self.key("p"), self.key("s")
        return *ids, self.maybe(self.moment()), self.amount(), self.amount()

    def payment(self) -> tuple:
        payment_type = self.pick(
            ("credit_card", "Credit_Card", "voucher", "voucher ", "")
        )
        return (
            self.key("o"),
            self.pick((1, 2)),
            payment_type,
            self.pick((0, 1, 12)),
            self.amount(),
        )

    def review(self) -> tuple:
        comments = self.pick(self.COMMENTS), self.pick(self.COMMENTS)
        times = (
            self.random.choice(
                (None, at("2018-01-01"), at("2018-01-02"), at("2018-07-01"))
            )
            for _ in range(2)
        )
        return self.key("r"), self.key("o"), self.pick(range(6)), *comments, *times

    def updates(self, count: int) -> list[tuple]:
        rows = []
        for update_id in self.random.sample(range(-count, count), count):
            event_ts = self.moment()
            rows.append(
                (
                    update_id,
                    event_ts,
                    event_ts + 30 * abs(self.delay()),
                    *self.order(self.key("o") or "new"),
                )
            )
        return self.with_copies(rows)

    def files(self, raw_tables: dict[str, list[tuple]]) -> list[tuple]:
        """Sample the raw tables into CSV landing files, deliberately including corrupt records and duplicate files."""
        contents = [
            ("raw_orders", ""),
            ("raw_sellers", "only,a,header"),
            ("raw_unheard_of", "a,b\n1,2\n"),
        ]
        for table, rows in list(raw_tables.items()) * 3:
            buffer = io.StringIO()
            quoting = self.random.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
            writer = csv.writer(
                buffer,
                quoting=quoting,
                lineterminator=self.random.choice(("\n", "\r\n")),
            )
            writer.writerows(
                [
                    RAW_SCHEMAS[table].names,
                    *map(self.record, self.random.choices(rows, k=80)),
                ]
            )
            contents.append(
                (table, buffer.getvalue().rstrip(self.random.choice(("", "\r\n"))))
            )
        contents = self.with_copies(contents)
        return [
            (file_id, table, self.moment(), content)
            for file_id, (table, content) in enumerate(contents)
        ]

    def record(self, row: tuple) -> list:
        fields = [
            value.replace(microsecond=0) if isinstance(value, datetime) else value
            for value in row
        ]
        corrupt_variants = (
            [],
            fields[1:],
            [*fields, ""],
            [None, *fields[1:]],
            [*fields[:-1], "n/a"],
        )
        return (
            self.random.choice(corrupt_variants)
            if self.random.random() < 0.15
            else fields
        )
