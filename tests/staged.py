"""Helpers for building small staging folders in tests. All names, addresses and malformed lines are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.feeds import CUSTOMER_IMAGE, DELIVERY, FEEDS, Columns
from tillhouse.sources.staging import ARCHIVED_LINE_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
_TABLE_SCHEMAS = {
    **{f"{feed.name}_feed": {**feed.columns, **DELIVERY} for feed in FEEDS},
    "landing_lines": ARCHIVED_LINE_COLUMNS,
}


def _to_arrow_fields(columns: Columns) -> list[pa.Field]:
    return [
        pa.field(
            name, _ARROW_TYPES.get(dtype) or pa.struct(_to_arrow_fields(CUSTOMER_IMAGE))
        )
        for name, dtype in columns.items()
    ]


def stage(folder: Path, parts: int = 1, **tables: Sequence[Mapping]) -> str:
    """Append rows to a staging folder as ``parts`` new Parquet files per table. Omitted columns are null."""
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [
            {"batch_no": 1, **row} for row in tables.get(name.removesuffix("_feed"), ())
        ]
        table_dir = folder / f"{name}.parquet"
        if table_dir.exists() and not rows:
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(parts):
            table = pa.Table.from_pylist(
                rows[part::parts], pa.schema(_to_arrow_fields(columns))
            )
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
    return str(folder)


class EdgeCaseGenerator:
    """Generate rows from small pools of edge-case values, so nulls, ties, duplicates and boundary values are common.

    Keys are skewed: the first ID of each key type appears in about a third of the rows.
    """

    TEXTS = (
        "",
        " ",
        "plain",
        "Plain",
        ' a, "b" ',
        "back\\slash\\",
        "two\nlines\r\n",
        "#1",
        "größe",
        "￮",
        "😀",
    )
    TEXTS += ('""', '"', "\t", "lone\rreturn", "null", "\ufeffmarked")
    DAYS = (
        "03-03",
        "04-07",
        "04-14",
        "04-21",
        "04-27",
        "04-28",
        "05-04",
        "05-11",
        "05-19",
        "05-25",
        "05-26",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values, null: float = 0.08):
        return None if self.random.random() < null else self.random.choice(values)

    def key(self, prefix: str, count: int, null: float = 0.05) -> str | None:
        other_keys = [f"{prefix}{i}" for i in range(1, count)] + [
            "",
            f"{prefix.upper()}1",
            f"{prefix}😀",
        ]
        return self.pick(
            *[f"{prefix}0"] * (len(other_keys) // 2), *other_keys, null=null
        )

    def instant(self) -> datetime:
        day = datetime.fromisoformat(f"2025-{self.random.choice(self.DAYS)}")
        seconds = self.random.choice(
            (0, 0, 0, -0.001, 60, 61, 1800, 1800.000001, 3600, 5400, 7200)
        )
        return day + timedelta(seconds=seconds)

    def time_text(self) -> str | None:
        timestamp = self.instant()
        valid_timestamps = [
            timestamp.isoformat(),
            timestamp.isoformat(" "),
            f"{timestamp.isoformat()}Z",
            f"{(timestamp + timedelta(hours=2)).isoformat()}+02:00",
            f"{(timestamp - timedelta(minutes=210)).isoformat()}-03:30",
            timestamp.date().isoformat(),
        ]
        return self.pick(
            *valid_timestamps * 8,
            "1969-12-31T23:59:59.9995",
            "n/a",
            "",
            "2025-02-30T10:00:00",
            null=0.04,
        )

    def image(self) -> dict:
        return {
            "customer_id": self.key("c", 25),
            "email": self.pick(
                "",
                " ",
                "a@x.test",
                " A@x.test",
                "É@x.test",
                "é@x.test",
                *map(str, range(300)),
            ),
            "first_name": self.pick(*self.TEXTS, null=0.5),
            "last_name": self.pick(*self.TEXTS, null=0.8),
            "registration_date": self.pick(self.time_text(), null=0.5),
            "loyalty_tier": self.pick(
                *("bronze", "silver", "gold") * 3, "Gold", null=0.5
            ),
            "country": self.pick("ZA", "za", "NA", null=0.6),
            "is_active": self.pick(True, False, null=0.5),
            "updated_at": self.time_text(),
        }

    def customers(self) -> dict:
        after = self.image()
        return {
            "op": self.pick("c", "u", "u", "u", "r", "d", "D"),
            "ts_ms": self.pick(
                (self.instant() - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            ),
            "before": self.pick(
                {**self.image(), "customer_id": after["customer_id"]},
                self.image(),
                null=0.3,
            ),
            "after": self.pick(*[after] * 20, dict.fromkeys(after)),
        }

    def orders(self) -> dict:
        return {
            "order_id": self.key("o", 90),
            "customer_id": self.key("c", 28),
            "timestamp": self.time_text(),
            "sales_channel": self.pick("web_shop", "phone", "", null=0.4),
            "currency": self.pick("ZAR", "USD", "EUR", "AUD", "usd", " EUR", null=0.4),
        }

    def order_items(self) -> dict:
        return {
            "order_item_id": self.key("l", 2_000),
            "order_id": self.key("o", 95),
            "product_id": self.key("p", 9),
            "sku": self.key("s", 12),
            "quantity": self.pick(*(1, 2, 3) * 5, 0, -1, 10_000, null=0.04),
            "unit_price": self.pick(
                *(9.5, 20.25) * 8,
                0.0,
                -0.0,
                -3.5,
                0.001,
                float("inf"),
                float("nan"),
                null=0.04,
            ),
        }

    def products(self) -> dict:
        return {
            "product_id": self.pick(self.key("p", 8), "unsold"),
            "sku": self.key("s", 10),
            "name": self.pick(*self.TEXTS, "long " * 6_000),
            "category": self.pick("Tents", "tents", "", null=0.2),
            "weight_kg": self.pick(0.0, -0.0, 1.5, 1e-9, float("nan")),
            "price_usd": self.pick(1.5, 1.5, 99.75, null=0.25),
        }

    def inventory(self) -> dict:
        return {
            "snapshot_id": self.key("n", 60),
            "snapshot_date": self.pick(
                *[f"2025-{day}" for day in self.DAYS], "2025-02-30", "19/05/2025"
            ),
            "product_id": self.key("p", 10),
            "sku": self.key("s", 3),
            "warehouse_id": self.pick("w1", "W1", "", null=0.2),
            "quantity_on_hand": self.pick(0, 25, 26, 30, 30, 30, -1),
            "quantity_reserved": self.pick(0, 1, 5, 30),
            "quantity_available": self.pick(-5, 0, 1, 1, 12, 24, 25, 30),
        }

    def clickstream(self) -> dict:
        session_id = self.key("v", 60)
        return {
            "event_id": self.key("e", 500),
            "session_id": session_id,
            "customer_id": (
                self.key("c", 28, null=0.2)
                if session_id in (None, "v1")
                else self.pick(f"c{session_id[1:]}")
            ),
            "event_type": self.pick(
                *("product_view", "add_to_cart") * 3,
                "purchase",
                "purchase",
                "Purchase",
                "",
            ),
            "event_timestamp": self.time_text(),
            "product_id": self.key("p", 12, null=0.2),
            "page_url": self.pick("/", "/?a=1", "?only", "/größe?x?y", *self.TEXTS),
            "referrer": self.pick("direct", "social", "Social", "", "start", null=0.2),
            "device_type": self.pick(
                "mobile", "mobile", "mobile", "Mobile", "", null=0.2
            ),
            "order_id": self.key("o", 95, null=0.2),
        }

    def _line(self, feed_name: str, is_csv: bool) -> str:
        row = getattr(self, feed_name)()
        if is_csv:
            texts = [
                "" if value is None else " ".join(str(value).splitlines())
                for value in row.values()
            ]
            fields = [
                '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
                for text in texts
            ]
            malformed = [
                fields[:3],
                [*fields, "extra"],
                [*fields[:4], "about 3", '"12,5"'],
                ['""', *fields[1:]],
            ]
            return self.pick(
                *[",".join(fields)] * 8,
                *map(",".join, malformed),
                "",
                "  ",
                "\t",
                null=0,
            )
        valid_json = json.dumps(row)
        invalid_fields = {
            "ts_ms": "soon",
            "referrer": 4711,
            "device_type": True,
            "extra": {"a": [1]},
            "OP": "x",
        }
        invalid_fields["after"] = {
            "is_active": "maybe",
            "customer_id": "c1",
            "email": "",
            "more": [1],
        }
        malformed = [
            valid_json[: len(valid_json) * 3 // 4],
            f"{valid_json} x",
            valid_json * 2,
            json.dumps(row | invalid_fields),
            "stray text",
        ]
        return self.pick(
            *[valid_json] * 8, *malformed, "{}", "[]", "", "  ", "\t", null=0
        )

    def landing_lines(self) -> list[dict]:
        files = [
            ("returns", 9, "returns/a.csv", ["id", "1"]),
            ("orders", 7, "ö/only header.csv", ["ORDER_ID"]),
        ]
        files += [
            ("clickstream", 7, "blank.json", [""]),
            ("products", 8, "no header.csv", ["", "p1,s1"]),
        ]
        for feed in FEEDS:
            for batch_no in (8,) if feed.name == "products" else (7, 8):
                header = (
                    [",".join(feed.columns).upper()] if feed.format == "csv" else []
                )
                lines = header + [
                    self._line(feed.name, bool(header)) for _ in range(40)
                ]
                files.append(
                    (
                        feed.name,
                        batch_no,
                        f"../{feed.name}/drop={batch_no}%.{feed.format}",
                        lines,
                    )
                )
        return [
            {
                "feed": feed,
                "batch_no": batch_no,
                "file_path": path,
                "line_no": line_no,
                "line_text": line,
            }
            for feed, batch_no, path, lines in files
            for line_no, line in enumerate(lines, start=1)
        ]

    def tables(self) -> dict[str, list[dict]]:
        row_counts = {
            "customers": 250,
            "orders": 250,
            "order_items": 2_000,
            "products": 70,
            "inventory": 300,
        }
        tables = {"landing_lines": self.landing_lines()}
        for feed in FEEDS:
            rows = [
                getattr(self, feed.name)()
                for _ in range(row_counts.get(feed.name, 900))
            ]
            rows += self.random.choices(rows, k=len(rows) // 5)
            tables[feed.name] = [
                {**row, "batch_no": self.random.choice((0, 2, 3, 4))} for row in rows
            ]
        return tables
