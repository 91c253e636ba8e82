"""Random synthetic data for a small retailer, with edge cases heavily oversampled.

Low key cardinality makes collisions frequent. Drop dates span the year, so pairs go out of scope
and come back, and the data includes boundary values for the column types.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tallyhouse.schema import feeds
from tallyhouse.schema.rules import (
    MOVEMENT_TYPES,
    OPEN_END_DATE,
    OUTBOUND_TYPES,
    STORE_TYPES,
)
from tests.builders import day

DROPS = (3, 4, 5, 20, 21, 60, 118, 119, 160, 161, 255, 256, 300, 301)
SKUS = ("A0", "B1", "C2", "D3", "É4", "F5", "__G", "H'7", "\U0001f4e68", "\uff29")
SITES = ("S1", "S2", "W1", "W2", "")


class RetailDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def feeds(self):
        """Generate records for every feed, keyed by feed name."""
        return {
            "transactions": self._drops(self._sale, 22),
            "movements": self._drops(self._movement, 22),
            "snapshots": self._drops(self._snapshot, 60),
            "costs": self._drops(self._cost, 12),
            "products": self._drops(self._product, 5, share=0.6),
            "stores": self._drops(self._site, 4, share=0.6),
            "declared_changes": self._drops(self._declaration, 5),
            "legacy_costs": self._legacy(),
            "uploads": [self._upload(i * 2**40 - 7) for i in range(70)],
            "branch_alerts": [self._alert(i) for i in range(-5, 40)],
            "branch_runs": [self._attempt(i) for i in range(-5, 60)],
        }

    def _pick(self, *values):
        return self.random.choice(values)

    def _mostly(self, default, *edge_cases, share=0.06):
        return self._pick(*edge_cases) if self.random.random() < share else default

    def _drops(self, factory, size, share=0.92):
        drops = [drop for drop in DROPS if self.random.random() < share]
        records = [
            {"drop_date": day(drop), **factory(drop)}
            for drop in drops
            for _ in range(size)
        ]
        row_ids = self.random.sample(range(-(2**61), 2**61), len(records))
        return [
            {"row_id": row_id, **record} for row_id, record in zip(row_ids, records)
        ]

    def _sku(self):
        sku = self._pick(*SKUS)
        dirty = self._mostly(
            sku, sku.lower(), f"\t{sku}\xa0", f"\u3000{sku}\n", share=0.3
        )
        return self._mostly(dirty, None, "  ", "NOWHERE")

    def _site_id(self):
        return self._mostly(self._pick(*SITES), None, "s1", "S1 ")

    def _date_text(self, drop):
        dt = day(drop - self._mostly(0, 1, 2, 15, 89, 90, 91, 120, -3, share=0.4))
        unpadded = (f"{dt.day}/{dt.month}/{dt.year}", f"{dt.year}-{dt.month}-{dt.day}")
        valid = self._pick(str(dt), *unpadded)
        return self._mostly(
            valid, None, "2026-02-30", f"{dt}\n", f" {dt}", "1/1/26", "0001-1-1"
        )

    def _sale(self, drop):
        quantity = self._mostly(
            self._pick(1, 2, 3, -1), 2**31 - 1, -(2**31), share=0.02
        )
        price = self._mostly(
            Decimal(self._pick("3.2", "16", "9.99")), Decimal("99999999.99")
        )
        return {
            "transaction_id": self._mostly(
                f"TXN{self.random.randrange(200)}", None, "", "X1"
            ),
            "transaction_date": self._date_text(drop),
            "store_id": self._site_id(),
            "sku": self._sku(),
            "quantity": self._mostly(quantity, 0, None, share=0.02),
            "unit_price": self._mostly(price, None, Decimal(0), Decimal(0), share=0.03),
            "total_amount": Decimal(1),
            "customer_id": self._pick(None, "", "C1", "C2", "c2"),
            "payment_method": self._pick(None, "cash", 'gift "card", split'),
        }

    def _movement(self, drop):
        kind = self._pick(*MOVEMENT_TYPES)
        sign = (
            -1
            if kind in OUTBOUND_TYPES
            else self._pick(1, -1) if kind == "adjustment" else 1
        )
        quantity = sign * self._mostly(self._pick(1, 2, 3, 200), 2**31 - 1, share=0.02)
        transfer = f"TRF{self.random.randrange(3)}"
        sale = f"TXN{self.random.randrange(200)}"
        return {
            "movement_id": self._mostly(f"M{self.random.randrange(500)}", None, ""),
            "movement_date": self._date_text(drop),
            "sku": self._sku(),
            "warehouse_id": self._site_id(),
            "movement_type": self._mostly(kind, None, "Receipt", share=0.02),
            "quantity": self._mostly(quantity, 0, None, -quantity, share=0.03),
            "reference_id": self._mostly(
                transfer if "transfer" in kind else sale, None, "X1"
            ),
            "notes": self._pick(None, "", "two\nlines", 'said "no", left'),
        }

    def _snapshot(self, drop):
        ts = f"{day(drop)} {self._pick('02:30:00', '23:59:59')}"
        return {
            "snapshot_date": self._date_text(drop),
            "sku": self._sku(),
            "warehouse_id": self._site_id(),
            "reported_qty": self._mostly(
                self._pick(0, -7, 6, 32, 194, 200), None, -(2**31)
            ),
            "snapshot_source": self._mostly(
                self._pick("ERP", "ERP", "WMS", ""), None, share=0.005
            ),
            "snapshot_taken_at": self._mostly(ts, None, ts + ".0", "late", share=0.005),
        }

    def _cost(self, drop):
        extracted = datetime.combine(
            day(drop + {5: -1, 60: 30, 161: -50}.get(drop, 0)), time(23)
        )
        edge_case_costs = (Decimal("3.1001"), Decimal("999999.9999"), Decimal(0), None)
        return {
            "sku": self._sku(),
            "supplier_id": self._mostly(
                "V1", " V1\t", "V2", "v1", " ", None, share=0.2
            ),
            "unit_cost": self._mostly(Decimal("3.1"), *edge_case_costs, share=0.2),
            "currency": self._mostly("NZD", "NZD ", "AUD", None, share=0.2),
            "uom": self._mostly("each", "%s box", "", None, share=0.2),
            "extracted_at": None if drop == 20 else self._mostly(extracted, None),
        }

    def _product(self, _drop):
        edge_case_prices = (
            None,
            1.005,
            2.675,
            -0.005,
            0.0,
            1e9,
            float("inf"),
            float("nan"),
        )
        return {
            "sku": self._sku(),
            "product_name": self._pick(None, "Lamp", " Lamp ", 'Lead "2 m"'),
            "brand": self._pick(None, "Acme", "Acme"),
            "category": self._mostly("Tools", None, "Tools ", "Café", share=0.5),
            "list_price": self._mostly(9.9, *edge_case_prices, share=0.4),
            "supplier_id": "V9",
            "active": self._pick(None, True, False),
        }

    def _site(self, drop):
        return {
            "store_id": self._mostly(self._pick(*SITES), None),
            "store_name": self._pick(None, "Quay, East"),
            "region": self._pick(None, "North", "Unknown"),
            "store_type": self._mostly(
                self._pick(None, *STORE_TYPES), "online", share=0.15
            ),
            "is_warehouse": self._pick(None, "True", "YES", "1", " true", "no"),
            "home_warehouse_id": self._pick(None, "W1"),
            "open_date": self._date_text(drop),
        }

    def _declaration(self, _drop):
        kinds = (
            "new",
            "discontinued",
            "both",
            "unit_cost",
            "supplier",
            "uom",
            "orphan",
        )
        return {"sku": self._sku(), "change_kind": self._pick(*kinds, "New", None)}

    def _legacy(self):
        versions = []
        for sku in (*SKUS, "a0", "OLD1", "OLD2", "OLD3"):
            starts = sorted(
                day(-self.random.randrange(900)) for _ in range(self._pick(1, 2, 4))
            )
            for start, end in zip(starts, [*starts[1:], OPEN_END_DATE]):
                versions.append(
                    {
                        "cost_key": len(versions) * 2**35 - 1,
                        "sku": sku,
                        "unit_cost": self._pick(
                            Decimal("3.1"), Decimal("3.1"), Decimal(2)
                        ),
                        "supplier_id": self._pick("V1", " V1"),
                        "currency": self._pick("NZD", None),
                        "uom": "each ",
                        "effective_from": self._mostly(start, starts[0], day(30)),
                        "effective_to": self._mostly(
                            end, OPEN_END_DATE, start, date(1999, 1, 1)
                        ),
                        "is_current": self._mostly(end == OPEN_END_DATE, True, False),
                    }
                )
        return versions

    def _upload(self, file_id):
        factories = {
            feeds.TRANSACTIONS: self._sale,
            feeds.MOVEMENTS: self._movement,
            feeds.SNAPSHOTS: self._snapshot,
            feeds.COSTS: self._cost,
            feeds.STORES: self._site,
            feeds.PRODUCTS: self._product,
        }
        feed = self._pick(feeds.TRANSACTIONS, *factories)
        drop = self._pick(*DROPS[:4])
        records = [factories[feed](drop) for _ in range(self._pick(0, 12, 12))]
        if feed is feeds.PRODUCTS:
            prices = ({"list_price": self._pick(3, 9.9, "9.9", None)} for _ in records)
            content = json.dumps(
                [record | price for record, price in zip(records, prices)]
            )
        else:
            lines = (
                ",".join(map(self._csv_field, record.values())) for record in records
            )
            content = self._pick("\n", "\r\n", "\n\n").join(
                [",".join(feed.fields), *lines]
            )
        edge_cases = (
            None,
            "",
            "\ufeff",
            "\ufeff" + content,
            content[:-5],
            "x" + content,
        )
        return {
            "file_id": file_id,
            "drop_date": day(drop),
            "feed": self._mostly(feed.name, "Costs"),
            "file_name": "upload",
            "content": self._mostly(content, *edge_cases, share=0.3),
        }

    def _csv_field(self, value):
        text = "" if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        field = quoted if "," in text or '"' in text else self._mostly(text, quoted)
        return self._mostly(field, '"', "1.234567", "+1", "a,b", share=0.02)

    def _moment(self):
        """Return a timestamp around the start of daylight saving time in New Zealand."""
        offset = timedelta(
            hours=self._pick(1, 2, 3), microseconds=self._pick(0, 4999, 5000)
        )
        return datetime(2026, 9, 27) + offset

    def _alert(self, alert_id):
        return {
            "alert_id": alert_id,
            "dag_run_id": self._pick("run 1", "run 2", "Run 2"),
            "detected_at": self._moment(),
            "alert_severity": self._pick("INFO", "WARNING", "ERROR", "error"),
            "alert_type": self._pick("drift", "orphans"),
            "affected_table": "mart.any",
            "affected_rows": self._pick(None, 3),
            "description": "something is off",
            "resolved_at": self._pick(None, self._moment()),
        }

    def _attempt(self, run_id):
        return {
            "run_id": run_id,
            "dag_id": self._pick("north", "south"),
            "dag_run_id": self._pick("run 1", "run 2", "run 3"),
            "task_id": self._pick("stage", "load", "Load"),
            "started_at": self._moment(),
            "finished_at": self._mostly(self._moment(), None, share=0.2),
            "status": self._pick(
                "SUCCESS", "SUCCESS", "FAILED", "RUNNING", "SKIPPED", "done"
            ),
        }
