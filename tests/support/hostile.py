"""Generate a small adversarial bank dataset. All people, passports and corrupt files are synthetic.

Keys are drawn from small ranges to force collisions, every nullable column contains nulls, and timestamps
fall on or one microsecond away from window, hour and day boundaries.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardwarden import tables
from cardwarden.functions.clock import (
    OPEN_END_TIMESTAMP,
    SECOND,
    MICROSECOND,
    run_time_of,
)
from cardwarden.rules.subjects import ALL_RULES
from cardwarden.sources.transaction_files import FEED_COLUMNS
from cardwarden.sources.workbooks import TERMINAL_COLUMNS
from tests.support.builders import (
    make_transaction_file,
    make_workbook,
    write_bank_tables,
)

# The last period spans a daylight saving gap in the test session's time zone.
_BUSY_TIMES = [
    datetime(2024, *start)
    for start in ((2, 13, 22, 30), (2, 14, 23), (2, 17, 9), (3, 10, 1))
]
_CITIES = [
    "Ёлкино",
    "Ёлкино",
    "Ёлкино",
    "ёлкино",
    "Ёлкино ",
    "Яр & <Ко>",
    "Zed",
    "Ｚ",
    "\U0001d419",
]
_RESULTS = ["REJECT"] * 6 + ["SUCCESS"] * 4 + ["success", "SUCCESS ", "TIMEOUT"]
_DAYS = [date(2024, 2, day) for day in (13, 14, 15, 17, 18, 21, 22, 25)] + [
    date(2024, 3, day) for day in (10, 22, 23)
]


class _AdversarialDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.05):
        return None if self.random() < null_rate else value

    def key(self, prefix, cardinality, null_rate=0.05):
        return self.maybe(f"{prefix}{self.randrange(cardinality)}", null_rate)

    def day(self, null_rate=0.3):
        return self.maybe(self.choice(_DAYS), null_rate)

    def time(self):
        jitter = self.choice(
            [timedelta(0)] * 6
            + [MICROSECOND, -MICROSECOND, SECOND, -SECOND, 100 * SECOND]
        )
        return (
            self.choice(_BUSY_TIMES)
            + timedelta(minutes=5 * self.randrange(36))
            + jitter
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def card(self):
        return self.choice(
            [
                "c0",
                "c0",
                self.key("c", 6),
                self.key("c", 20),
                self.key("c", 70),
                self.key("c", 70),
            ]
        )

    def operation(self):
        amount = self.choice(
            [self.randrange(-1, 12) * 10] * 40 + ["9999999999999999.99", "0.01"]
        )
        return {
            "trans_date": self.maybe(self.time(), 0.02),
            "card_num": self.card(),
            "oper_type": self.maybe(
                self.choice(
                    ["PAYMENT"] * 9 + ["WITHDRAW", 'FEE; "x", y', "я" * 128, "x" * 129]
                )
            ),
            "amt": self.maybe(Decimal(amount)),
            "oper_result": self.maybe(self.choice(_RESULTS)),
            "terminal": self.key("t", 44),
        }

    def attributes(self):
        address = self.choice(["1 Main St"] * 6 + ["д" * 257])
        values = self.choice(["POS", "POS", "ATM"]), self.choice(_CITIES), address
        return tuple(self.maybe(value, 0.2) for value in values)

    def history(self):
        versions = []
        for terminal in range(40):
            count = self.choice([1, 1, 2, 3, 6])
            starts = [
                self.time() if self.random() < 0.5 else run_time_of(self.choice(_DAYS))
                for _ in range(count)
            ]
            starts = sorted(
                {start for start in starts if start < datetime(2024, 2, 22)}
                or {datetime(2024, 1, 1)}
            )
            attributes = self.attributes()
            for start, next_start in zip(
                starts, [*starts[1:], OPEN_END_TIMESTAMP + SECOND]
            ):
                end = self.choice(
                    [next_start - SECOND] * 5
                    + [
                        OPEN_END_TIMESTAMP,
                        self.time(),
                        self.time(),
                        start - MICROSECOND,
                    ]
                )
                attributes = attributes if self.random() < 0.6 else self.attributes()
                versions.append(
                    (
                        f"t{terminal}",
                        *attributes,
                        start,
                        end,
                        self.choice([0, 0, 0, 1, None]),
                    )
                )
        return versions

    def snapshots(self, history, days):
        current = {f"t{number}": self.attributes() for number in range(48)} | {
            row[0]: row[1:4] for row in history
        }
        rows = []
        for day in days:
            current = {
                key: self.attributes() if self.random() < 0.2 else value
                for key, value in current.items()
            }
            rows += [
                (key, *value, day)
                for key, value in current.items()
                if self.random() < 0.8
            ]
            rows += [
                (self.key("t", 48, 0.15), *self.attributes(), day) for _ in range(4)
            ]
        return self.with_repeats(rows)

    def staged_transactions(self, facts):
        """Generate staging rows with duplicates, corrections and conflicts for both loaded and new IDs."""
        base_rows = [
            *self.sample(facts, 60),
            *({"trans_id": f"n{n}", **self.operation()} for n in range(300)),
        ]
        rows = []
        for row in self.choices(base_rows, k=800):
            if self.random() < 0.3:
                row = row | dict(self.sample(list(self.operation().items()), 2))
            renamed = {
                "transaction_id": self.maybe(row["trans_id"]),
                "transaction_date": row["trans_date"],
            }
            batch_date = date(2024, 2, self.choice([21, 22, 24, 28]))
            rows.append(
                row | renamed | {"amount": row["amt"], "batch_date": batch_date}
            )
        return self.with_repeats(rows)

    def text_file(self):
        columns = self.sample(FEED_COLUMNS, self.choice([7, 7, 7, 6]))
        quote_all = self.random() < 0.3

        def format_record(fields):
            quoted = (
                (
                    '"' + f.replace('"', '""') + '"'
                    if quote_all or set(f) & set(';"')
                    else f
                )
                for f in fields
            )
            return ";".join(quoted)

        def generate_line():
            row = self.operation()
            time = row["trans_date"] and f"{row['trans_date']:%Y-%m-%d %H:%M:%S}"
            amount = (
                None
                if row["amt"] is None
                else f"{row['amt']:.2f}".replace(".", self.choice(",."))
            )
            row |= {
                "transaction_id": self.key("00", 2000),
                "transaction_date": self.choice(
                    [time] * 60 + ["2024-02-30 10:00:00", "2024-2-1 10:00:00", "soon"]
                ),
                "amount": self.choice(
                    [amount] * 60 + ["1,234", " 5", "1e3", "7,5", "1" * 17]
                ),
            }
            fields = [row[column] or "" for column in columns]
            return self.choice(
                [format_record(fields)] * 40
                + ["", format_record(fields[:-1]), format_record([*fields, ""]), " "]
            )

        header = self.choice(["", "\ufeff"]) + format_record(columns)
        return make_transaction_file(
            self.with_repeats([generate_line() for _ in range(120)]),
            header,
            self.choice(["\n", "\r\n"]),
        )

    def inbox(self):
        days = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 2)]
        snapshots = self.snapshots([], days)
        files = {
            "transactions_30022024.txt": self.text_file(),
            "a/notes.txt": b"",
            "a/Terminals_01032024.xlsx": b"x",
        }
        for day in days:
            for branch_index, branch in enumerate(["a", "_b +%20[1]/.deep"]):
                terminals = [
                    row[:4] for row in snapshots[branch_index::2] if row[4] == day
                ]
                entries = [
                    (
                        self.key("p", 40),
                        self.choice([self.day(), "2024-02-14", "14.02.2024"]),
                    )
                    for _ in range(5)
                ]
                files[f"{branch}/transactions_{day:%d%m%Y}.txt"] = self.text_file()
                files[f"{branch}/terminals_{day:%d%m%Y}.xlsx"] = make_workbook(
                    [TERMINAL_COLUMNS, *terminals], shared=branch_index
                )
                if day != days[1]:
                    files[f"{branch}/passport_blacklist_{day:%d%m%Y}.xlsx"] = (
                        make_workbook([("passport", "date"), *entries])
                    )
        files["c/terminals_02032024.xlsx"] = files["a/terminals_02032024.xlsx"][:500]
        files["c/transactions_02032024.txt"] = b""
        files["c/transactions_29022024.txt"] = make_transaction_file([])
        return [(path, self.time(), content) for path, content in files.items()]

    def cardholder(self):
        name_parts = [
            self.maybe(self.choice(["Азъ", "Буки", "", "Веди "]), 0.2) for _ in range(3)
        ]
        passport, phone = (
            self.choice([key] * 19 + [""])
            for key in (self.key("p", 60), self.key("+", 90))
        )
        return self.key("k", 60), *name_parts, None, passport, self.day(), phone


def write_adversarial_bank_tables(data_dir, seed):
    gen = _AdversarialDataGenerator(seed)
    ids = gen.sample(range(100_000), 2500)
    facts = [
        {"trans_id": str(n), **gen.operation(), "batch_date": gen.choice(_DAYS[1:6])}
        for n in ids
    ]
    history = gen.history()
    steps = [
        "load_to_staging",
        "load_to_warehouse",
        "build_fraud_report",
        "etl_process",
    ]
    rows_by_table = {
        tables.TRANSACTIONS: facts,
        tables.TERMINAL_HISTORY: history,
        tables.STAGED_TRANSACTIONS: gen.staged_transactions(facts),
        tables.STAGED_TERMINALS: gen.snapshots(
            history, [date(2024, 2, day) for day in (22, 23, 25, 26, 27, 28)]
        ),
        tables.STAGED_BLACKLIST: gen.with_repeats(
            [
                (gen.day(0.1), gen.key("p", 30), date(2024, 2, gen.randrange(21, 25)))
                for _ in range(70)
            ]
        ),
        tables.BLACKLIST: [(f"p{number}", gen.day(0.1)) for number in range(0, 30, 4)],
        tables.CARDS: gen.with_repeats(
            [("c0", "a0"), *((gen.key("c", 64), gen.key("a", 50)) for _ in range(90))]
        ),
        tables.ACCOUNTS: gen.with_repeats(
            [(gen.key("a", 48), gen.day(), gen.key("k", 64)) for _ in range(80)]
        ),
        tables.CARDHOLDERS: gen.with_repeats([gen.cardholder() for _ in range(85)]),
        tables.FRAUD_REPORT: gen.with_repeats(
            [
                (gen.time(), gen.key("p", 60, 0.2), "a b c", None, rule, gen.time())
                for rule in ALL_RULES * 5
            ]
        ),
        tables.RUN_LOG: [
            (
                n,
                gen.choice(steps),
                gen.choice(["success"] * 6 + ["failed", "Failed"]),
                gen.time(),
                gen.time(),
            )
            for n in ids[:200]
        ],
        tables.INBOX_FILES: gen.inbox(),
    }
    return write_bank_tables(data_dir, rows_by_table)
