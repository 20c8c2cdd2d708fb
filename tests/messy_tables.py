"""Generate random input tables with a high rate of edge cases.

All data, including the corrupted text, is synthetic. Cardinality is kept low so that ties,
duplicates and conflicts are frequent.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq

from changewatch import schemas
from tests.builders import NOTICE, URL_PREFIX, make_arrow_table, calendar_entry

CODES = [
    "7",
    "007",
    "70",
    "a",
    "A",
    "É-1",
    'x,"y"<&>',
    "1\n2",
    "3\r4",
    "nan",
    "#5",
    "6\\",
]
CODES += ["8\N{ZERO WIDTH SPACE}", "\N{FULLWIDTH TILDE}", "\N{PILL}"]
PADDING = [
    "",
    "",
    "",
    " ",
    "\t\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
]
VALID_DATES = ["2020-02-29", "2023-06-30", "2024-12-31", "2025-01-03", "2025-04-01"]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "9999-12-31"]
INVALID_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    " 2024-12-31",
    "2024-12-31\n",
    "",
    "NaT",
]
STATUSES = ["OK"] * 5 + [
    "OK_FALLBACK",
    "NO_E_PM",
    "HTTP_404",
    "FAILED",
    "REQUEST_ERR: X",
    "failed",
]
ERRORS = [None] * 9 + ["ReadTimeout", "ConnectTimeout", "SSLError"]
RUNS = [3, 4, 5, 7, 8, 9, 11, 12]
START = dt.datetime(2024, 12, 27, 23, 50)

PAGE_PARTS = [
    *[
        "Product Monograph",
        "PRODUCT\N{NO-BREAK SPACE}\nmonograph",
        "veterinary",
        "Monograph",
    ],
    *[
        "Date: ",
        "updated ",
        "DATE",
        "<h2>",
        "</h2>",
        "<footer>",
        "<FOOTER",
        "<p>",
        NOTICE,
        "\n",
    ],
    *["VETERİNARY", "Veterınary", "RÉVİSİON (A) "],
    *["RÉVISION (a) ", "12", "\N{ARABIC-INDIC DIGIT THREE}", 'href="', 'HREF="z.pdf"'],
    *[
        'data-field="brand"> B&amp;lt;&quot; <',
        'data-field="brand"> <',
        'data-field="brand">C',
    ],
    *[
        'data-field="holder">(unknown)<',
        'data-field="holder">H&gt;<',
        'data-field="substance">s<',
    ],
    *[f"Date {text}" for text in VALID_DATES + EXTREME_DATES + INVALID_DATES[:3]],
    *VALID_DATES,
]

RULES = [
    (1, "standard", 1, "Product  Monograph", None, "Date"),
    (2, "standard", 2, "Veterinary", "Monograph", "Date"),
    (9, "tied", 1, "Monograph", "Monograph", "Date"),
    (8, "tied", 1, "révision (a)", None, "date "),
    (-3, "markup", 5, "<p>", None, "</h2>"),
    (4, "markup", -1, "</h2>", "", "<h2>"),
]

# Several runs share a day; runs 1 and 10 have no responses, and runs 8 and 12 are missing here.
RUN_DAYS = {
    dt.date(2023, 6, 30): [1],
    dt.date(2025, 1, 3): [3, 4, 5],
    dt.date(2025, 3, 31): [7, 9, 10, 11],
}


class _MessyTableGenerator(random.Random):
    def code(self):
        code = self.choice([*CODES, "7", "7", "7", ""])
        return self.choice(PADDING) + code + self.choice(PADDING)

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def day_text(self):
        return self.choice(VALID_DATES * 5 + EXTREME_DATES + INVALID_DATES)

    def day(self):
        return dt.date.fromisoformat(
            self.choice(VALID_DATES[:2] * 6 + VALID_DATES + EXTREME_DATES)
        )

    def watchlist_entry(self, _):
        added_on = START.date() + dt.timedelta(days=self.randrange(40))
        return {
            "drug_code": self.or_null(
                self.choice([self.code(), self.code(), "never fetched"])
            ),
            "team_id": self.or_null(self.randrange(4)),
            "added_on": self.or_null(added_on),
        }

    def response(self, row_number):
        run = self.choice(RUNS)
        fetched_at = START + dt.timedelta(
            days=run, seconds=self.randrange(0, 1800, 100)
        )
        is_unavailable = run == 7 and self.random() < 0.7
        prefix = self.choice(
            [URL_PREFIX] * 9 + ["https://registry.example/info?lang=fr&code="]
        )
        parts = self.choices(PAGE_PARTS, k=self.randrange(40))
        if self.random() < 0.5:
            suffix = self.choice(["pdf", "PDF", "pdfx"])
            parts.append(f'href="{self.randrange(900)}.{suffix}"')
        return {
            "response_id": row_number * 7919 % 10007 - 5000,
            "run_seq": run,
            "dpd_url": prefix + self.choice([*CODES, self.code(), "unwatched"]),
            "attempt": self.choice([0, 1, 2, 2, 3, 5, 6, 6, 6, 7]),
            "http_status": (
                503
                if is_unavailable
                else self.or_null(self.choice([200] * 9 + [404, 429]))
            ),
            "error_kind": self.choice(ERRORS),
            "body": self.or_null("".join(parts)),
            "fetched_at": fetched_at,
            "elapsed_ms": self.or_null(self.choice([0, 5, 900, 2**31 - 1])),
            "received_at": fetched_at,
        }

    def observation(self, _):
        run = self.randrange(40)
        checked_at = START + dt.timedelta(days=run + self.choice([0, 0, 0, 1, -20]))
        return {
            "drug_code": self.code(),
            "dpd_url": self.choice(["", "u", "U", 'é,"\\', " u "]),
            "pm_update_date": self.or_null(self.day()),
            "fetch_status": (
                "FAILED" if 20 <= run < 24 else self.choice([*STATUSES, ""])
            ),
            "checked_on": checked_at.date(),
            "run_seq": run,
            "received_at": checked_at
            + dt.timedelta(days=self.choice([0, 0, 0, 0, 1, 2])),
        }

    def log_row(self, _):
        code = self.choice([self.code(), self.code(), f"old {self.randrange(25)}"])
        return {
            "drug_code": self.or_null(code),
            "pm_update_date": self.or_null(self.day_text()),
            "detected_on": self.or_null(self.day_text()),
            "dpd_url": self.or_null(
                self.choice([URL_PREFIX + code.strip(), "", " wrong "])
            ),
            "run_seq": self.choice([0, 3, 11, 99]),
            "remark": self.or_null(self.choice(["", " ", '""', 'a\\"b,\r\nc\\', "\n"])),
        }

    def snapshot_line(self, row_number):
        fields = [
            self.code(),
            self.choice(["", "u", 'u?a=1&b="<2>"']),
            self.choice(["", self.day_text(), self.day_text()]),
            self.choice(["", *STATUSES]),
            self.choice(VALID_DATES * 4 + INVALID_DATES[-3:]),
            self.choice(["", "", self.day_text()]),
            self.choice(["0", "1"] * 8 + ["True", "1.0", " 1", ""]),
        ]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        text = ",".join(self.choice(pair) for pair in zip(fields, quoted, strict=True))
        malformed = [
            text + ",",
            '"' + text,
            text + "\r\r",
            text[: self.randrange(len(text))],
            "",
        ]
        return {
            "line_id": row_number * 7919 % 10007,
            "run_seq": self.choice(RUNS[:6]),
            "file_name": "part.csv",
            "line_no": self.randrange(1, 30),
            "line_text": self.choice([text, text + "\r"] * 10 + malformed),
        }

    def review(self, row_number):
        return {
            "response_id": self.randrange(1, row_number + 2) * 7919 % 10007 - 5000,
            "is_genuine": self.or_null(self.choice([0, 1, 1, 2])),
            "reviewed_at": START + dt.timedelta(days=self.randrange(2)),
        }

    def table(self, make_row, size, add_duplicates=True):
        records = [make_row(row_number) for row_number in range(1, size + 1)]
        records += (
            self.choices(records, k=size // 10) if add_duplicates and records else []
        )
        self.shuffle(records)
        return records


def write_messy_tables(output_dir: Path, seed: int, size: int = 500) -> str:
    """Write all input tables to `output_dir` as Parquet. A size of 0 writes empty tables."""
    gen = _MessyTableGenerator(seed)
    runs = [
        calendar_entry(run, day)
        for day, run_seqs in RUN_DAYS.items()
        for run in run_seqs
    ]
    rules = [
        dict(zip(schemas.EXTRACTION_RULES.names, rule, strict=True)) for rule in RULES
    ]
    tables = {
        "watchlist": (schemas.WATCHLIST, gen.table(gen.watchlist_entry, size // 8)),
        "responses": (schemas.RESPONSES, gen.table(gen.response, size)),
        "observations": (schemas.OBSERVATIONS, gen.table(gen.observation, size)),
        "change_log": (schemas.CHANGE_LOG, gen.table(gen.log_row, size)),
        "snapshot_lines": (
            schemas.SNAPSHOT_LINES,
            gen.table(gen.snapshot_line, size, False),
        ),
        "page_reviews": (schemas.PAGE_REVIEWS, gen.table(gen.review, size)),
        "run_calendar": (schemas.RUN_CALENDAR, runs if size else []),
        "extraction_rules": (schemas.EXTRACTION_RULES, rules if size else []),
    }
    for name, (schema, records) in tables.items():
        pq.write_table(
            make_arrow_table(schema, records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
