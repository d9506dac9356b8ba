"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stormledger import feeds

SKEWED_DISASTER_NUMBER = 7

SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in feeds.STREAM_SCHEMAS.items()},
    "downloads": pa.schema(
        {
            "download_id": pa.int64(),
            "source": pa.string(),
            "http_status": pa.int32(),
            "header": pa.string(),
        }
    ),
    "state_indicators": pa.schema(
        {
            "row_id": pa.int64(),
            "state": pa.string(),
            "dataYear": pa.int64(),
            "population": pa.int64(),
            "medianIncome": pa.float64(),
            "povertyRate": pa.float64(),
        }
    ),
}

_DISASTERS = [-3, 0, *range(1, 150), 2**40]
_STATES = ["TX", "CA", "ÅL", "NA", "O'K"]
_INCIDENTS = ["Flood", "Fire", "Föhn Wind", "Hail, Wind", "", "🌀 Storm", "Ｗide"]
_BAD_DATES = [
    None,
    "",
    "unknown",
    "07/14/2019",
    "2019-02-30",
    "0000-00-00",
    "2019",
    "2019-7-4",
]
_BAD_FLAGS = [None, "", "1", "0", "yes", "True ", " false"]
_BAD_MONEY = [
    None,
    "",
    "$12",
    "1,200.00",
    "(12)",
    "12d",
    "NaN",
    "inf",
    "1e999",
    "0x1p3",
    "0",
    "-0",
]
_TITLES = [
    "Road",
    'A 36" pipe',
    '"Quoted", twice',
    "Back\\slash\\",
    "Two\nlines",
    "a\r\nb",
    " pad ",
]


def write_tables(tables: dict[str, list[dict]], output_dir: Path) -> str:
    for name, rows in tables.items():
        write_rows(name, rows, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_rows(table_name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def build_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all seven tables with skewed keys.

    One disaster accounts for about a third of each feed, and one project ID for about a third
    of the updates.
    """
    generator = _TestDataGenerator(seed)
    tables = {
        feeds.DECLARATIONS: generator.feed(generator.declaration, 600),
        feeds.PUBLIC_ASSISTANCE: generator.feed(generator.project, 900),
        feeds.DISASTER_SUMMARIES: generator.feed(generator.summary, 330),
    }
    download_log, records = generator.downloads(tables)
    return {
        **tables,
        "downloads": download_log,
        "download_records": records,
        "project_updates": generator.updates(300),
        "state_indicators": generator.feed(generator.indicator, 50),
    }


class _TestDataGenerator(random.Random):
    def feed(self, make_row, n_rows: int) -> list[dict]:
        """Generate rows plus duplicates, with non-contiguous row IDs in random order."""
        rows = [make_row() for _ in range(n_rows)]
        rows += self.sample(rows, n_rows // 15)
        row_ids = self.sample(range(-50, 5 * n_rows), len(rows))
        return [
            {"row_id": row_id, **row} for row_id, row in zip(row_ids, rows, strict=True)
        ]

    def declaration(self) -> dict:
        disaster_number = self.key()
        disaster_rng = random.Random(disaster_number or 0)
        begin_date = self.begin(disaster_number)
        return {
            "disasterNumber": disaster_number,
            "state": self.label(disaster_rng.choice([*_STATES, None]), _STATES),
            "declarationType": self.label(
                disaster_rng.choice(["DR", "EM", "FM"]), ["DR", "EM"]
            ),
            "incidentType": self.label(
                disaster_rng.choice([*_INCIDENTS, None]), _INCIDENTS
            ),
            "declarationDate": self.date(
                begin_date + timedelta(self.choice([-2, 3, 3, 20, 45]))
            ),
            "incidentBeginDate": self.date(
                begin_date + timedelta(hours=self.choice([0, 2.5, 23]))
            ),
            "incidentEndDate": self.date(
                begin_date + timedelta(disaster_rng.randint(-3, 60)), 0.4
            ),
            "disasterCloseoutDate": self.date(begin_date + timedelta(900), 0.5),
            "fyDeclared": self.rarely([None, 1999], begin_date.year),
            "region": disaster_rng.choice(
                [None, self.rarely([None, 3], disaster_rng.randint(1, 10))]
            ),
            "designatedArea": self.choice([None, "", "North", "North", "South"]),
            **{
                name: self.flag(disaster_rng.random() < 0.5)
                for name in feeds.RAW_FLAG_COLUMNS
            },
            "paProgramDeclared": self.flag(
                disaster_number == SKEWED_DISASTER_NUMBER
                or disaster_rng.random() < 0.85
            ),
            **self.system_columns(400),
        }

    def project(self) -> dict:
        disaster_number = self.rarely([999], self.key())
        return {
            "disasterNumber": disaster_number,
            "declarationDate": self.date(self.begin(disaster_number)),
            "incidentType": self.label(self.choice(_INCIDENTS[:3]), _INCIDENTS),
            "pwNumber": self.rarely([None], self.randint(1, 40)),
            "applicationTitle": self.choice([None, *_TITLES]),
            "applicantId": self.rarely([None, "A-0"], f"A-{self.randint(1, 500)}"),
            "damageCategoryCode": self.label(self.choice("AAABCZ"), "DE"),
            "projectStatus": self.choice([None, "Open", "Closed"]),
            "county": self.choice([None, "", "Statewide", "statewide", "Elm"]),
            **{name: self.money() for name in feeds.PROJECT_AMOUNT_COLUMNS},
            "lastObligationDate": self.date(
                self.begin(disaster_number) + timedelta(self.randint(-9, 900))
            ),
            **self.system_columns(700),
        }

    def summary(self) -> dict:
        disaster_number = self.rarely([998], self.key())
        return {
            "disasterNumber": disaster_number,
            "stateName": self.label("Somewhere", _STATES),
            **{
                name: self.date(self.begin(disaster_number), 0.3)
                for name in (*feeds.DATE_COLUMNS, *feeds.LOAD_DATE_COLUMNS)
            },
            **{name: self.money() for name in feeds.SUMMARY_TOTAL_COLUMNS},
            **self.system_columns(300),
        }

    def indicator(self) -> dict:
        return {
            "state": self.label(self.choice(_STATES[:4]), ["NAN"]),
            "dataYear": self.rarely([None, 2**62], self.randint(2014, 2025)),
            "population": self.rarely([None, 0, -5], self.randint(10**5, 10**7), 0.3),
            "medianIncome": self.rarely(
                [None, float("inf"), -1.0], self.uniform(3e4, 8e4), 0.3
            ),
            "povertyRate": self.rarely([None, float("nan")], self.uniform(5, 25), 0.3),
        }

    def updates(self, n_updates: int) -> list[dict]:
        rows = []
        for update_id in range(n_updates):
            received_at = datetime(2026, 1, 1) + timedelta(
                hours=self.randint(0, 20) * 6
            )
            project_id = self.rarely(["id-1"], self.system_columns(900)["id"], 1 / 3)
            rows.append(
                {
                    "update_id": update_id,
                    "received_at": received_at,
                    **self.project(),
                    "id": project_id,
                }
            )
        rows += self.choices(rows, k=20) + [rows[0]] * 40
        self.shuffle(rows)
        return rows

    def downloads(self, tables: dict[str, list[dict]]) -> tuple[list[dict], list[dict]]:
        """Generate two valid snapshots of each feed, then one download per failure mode."""
        download_log, records = [], []

        def add_download(
            source: str, status: int, header: str | None, lines: list[str]
        ) -> None:
            download_id = len(download_log) + 1
            download_log.append(
                dict(
                    download_id=download_id,
                    source=source,
                    http_status=status,
                    header=header,
                )
            )
            for line in lines:
                records.append(
                    dict(
                        record_id=3 * len(records),
                        download_id=download_id,
                        csv_text=line,
                    )
                )

        for snapshot_index in range(2):
            for source, rows in tables.items():
                columns = list(feeds.FEED_COLUMNS[source])
                if snapshot_index == 0:
                    columns = [*self.sample(columns, len(columns)), "Repair.Cost, net"]
                    columns = [name for name in columns if name != "mitigationAmount"]
                lines = [
                    self.csv_line(row, columns)
                    for row in self.sample(rows, len(rows) * 3 // 4)
                ]
                add_download(
                    source,
                    200,
                    "\ufeff" * snapshot_index + _format_csv_line(columns),
                    [*lines, "", " ", ","],
                )
        header = "disasterNumber,projectAmount,id"
        add_download(feeds.PUBLIC_ASSISTANCE, 200, header, ["1,2,a", "1,2,b,"])
        add_download(
            feeds.PUBLIC_ASSISTANCE, 200, header, ["1,2,a", '1,"2"",b', '1,2"x,"y"z"']
        )
        add_download(feeds.DECLARATIONS, 404, header, ["1,2,a", ""])
        add_download(feeds.DECLARATIONS, 200, None, ["1,2,a"])
        add_download(feeds.DISASTER_SUMMARIES, 200, "", [])
        add_download("../Declarations", 200, "id,id,note", ["1,2,a", "NA"])
        records.append(dict(record_id=-1, download_id=99, csv_text="1,2,a"))
        self.shuffle(records)
        return download_log, records

    def csv_line(self, row: dict, columns: list[str]) -> str:
        values = [row.get(name, self.money()) for name in columns]
        fields = [
            self.choice(["", "NA", "NULL", "#N/A N/A"]) if v is None else v
            for v in values
        ]
        return _format_csv_line(
            self.rarely([fields[:-2]], fields), quote_all=self.random() < 0.1
        )

    def key(self) -> int | None:
        return self.rarely(
            [SKEWED_DISASTER_NUMBER],
            self.rarely([None], self.choice(_DISASTERS), 0.03),
            1 / 3,
        )

    def begin(self, disaster_number: int | None) -> datetime:
        return datetime(2015, 3, 8) + timedelta(((disaster_number or 0) * 211) % 3600)

    def date(self, timestamp: datetime, invalid_rate: float = 0.15) -> str | None:
        variants = [
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z",
            f" {timestamp:%Y-%m-%d %H:%M:%S}.5 ",
            f"{timestamp:%Y-%m-%d}",
            f"{timestamp:%Y-%m-%dT%H:%M:%S}{self.choice(['-05:00', '+09:30', '-00:45'])}",
        ]
        return self.rarely(
            _BAD_DATES, self.rarely(variants, variants[0], 0.4), invalid_rate
        )

    def flag(self, value: bool) -> str | None:
        text = str(self.rarely([not value], value, 0.05))
        return self.rarely(_BAD_FLAGS, self.choice([text, text.upper(), text.lower()]))

    def money(self) -> str | None:
        amount = self.lognormvariate(9, 2)
        variants = [
            f"-{amount:.2f}",
            f"\t+{amount:.0f}. ",
            f"{amount:.4E}",
            ".5",
            "1500",
        ]
        return self.rarely(
            _BAD_MONEY, self.rarely(variants, f"{amount:.2f}", 0.25), 0.15
        )

    def label(self, value: str | None, alternatives) -> str | None:
        if value is None:
            return None
        variants = [
            None,
            value.lower(),
            f" {value}\t",
            f"{value}\xa0",
            self.choice(alternatives),
        ]
        return self.rarely(variants, value, 0.25)

    def system_columns(self, n_ids: int) -> dict:
        return {
            "lastRefresh": self.date(datetime(2026, 1, self.randint(1, 4))),
            "hash": self.choice([None, "h1", "h2"]),
            "id": self.rarely([None, "", "ID-1"], f"id-{self.randint(1, n_ids)}", 0.05),
        }

    def rarely(self, edge_cases: list, default, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default


def _format_csv_line(fields: list, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
