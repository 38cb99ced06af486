"""Small input tables with ties, nulls, duplicates and skewed keys.

All data is synthetic, including the intentionally malformed strings and files.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from postingmill.schemas import TABLES

# The data ends inside the Central European daylight saving time gap.
END_TIME = datetime(2025, 3, 30, 2, 30)

_LONG_TITLE = "Intern " + " ".join(f"topic{i}" for i in range(18))

TITLES = [
    None,
    "",
    " ",
    "(m/w/d)",
    "Product Manager Intern",
    "product  manager\u00a0INTERN ",
    "Intern Product Manager (m/w/d)",
    "Junior Product Manager Payments Berlin",
    "Junior Product Manager Payments",
    "Product Product Manager Manager",
    "Sales Praktikum | B2B\\B2C",
    "PRAKTIKANTIN Qualitätssicherung",
    'International Buyer, women\'s "wear"',
    "Pro\nduct\r\nOwner Intern",
    "Pro\nuct Intern",
    "🌍 Summer Internship in Supply Chain Planning and | Operations Research",
    "Werkstudent 100% Remote",
    "aaaa sales sales",
    _LONG_TITLE,
    _LONG_TITLE + " again",
    _LONG_TITLE.replace("topic1 ", "other "),
]
COMPANIES = [
    None,
    "",
    "—",
    "Acme",
    "ACME GmbH & Co. KG",
    "Acme, Inc.",
    "AG",
    "B.V.",
    "Müller AG",
    "Mu\u0308ller",
    "Straße SE",
    "Strasse",
    "Pipe | Works and a very long name Ltd",
    "Line\nBreak",
    "\uffee Corp",
    "😀 Corp",
    *(f"Firm {i}" for i in range(12)),
]
LOCATIONS = [
    None,
    "",
    "Germany",
    "germany",
    "Bonn",
    "Greater Bonn Area",
    "Europe",
    "Bonn, Austria",
    "Graz, Styria, Austria",
    "Graz,Austria",
    "Remote, Germany",
    "Lyon, ",
    ", Germany",
    "Köln, Germany ",
    "A|B-on-the-very-long-river, United Kingdom",
]
INSIGHTS = [
    None,
    "",
    "Hybrid",
    "REMOTE",
    "Remote ",
    "Full-time",
    "internship",
    "Dog-friendly office",
    "€ negotiable",
    "€48K/yr - €56.5K/yr",
    "€1.5K/month - €1,300/month",
    "€21.40/hr",
    "£1,310/month",
    "$21.40/hr",
    "€900/month - £950/month",
    "€900/month - €20/hr",
    "€48k/yr",
    "€900/month\n",
]
APPLICANTS = [
    None,
    None,
    "",
    "not shown",
    "0",
    "6 applicants",
    " 37 applicants",
    "50",
    "50 applicants",
    "51 applicants",
    "100 applicants",
    "over 100 applicants",
    "1,204 applicants",
    "99999999999 applicants",
    "7 | 8",
]
MALFORMED_FILES = [
    "",
    " \n",
    "<html>Back soon</html>",
    '{"error": "busy"}',
    '[{"job_id": "1"}, {"job_',
    "[1]",
    "[] []",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to the directory as Parquet. Tables not provided are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, each with a hot key that accounts for about a third of its rows."""
    generator = _TestDataGenerator(seed)
    runs = [generator.run(run_id) for run_id in range(40)]
    reviews = [generator.review() for _ in range(150)]
    return {
        "raw_postings": [generator.record(3 * seq - 50) for seq in range(700)],
        "stored_jobs": [generator.job(2 * seq - 20) for seq in range(400)],
        "landed_files": [generator.file(2**60 + 5 * i) for i in range(60)],
        "saved_searches": [generator.search(search_id) for search_id in range(9)],
        "scrape_runs": runs + runs[::7],
        "company_profiles": [generator.profile(seq) for seq in range(90)],
        "posting_reviews": reviews + reviews[::5],
    }


class _TestDataGenerator(random.Random):
    def often(self, hot_value, other_values):
        return hot_value if self.random() < 0.35 else self.choice(other_values)

    def moment(self) -> datetime:
        days_back = self.often(
            0, [1, 6, 7, 14, 27, 28, 30, 31, 55, 56, self.randrange(70)]
        )
        micros_back = self.choice([0, 0, 0, 1, 500_000])
        return END_TIME - timedelta(
            days=days_back,
            minutes=30 * self.choice([0, 0, 1, 2, 4]),
            microseconds=micros_back,
        )

    def job_id(self) -> str | None:
        return self.often("7", [None, None, None, "", "", *map(str, range(150))])

    def posted_at(self) -> str | None:
        timestamp = self.moment()
        iso = timestamp.isoformat()
        valid_values = [
            str(timestamp),
            str(timestamp),
            f"{iso}Z",
            f" {iso}+01:00 ",
            str(timestamp.date()),
        ]
        edge_cases = [
            None,
            "",
            "3 days ago",
            "24.11.2024",
            "2025-02-30",
            "2025",
            "1969-12-31 23:59:59",
            "2031-01-01",
        ]
        return self.choice(edge_cases if self.random() < 0.15 else valid_values)

    def fields(self) -> dict:
        return {
            "job_id": self.job_id(),
            "job_title": self.often("Product Manager Intern", TITLES),
            "company": self.often("Acme", COMPANIES),
            "location": self.often("Bonn, Germany", LOCATIONS),
            "work_type": self.choice([None, "", "On-site", "Hybrid", "REMOTE"]),
            "posted_at": self.posted_at(),
            "job_insights": (
                None
                if self.random() < 0.1
                else self.choices(INSIGHTS, k=self.randrange(5))
            ),
            "applicant_count": self.choice(APPLICANTS),
            "job_url": self.choice(
                [None, "", "https://board.example/1", "https://board.example/a|b"]
            ),
        }

    def record(self, seq: int) -> dict:
        fields = self.fields()
        if self.random() < 0.4:
            fields.update(
                job_title="Sales Praktikum",
                company="Acme",
                location="Bonn, Germany",
                work_type=None,
            )
        return {
            "ingest_seq": seq,
            "run_id": self.often(0, range(44)),
            "fetched_at": self.moment(),
            **fields,
        }

    def job(self, seq: int) -> dict:
        fields = self.fields()
        location_parts = (
            fields["location"].split(", ")
            if fields["location"]
            else [None, self.choice([None, "Austria"])]
        )
        return {
            "ingest_seq": seq,
            "job_id": self.often(None, ["", "7", "twice", *map(str, range(100, 200))]),
            "title": fields["job_title"],
            "company": fields["company"],
            "city": location_parts[0],
            "country": location_parts[-1],
            "posted_date": None if self.random() < 0.1 else self.moment(),
            "employment_type": self.choice(INSIGHTS),
            "is_internship": self.random() < 0.6,
            "is_remote": self.random() < 0.3,
            "applicant_count": fields["applicant_count"],
            "url": fields["job_url"],
        }

    def file(self, file_id: int) -> dict:
        records = [self.fields() for _ in range(self.randrange(9))]
        for record in records:
            schema_drift = [
                {},
                {"job_id": 7},
                {"applicant_count": 12},
                {"job_insights": '["Hybrid"]'},
                {"work_type": True},
            ]
            schema_drift += [
                {"position": "Lead", "details": {"job_id": [1.5]}},
                {"company": {"name": "Acme"}, "Job_ID": "1"},
            ]
            record |= self.choice(schema_drift)
        if self.random() < 0.2:
            for record in records:
                record["listed_at"] = record.pop("posted_at")
        content = json.dumps(
            records, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        landed_at = self.moment()
        content = self.often("[{}]", [content] * 20 + MALFORMED_FILES)
        return {"file_id": file_id, "landed_at": landed_at, "content": content}

    def search(self, search_id: int) -> dict:
        phrases = [
            None,
            "",
            "Sales",
            "sales",
            "a",
            "aa",
            " intern",
            "product manager",
            "%",
            "🌍",
            "ät",
            "nowhere",
        ]
        return {
            "search_id": search_id,
            "phrases": (
                None if search_id == 5 else self.choices(phrases, k=self.randrange(8))
            ),
            "location": self.choice([None, "", "Germany", "germany", "n"]),
            "max_age_days": self.choice([None, 0, 7, 30, 2**31 - 1]),
            "max_results": self.choice([None, 0, 1, 5, 5, 2**31 - 1]),
        }

    def run(self, run_id: int) -> dict:
        started_at = END_TIME + timedelta(hours=1) if run_id == 0 else self.moment()
        return {
            "run_id": run_id,
            "search_id": self.often(0, range(11)),
            "started_at": started_at,
            "finished_at": self.choice(
                [None, *(started_at + timedelta(seconds=s) for s in (-0.5, 0.5, 3600))]
            ),
            "status": (
                "succeeded"
                if run_id == 0
                else self.choice(["succeeded"] * 6 + ["failed", "timed_out", None])
            ),
        }

    def profile(self, seq: int) -> dict:
        websites = [None, "", "HUB.example", *(f"site{i}.example" for i in range(60))]
        return {
            "profile_seq": seq,
            "company": self.often("Acme", COMPANIES),
            "fetched_at": self.moment(),
            "industry": self.choice([None, "Software", "Freight"]),
            "employees": self.choice([None, 49, 50, 249, 250]),
            "website": self.often("hub.example", websites),
            "parent_company": self.often("Firm 1", [*COMPANIES, "Unprofiled Holding"]),
        }

    def review(self) -> dict:
        return {
            "job_id": self.job_id() or "unknown",
            "reviewed_at": self.moment(),
            "real_internship": self.choice([None, True, False]),
            "role_family": self.choice([None, "product", "sales"]),
        }
