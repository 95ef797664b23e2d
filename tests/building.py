"""Helpers for building small input tables. All names and ids are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtally.sources.inputs import as_views
from viewtally.sources.schemas import INPUT_TABLES


def view(user_id: str | None, start: str | datetime | None, **fields: object) -> dict:
    """Build an interactions row. ``load_date`` defaults to the date of ``start``."""
    first_event = datetime.fromisoformat(start) if isinstance(start, str) else start
    load_date = first_event.date() if first_event else date(2017, 4, 1)
    return {
        "user_id": user_id,
        "first_event": first_event,
        "load_date": load_date,
        **fields,
    }


def number_lines(lines: list[str]) -> list[dict]:
    return [
        {"line_no": 10 * number, "line": line}
        for number, line in enumerate(lines, start=1)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_views_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return as_views(make_input_df(spark, "interactions", rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        if not (data_dir / f"{name}.parquet").is_dir():
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                data_dir / f"{name}.parquet",
            )
    return str(data_dir)


def append_interactions_file(data_dir: Path, rows: list[dict]) -> None:
    """Append a Parquet file to an interactions table stored as a directory."""
    table_dir = data_dir / "interactions.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table("interactions", rows), table_dir / file_name)


# Deliberate edge cases: case, whitespace and Unicode normalization variants, quotes and blanks.
USERS = [*(f"u{number}" for number in range(40)), "", " u1", "U1"]
TITLES = [
    "Crowns of Ulvermere",
    "Alpha",
    "alpha",
    "Alpha ",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    'Bob\'s "Show"; Part 1',
    "\U0001f3ac Night",
    "～Wave",
    "",
    *(f"Series {number}" for number in range(14)),
]
GENRES = [
    *(
        "drama",
        "comedy",
        "kids",
        "crime",
        "football",
        "kids/teen",
        "Drama",
        " drama",
        "",
    ),
    *(
        "[drama, comedy]",
        "[news,news, ]",
        "[]",
        "[",
        *(f"genre {number}" for number in range(12)),
    ),
]
DEVICES = ["Box", "Box (4K)", "Box 4K", "\tPhone ", "TÉLÉ", "", *"ABCDEFG"]
CHANNELS = [*(f"ch{number}" for number in range(24)), ""]
CODES = [
    "TV_T1",
    "TV_T2_HD",
    "TV_T3",
    "tv_t3",
    "SPORT_B",
    "SPORT_GOLD\r",
    "FILM_STD",
    "",
    "a;b",
]
SPAN_START = datetime(2017, 4, 1)
SPAN_END = datetime(2017, 9, 7)


def generate_messy_tables(seed: int = 0, size: int = 5000) -> dict[str, list[dict]]:
    """Generate input tables with nulls, duplicates, ties, boundary values and one skewed user."""
    rng = random.Random(seed)

    def skewed_choice(values: list, null_rate: float = 0.05) -> object:
        """Return a random value biased toward the start of the list, or None at ``null_rate``."""
        return (
            None
            if rng.random() < null_rate
            else values[int(len(values) * rng.random() ** 3)]
        )

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.02:
            epsilon = timedelta(microseconds=1)
            boundaries = [
                SPAN_START,
                SPAN_START - epsilon,
                SPAN_END,
                SPAN_END - epsilon,
            ]
            return rng.choice([None, datetime(1970, 1, 1), *boundaries])
        # Half of the views fall in the weeks covered by the overview reports.
        first_day, last_day = rng.choice([(0, 60), (70, 158), (81, 87), (145, 151)])
        offset = rng.choice([0, 0, 0, 0.000001, 59.5, 60, 1799.999999])
        half_hours = rng.choice([0, 1, 2, 43, 44, 45, 46, 47, rng.randrange(48)])
        return SPAN_START + timedelta(
            rng.randint(first_day, last_day), 1800 * half_hours + offset
        )

    def make_interaction() -> dict:
        channel = skewed_choice(CHANNELS, null_rate=0.2)
        row = view(
            "venue" if rng.random() < 1 / 3 else skewed_choice(USERS),
            random_timestamp(),
            action_type=skewed_choice(["live", "live", "vod", "svod", "tvod", "SVOD"]),
            category=skewed_choice(GENRES),
            channel_id=channel,
            channel_name=skewed_choice([f"Name {channel}", "Shared name"]),
            city=skewed_choice(
                ["Åby", "åby", *(f"Town {number}" for number in range(12))]
            ),
            device=skewed_choice(DEVICES),
            duration=skewed_choice(
                [3600, 1801, 1800, 3240, 3241, 180, 179, 0, -90, 60, 7, 100_000]
            ),
            season=skewed_choice([1, 2]),
            episode=skewed_choice([1, 2, 3, 5]),
            inventory_id=skewed_choice(
                [str(100_000_000 + number) for number in range(60)]
            ),
            runtime=skewed_choice([3600, 1800, 0, 7200]),
            title=skewed_choice(TITLES),
        )
        delay = timedelta(days=rng.choice([0] * 12 + [1, 30, 120]))
        return {**row, "load_date": row["load_date"] + delay}

    def make_guide_entry(number: int) -> dict:
        start = random_timestamp()
        duration = timedelta(minutes=rng.choice([30, 30, 95, 0, -30, 3000]))
        genres = [
            skewed_choice([{"value": skewed_choice(GENRES), "lang": "en"}])
            for _ in range(rng.randrange(4))
        ]
        return {
            "entry_id": f"e{number}",
            "channel_id": skewed_choice(CHANNELS),
            "starts_at": start,
            "ends_at": (
                start + duration if start and number % 50 else datetime(9999, 12, 31)
            ),
            "category": skewed_choice([genres]),
        }

    def make_subscriber() -> dict:
        addons = [
            skewed_choice(["SPORT", "FILM", "sport", "JUNIOR"])
            for _ in range(rng.randrange(3))
        ]
        return {
            "user_id": rng.choice(
                [*USERS[2:], *(f"idle{n}" for n in range(20)), "venue", None]
            ),
            "first_activity": random_timestamp(),
            "basic_package": rng.choice(["T1", "T2", "T3", "t2", "TRIAL", None]),
            "additional_package": skewed_choice([addons], null_rate=0.2),
        }

    interactions = [make_interaction() for _ in range(size)]
    interactions += [
        {**make_interaction(), "user_id": f"guest{n % 40}"} for n in range(size // 25)
    ]
    redelivered = [
        {**row, "load_date": date(2017, 8, 1)} for row in rng.sample(interactions, 100)
    ]
    package_lines = [f"{rng.choice(USERS[1:])};{rng.choice(CODES)}" for _ in range(90)]
    channel_lines = [
        f"{n};Listed {n};key;{skewed_choice(CHANNELS, null_rate=0)}" for n in range(40)
    ]
    channel_lines += ["", "# note", " 1;;key;ch3;hd\r", "1;X;k;ch4 \t"]
    return {
        "interactions": interactions + redelivered + interactions[:100],
        "subscribers": [make_subscriber() for _ in range(90)],
        "package_lines": number_lines([*package_lines, "", "u1", "u2;NET\rTV_T3"]),
        "channel_lines": number_lines(channel_lines),
        "asset_metadata": [
            {
                "inventory_id": str(100_000_000 + n),
                "title": skewed_choice(TITLES),
                "genre": skewed_choice(GENRES),
            }
            for n in range(3, 90)
        ],
        "guide_entries": [make_guide_entry(number) for number in range(400)],
        "tracked_titles": [
            {"title": title, "title_id": f"{number:06x}"}
            for number, title in enumerate([*TITLES[:16], "Never shown"])
        ],
        "tracked_channels": [
            {"channel_id": channel} for channel in [*CHANNELS[:15], "ch1", "off"]
        ],
    }
