"""Generate random input tables with low-cardinality values to force all kinds of collisions.

All data is synthetic. Nulls and duplicate rows are frequent wherever they are allowed.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regtrail.sources.tables import TABLE_SCHEMAS, table_location

KEYS = [f"{company:08d}{branch:04d}00" for company in range(12) for branch in range(3)]
CODES = [
    "0111301",
    "0111302",
    "0112101",
    "4711301",
    "4711302",
    "4721102",
    "6201501",
    "0000007",
]
STORED_MONTHS = [
    "2023-11",
    "2023-12",
    *(f"2024-{month:02d}" for month in range(1, 13)),
    "2025-01",
]
SHARDS = ["Estabelecimentos0.zip", "Estabelecimentos1.zip", "estabelecimentos1.ZIP"]
MIRRORS = [
    (1, "https://b.example/"),
    (1, "https://a.example/"),
    (2, "https://c.example/"),
]
RAW_MONTH_INPUTS = [
    None,
    "",
    " ",
    "2024-07",
    "\t2024-08 ",
    "2024-13",
    "2031-01",
    "2001-01",
    "24-11",
]


def write_random_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    for name, rows in _generate_tables(rng).items():
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), table_location(output_dir, name)
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def sample(values, fraction: float) -> list:
        return [value for value in values if rng.random() < fraction]

    def add_duplicates(rows: list) -> list:
        return rows + sample(rows, 0.2)

    def random_months(year: int, count: int) -> list[str]:
        return [
            f"{year}-{month:02d}" for month in sorted(rng.sample(range(1, 13), count))
        ]

    def random_timestamp() -> datetime.datetime:
        return datetime.datetime(
            2026, rng.randint(1, 12), choice([1, 28]), choice([0, 23])
        )

    def random_raw_key() -> str | None:
        key = choice(KEYS + ["99999999000100"])
        return choice(
            [key, key, key.lstrip("0"), f"7{key}", f"{key[:8]}/{key[8:]}", "none", None]
        )

    def random_raw_code() -> str:
        return choice(
            [*CODES, "111301", "47.11-3/01", "0000000", "00", "", " x", "12345678"]
        )

    def random_record(month: str) -> dict:
        company = rng.randrange(25)
        email = f" {choice('aA')}{rng.randrange(99)}@x.example"
        secondary_codes = [random_raw_code() for _ in range(choice([0, 0, 1, 2, 3]))]
        return {
            "dump_month": month,
            "shard_name": choice(SHARDS),
            "landed_at": random_timestamp(),
            "cnpj_basico": choice(
                [f"{company:08d}"] * 6 + [f" {company}", "x", "000000001", None]
            ),
            "cnpj_ordem": choice(["0001"] * 6 + ["2", "00001", None]),
            "cnpj_dv": choice(["00"] * 6 + ["0", "-", None]),
            "nome_fantasia": choice(
                [None, " ", "Sol", "SOL nascente", "Lua", "Ltda", "?"]
            ),
            "situacao_cadastral": choice(["02", "02", " 02 ", "08", "  ", None]),
            "cnae_fiscal_principal": choice(
                [random_raw_code(), CODES[company % 4], None]
            ),
            "cnae_fiscal_secundaria": choice(",;| ").join(secondary_codes) or None,
            "logradouro": choice([None, "A", "B"]),
            "uf": choice(["SP", "SP", " sp", "RJ", "unknown", " ", None]),
            "ddd_1": choice(["11", "(11)", "x", None]),
            "telefone_1": choice(
                [f"5550-{rng.randrange(200):04d}", "00000000", "555", None]
            ),
            "ddd_2": choice(["11", "21", None]),
            "telefone_2": choice([f"5550{rng.randrange(200):04d}", None]),
            "correio_eletronico": choice([email, "-", None]),
        }

    releases, pages = random_months(2026, 3), []
    for crawl_id in range(40):
        for rank, base_url in MIRRORS:
            for path in sample(
                ["", "old/", *(f"{month}/" for month in releases)] * 2, 0.7
            ):
                hrefs = sample([*releases, *SHARDS, "Other0.zip"], 0.3)
                html = choice(
                    [None, *["".join(f'<a href="{href}">' for href in hrefs)] * 3]
                )
                pages.append(
                    (
                        crawl_id,
                        rank,
                        base_url,
                        base_url + path,
                        random_timestamp(),
                        html,
                    )
                )

    pairs = [
        (key, code) for key in KEYS for code in sample(CODES, choice([0.15, 0.5, 0.9]))
    ]
    request_keys = [
        (
            request_id,
            choice(RAW_MONTH_INPUTS),
            random_timestamp(),
            number * 30_000,
            random_raw_key(),
        )
        for request_id in range(12)
        for number in sample(range(1, 12), 0.5)
    ]
    separators = " ,;\n\N{NO-BREAK SPACE}"
    texts = [
        None,
        *(sep.join(random_raw_key() or "" for _ in range(3)) for sep in separators * 6),
    ]
    snapshots = [
        (month, *pair)
        for month in random_months(2025, 7)
        for pair in sample(pairs, 0.6)
    ]
    return {
        "establishments": add_duplicates(
            [
                random_record(month)
                for month in random_months(2026, 5)
                for _ in range(90)
            ]
        ),
        "shard_archives": [
            (month, name, random_timestamp(), choice([b"", b"PK"]))
            for month in [*releases, "old"]
            for name in sample([*SHARDS, "Other0.zip"], 0.6)
        ],
        "shard_extracts": [],
        "incoming_shards": [],
        "listed_shards": [],
        "index_pages": add_duplicates(pages),
        "monthly_pairs": add_duplicates(snapshots),
        "open_intervals": [
            (*pair, choice(STORED_MONTHS), None) for pair in sample(pairs, 0.7)
        ],
        "closed_intervals": [
            (
                *pair,
                choice(STORED_MONTHS[max(0, end - 3) : end + 1]),
                STORED_MONTHS[end],
            )
            for pair in sample(pairs, 0.7)
            for end in sample(range(len(STORED_MONTHS)), 0.2)
        ],
        "request_keys": add_duplicates(request_keys),
        "request_texts": [
            (request_id, choice(RAW_MONTH_INPUTS), random_timestamp(), text)
            for request_id, text in enumerate(texts)
        ],
        "request_files": [],
    }
