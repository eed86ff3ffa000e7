"""Small test datasets. All documents, paths and reviews are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordvote.sources.tables import SCHEMAS

# "farm" has more documents but "fuel" has more tokens, so document-count priors give wrong results.
MARKET_TRAINING = [
    (1, "farm", "wheat corn wheat"),
    (2, "farm", "corn price"),
    (3, "farm", "wheat"),
    (4, "fuel", "oil price oil gas oil gas price oil"),
]
MARKET_TEST = [
    (1, "farm", "wheat corn"),
    (2, "fuel", "oil oil price"),
    (3, "farm", "price"),
    (4, "fuel", "zinc"),
    (5, "farm", "Wheat"),
    (6, None, ""),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    " \t\r\n\f",
    " leading and  doubled spaces ",
    "tab\tline\nreturn\rform\ffeed",
    "vertical\x0btab no\xa0break line\u2028separator",
    "k:1 k:2 : ::",
    "caf\xe9 cafe\u0301 \uff5e \U0001f33e",
    "Wheat wheat WHEAT",
    "the " * 3000 + "wheat",
]
EDGE_CASE_LABELS = [None, "", "farm ", "Farm", "f\xe4rm", "dairy:goats"]

# The invalid UTF-8 bytes are intentional.
EDGE_CASE_FILES = {
    "training/farm/a.txt": b"wheat\r\ncorn\r1996\n\nU.S.\ntwo words\n wheat\nwheat",
    "training/farm/digits.txt": b"123\n",
    "training/farm/empty.txt": b"",
    "training/fuel/a.txt": b"\xef\xbb\xbfmarked\noil\ngas\noil\nprice\n",
    "training/0% f+b/d+ 2%20[x].gz": b"caf\xe9\nok\n\xff\xfe\xf0\n",
    "test/farm/t.txt": b"wheat\ncorn\n",
    "test/fuel/t.txt": b"oil\n",
    "test/fuel/empty.txt": b"",
    "more, {odd}*/farm/x.txt": b"corn",
    "training/farm/.hidden": b"x",
    "training/_scratch/u.txt": b"x",
    "training/farm/c:d.txt": b"x",
    "training/farm/old/deep.txt": b"deep",
    "training/stray.txt": b"x",
    "README": b"x",
}

# Daylight saving time starts in Los Angeles 34 hours after this timestamp.
START = datetime(2025, 3, 8, tzinfo=UTC)


def timestamp_at(hours: float, microseconds: int = 0) -> datetime:
    return START + timedelta(hours=hours, microseconds=microseconds)


def make_topic_text(topic: str, rng: random.Random, length: int | None = None) -> str:
    """Generate text that mixes topic-specific, common and rare words."""

    def sample_word() -> str:
        common = rng.choice(["the", "of", "and", "price"])
        rare = f"rare{rng.randrange(400)}"
        return rng.choices([f"{topic}{rng.randrange(6)}", common, rare], [3, 4, 1])[0]

    return " ".join(sample_word() for _ in range(length or rng.randint(1, 25)))


def make_topic_corpus(
    topics: Sequence[str], n_docs: int, seed: int = 0, length: int | None = None
):
    """Generate (doc_id, label, text) rows, assigning topics round-robin."""
    rng = random.Random(seed)
    labels = (topics[i % len(topics)] for i in range(n_docs))
    return [
        (i, label, make_topic_text(label, rng, length))
        for i, label in enumerate(labels)
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build all standard tables with nulls, duplicates, ties, special characters and boundary times."""
    rng = random.Random(7)
    topics = ["farm", "farm", "fuel", "ship", "bank"]

    def make_documents(count: int) -> list[tuple]:
        regular = [
            (topic, make_topic_text(topic, rng))
            for topic in rng.choices(topics, k=count)
        ]
        edge_cases = [(rng.choice(topics), text) for text in EDGE_CASE_TEXTS]
        return (
            regular
            + edge_cases
            + [(label, make_topic_text("farm", rng)) for label in EDGE_CASE_LABELS]
        )

    duplicate_class_docs = [
        (label, "twin0 twin1 the twin0") for label in ("twin b", "twin a")
    ]
    training = make_documents(70) + duplicate_class_docs + [("no tokens", " ")]
    test = make_documents(30) + [
        ("twin b", "twin0 twin1 twin0"),
        ("untrained", "zinc lead"),
    ]
    edge_case_keys = [
        "nocolon",
        "farm:d:1",
        ":d",
        "farm:",
        ":",
        "fuel:same",
        "farm:same",
        "farm:same",
    ]

    def make_records(pack: str, rows: list[tuple]) -> list[tuple]:
        regular = [
            (f"{label or ''}:d{i}", text or "", pack)
            for i, (label, text) in enumerate(rows)
        ]
        edge_cases = [
            (key, make_topic_text(rng.choice(topics), rng), pack)
            for key in edge_case_keys
        ]
        return (
            regular + regular[:3] + edge_cases + [("farm:clean", "wheat corn ", pack)]
        )

    changes = [
        (
            i,
            rng.randrange(-20, 0) * rng.choice([1, -6]),
            rng.choice(["put", "put", "put", "delete", "PUT", None]),
            *rng.choice(test),
            timestamp_at(rng.randrange(3)),
        )
        for i in range(60)
    ]
    incoming = [
        (i, rng.choice(["a", "b", None]), published, timestamp_at(6 * (i % 17)), text)
        for i, (_, text) in enumerate(
            make_documents(40) + [(None, "novel words novel")] * 3
        )
        for published in [
            rng.choice(
                [None, timestamp_at(-90), timestamp_at(6 * (i % 17) - 1, -(i % 2))]
            )
        ]
    ]
    delays = [(-30, 0), (0, -1), (0, 0), (5, 0), (24, 0), (72, 0), (72, 1)]
    reviews = [
        (
            i,
            doc_id,
            rng.choice([*topics, "new", None]),
            timestamp_at(6 * (doc_id % 17) + hours, microseconds),
        )
        for i, doc_id in enumerate(
            rng.choices(range(len(incoming) + 5), k=120) + [3] * 20
        )
        for hours, microseconds in [rng.choice(delays)]
    ]
    stored_counts = [
        (
            run,
            label,
            term,
            rng.choice([1, 2, 9, 0, -5, 2**31 - 1] if label == "bank" else [1, 2, 9]),
        )
        for run in range(3)
        for label in ("farm", "fuel", "bank", "a:b")
        for term in sorted({*make_topic_text(label, rng, 30).split(), "k:1"})
    ]
    return {
        "train_docs": [(i - 20, *row) for i, row in enumerate(training)],
        "test_docs": [(i - 5, *row) for i, row in enumerate(test)],
        "documents": [
            (i - 20, text, label) for i, (label, text) in enumerate(training)
        ],
        "packed_records": [
            *make_records("training", training),
            *make_records("test", test),
            ("a:b", "", ""),
        ],
        "corpus_files": [
            (path, content, START) for path, content in EDGE_CASE_FILES.items()
        ],
        "stored_counts": [*stored_counts, (0, "wrapped", "gone", -(2**31))],
        "corpus_changes": changes + changes[:8],
        "incoming_docs": incoming + incoming[:6],
        "label_reviews": reviews + reviews[:9],
    }


def degenerate_tables() -> dict[str, dict[str, list[tuple]]]:
    """Build edge-case table variants: no training data, one class, nothing to classify, no rows."""
    tables = edge_case_tables()

    def filter_by_prefix(
        name: str, column_index: int, prefix: str
    ) -> dict[str, list[tuple]]:
        return {
            name: [
                row for row in tables[name] if str(row[column_index]).startswith(prefix)
            ]
        }

    return {
        "no_model": {
            **tables,
            **dict.fromkeys(["train_docs", "stored_counts", "documents"], []),
            **filter_by_prefix("packed_records", 2, "test"),
            **filter_by_prefix("corpus_files", 0, "test"),
        },
        "one_class": {
            **tables,
            **filter_by_prefix("train_docs", 1, "fuel"),
            **filter_by_prefix("packed_records", 0, "fuel"),
        },
        "no_documents": {
            **tables,
            **dict.fromkeys(["test_docs", "incoming_docs", "corpus_changes"], []),
            **filter_by_prefix("packed_records", 2, "training"),
            **filter_by_prefix("corpus_files", 0, "training"),
        },
        "no_rows": dict.fromkeys(tables, []),
    }


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
