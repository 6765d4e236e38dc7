"""Small synthetic input tables with a high density of edge cases."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import DELIVERED_LINES_SCHEMA, FILES_SCHEMA, line
from tillscope.schema import CLUSTERS_SCHEMA, FEATURES_SCHEMA, SEGMENTS_SCHEMA
from tillscope.workspace import create_inline_table

_LARGE_INT = 2**40


def write_edge_case_tables(spark, output_dir: str) -> None:
    rng = random.Random(7)
    choice = rng.choice

    def random_amount():
        edge_values = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -0.0,
            12.5,
            12.5,
            -40.25,
            9e5,
        ]
        return choice(edge_values) if rng.random() < 0.3 else rng.randrange(4000) / 4

    def random_features():
        return (
            random_amount(),
            choice([None, 0, 1, 1, 2, 7]),
            random_amount(),
            choice([None, 0, 5, 90, 91, 400]),
        )

    def random_cluster():
        return choice([None, -3, 0, 0, 0, 0, 2, 10])

    def random_timestamp():
        # Whole-day offsets with minute-level jitter, starting in New York's daylight saving gap.
        days = choice([0, 1, 30, 89, 90, 91, 92, 181, 182, 300, 390])
        return str(
            datetime(2024, 3, 10, 2, 30)
            + timedelta(days, minutes=choice([-1, 0, 0, 1, 45]))
        )

    invoice_lines = [
        line(
            choice(
                [
                    None,
                    _LARGE_INT,
                    _LARGE_INT,
                    _LARGE_INT + rng.randrange(60),
                    _LARGE_INT + rng.randrange(60),
                ]
            ),
            choice([None, "", "1", " 1", "c2", "C2", str(rng.randrange(30))]),
            choice([None, random_timestamp(), random_timestamp(), random_timestamp()]),
            choice([None, "0", "-2.5", "0.0001", "19.99", "19.99"]),
            choice([None, 0, -3, 1, 12]),
            choice([None, "", "  ", "Élan", " élan ", "ELAN", "Zora", "unknown"]),
            choice(["2024-03-11", "2025-05-01", "2025-05-02", "2025-05-31"]),
        )
        for _ in range(400)
    ]
    invoice_lines += [
        *invoice_lines[:20],
        line(None, "9", "2026-01-01", delivered="2025-05-31"),
    ]
    feature_rows = [
        (choice([None, _LARGE_INT + rng.randrange(70)]), *random_features())
        for _ in range(80)
    ]
    cluster_rows = [
        (_LARGE_INT + i, *random_features(), random_cluster()) for i in range(20, 120)
    ]
    cluster_rows += [(1, None, None, math.nan, None, 77), (2, 0.1, 3, 0.1, 8, 78)]
    texts = [None, "", "NA", "High", "high", "High ", "Low", 'a "b",\r\nc', "é", "é"]
    updates = [
        (
            _LARGE_INT + i,
            _LARGE_INT + rng.randrange(100, 140),
            *random_features(),
            random_cluster(),
            date(2024, 1, 1),
        )
        for i in rng.sample(range(90), 90)
    ]
    tables = {
        "invoice_lines": (DELIVERED_LINES_SCHEMA, invoice_lines),
        "prior_features": (
            FEATURES_SCHEMA,
            [
                (_LARGE_INT + n, random_amount() or 0.0, n % 5, *random_features()[2:])
                for n in range(90)
            ],
        ),
        "dim_customer_features": (
            FEATURES_SCHEMA,
            feature_rows + feature_rows[:15] + [r[:5] for r in cluster_rows[::3]],
        ),
        "dim_customer_clusters": (CLUSTERS_SCHEMA, cluster_rows),
        "labelled_segments": (
            SEGMENTS_SCHEMA,
            [
                (*row, random_cluster(), choice(texts), random_amount(), choice(texts))
                for row in feature_rows * 2
            ]
            + [(None,) * 9, (3, 1.0, 1, 1.0, 1, 55, None, None, None)],
        ),
        "cluster_updates": (
            {"update_id": "bigint", **CLUSTERS_SCHEMA, "written_on": "date"},
            updates + updates[:10],
        ),
        "invoice_files": (
            FILES_SCHEMA,
            [
                (-n, "a.csv", choice([b"", b"a", b"a\n", b"\xff", bytes([n])]))
                for n in range(20)
            ],
        ),
        "lineitem": (
            {"l_orderkey": "bigint", "l_partkey": "bigint", "l_quantity": "double"},
            [
                (rng.randrange(45), choice([None, *range(12)]), random_amount())
                for _ in range(120)
            ],
        ),
        "orders": (
            {
                "o_orderkey": "bigint",
                "o_custkey": "bigint",
                "o_orderdate": "timestamp_ntz",
            },
            [
                (
                    key,
                    choice([None, *range(14)]),
                    choice([None, datetime.fromisoformat(random_timestamp())]),
                )
                for key in range(40)
            ],
        ),
        "part": (
            {"p_partkey": "bigint", "p_retailprice": "double"},
            [(key, random_amount()) for key in range(10)],
        ),
        "customer": (
            {"c_custkey": "bigint", "c_nationkey": "int"},
            [(key, choice([None, 0, 0, 1, 1, 5])) for key in range(12)],
        ),
        "nation": (
            {"n_nationkey": "int", "n_name": "string"},
            [(0, "Arden"), (1, "Zora")],
        ),
    }
    for name, (schema, rows) in tables.items():
        create_inline_table(spark, schema, rows).repartition(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
