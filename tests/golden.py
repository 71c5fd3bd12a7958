"""A hand-made worked example: thirteen check rows in two landed files.

Every value is made up for the tests. ``·`` marks spaces and NBSP that
matter: a padded indicator, a double-spaced unidentified squad, a community
written with a no-break space and a status with padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pillarscore.sources.tables import ASSESSMENT_COLUMNS

CS = "CYBER SECURITY"
UNID = "SQUAD NAOIDENTIFICADA"
FILE_A = "/landing/2026-03/DIR A.xlsx"
FILE_B = "/landing/2026-04/DIR B_squads_atualizadas.xlsx"

# (file, community, release_train, squad, app_code, indicator, requirement, status, quantity)
ROWS = [
    (FILE_A, CS, "T1", "S1", "ABC", "I1", "R1", "PASSED", "6"),
    (FILE_A, "cyber security", "T1", "S1", "ABC", "I1", "R1", " failed ", "2"),
    (FILE_A, CS, "T0", "squad  naoidentificada", "abc", "I1", "R1", "PASSED", "2"),
    (FILE_A, CS, "T1", "S1", "ABC", "I1", "R2", "Percentual obtido", "40"),
    (FILE_A, CS, "T1", "S1", "ABC", "I1", "R2", "FAILED", "5"),
    (FILE_A, CS, "T1", "S1", "ABC", "I2", "R3", "PASSED", "n/d"),
    (FILE_A, CS, "T1", "S1", "ABC", "I3", "R4", "PASSED", "3"),
    (FILE_A, CS, "T1", "S1", "ABC", "I3 ", "R5", "PASSED", "1"),
    (FILE_A, CS, "T1", "S1", "ABC", "I3", "R5", "SKIPPED", "9"),
    (FILE_A, CS, None, "S1", "ABC", "I1", "R1", "FAILED", "100"),
    (FILE_A, "DATA", "T1", "S1", "ABC", "I1", "R1", "FAILED", "50"),
    (FILE_A, CS, "T2", UNID, "BAD", "I1", "R1", "FAILED", "4"),
    (FILE_B, CS, "T1", "S1", "ABC", "I1", "R2", "PERCENTUAL OBTIDO", "70"),
]

HEADER = [c for c in ASSESSMENT_COLUMNS if c not in ("source_path", "sheet_row")]

CODE_MAP = [(1, "ABC", "OLD", "OLD"), (2, " abc ", "S1", "T1"), (3, "BAD", "S9", " ")]

PILLARS = [
    ("P1", 60.0, [("I1", 70.0, [("R1", 50.0), ("R2", 50.0)]), ("I2", 30.0, [("R3", 100.0)])]),
    ("P2", 40.0, [("I3", 100.0, [("R4", 25.0), ("R5", 75.0)])]),
    ("P3", 10.0, []),
]

PILLAR_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("pillar", T.StringType()),
        T.StructField("pillar_weight", T.DoubleType()),
        T.StructField(
            "indicators",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("indicator", T.StringType()),
                        T.StructField("indicator_weight", T.DoubleType()),
                        T.StructField(
                            "requirements",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("requirement", T.StringType()),
                                        T.StructField("requirement_weight", T.DoubleType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

ASSESSMENT_SCHEMA = (
    "source_path string, sheet_row bigint, declared_directorate string, community string, release_train string, "
    "squad string, app_code string, indicator string, requirement string, status string, quantity string, "
    "collected_at timestamp, tool string, evidence string"
)


def assessments(spark: SparkSession, rows=ROWS) -> DataFrame:
    data = [
        (f, i + 2, "IGNORED", c, rt, sq, app, ind, req, st, q, None, "sast", None)
        for i, (f, c, rt, sq, app, ind, req, st, q) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ASSESSMENT_SCHEMA)


def workbooks(spark: SparkSession, header=HEADER) -> DataFrame:
    import datetime as dt

    return spark.createDataFrame(
        [
            (1, FILE_A, "0", dt.datetime(2026, 3, 31, 12, 0), list(header)),
            (2, FILE_B, None, dt.datetime(2026, 4, 30, 12, 0), list(header)),
        ],
        "file_id bigint, source_path string, sheet string, loaded_at timestamp, header array<string>",
    )


def code_map(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CODE_MAP, "ordinal bigint, app_code string, squad string, release_train string")


def pillar_config(spark: SparkSession, pillars=PILLARS) -> DataFrame:
    return spark.createDataFrame(pillars, PILLAR_CONFIG_SCHEMA)


EXPECTED_REQUIREMENTS = [
    # release_train, squad, indicator, requirement, passed, failed, pct, total, pillar, requirement_weight, result, score
    ("T1", "S1", "I1", "R1", 8, 2, 0, 10, "P1", 50, 80, 40),
    ("T1", "S1", "I1", "R2", 0, 5, 110, 5, "P1", 50, 110, 55),
    ("T1", "S1", "I2", "R3", 0, 0, 0, 0, "P1", 100, 0, 0),
    ("T1", "S1", "I3", "R4", 3, 0, 0, 3, "P2", 25, 100, 25),
    ("T1", "S1", "I3 ", "R5", 1, 0, 0, 1, "Nao configurado", 0, 100, 0),
    ("T2", UNID, "I1", "R1", 0, 4, 0, 4, "P1", 50, 0, 0),
]

EXPECTED_INDICATORS = [
    ("T1", "S1", "Nao configurado", 0, "I3 ", 0, 0, 1, 0, 0, 1, 0, 0),
    ("T1", "S1", "P1", 60, "I1", 70, 100, 8, 7, 110, 15, 95, 66.5),
    ("T1", "S1", "P1", 60, "I2", 30, 100, 0, 0, 0, 0, 0, 0),
    ("T1", "S1", "P2", 40, "I3", 100, 25, 3, 0, 0, 3, 25, 25),
    ("T2", UNID, "P1", 60, "I1", 70, 50, 0, 4, 0, 4, 0, 0),
]

EXPECTED_PILLARS = [
    ("T1", "S1", "Nao configurado", 0, 1, 0, 0, 1, 0, 0),
    ("T1", "S1", "P1", 60, 8, 7, 110, 15, 66.5, 39.9),
    ("T1", "S1", "P2", 40, 3, 0, 0, 3, 25, 10),
    ("T2", UNID, "P1", 60, 0, 4, 0, 4, 0, 0),
]
