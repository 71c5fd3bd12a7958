"""Input tables, header checks and source tagging.

Landed spreadsheets arrive as rows of ``assessments`` (one row per data row of
one sheet) plus one ``workbooks`` row per file with the sheet's header. Jobs
check every file's header before they combine or write anything, because one
file without a required column makes the whole job meaningless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarscore.functions import directorate_of_file, file_name_of
from pillarscore.session import sized_broadcast

ASSESSMENT_COLUMNS = [
    "source_path",
    "sheet_row",
    "declared_directorate",
    "community",
    "release_train",
    "squad",
    "app_code",
    "indicator",
    "requirement",
    "status",
    "quantity",
    "collected_at",
    "tool",
    "evidence",
]

# Columns each job needs in every file's header, in the order they are listed.
REPAIR_COLUMNS = ["release_train", "squad", "app_code"]
DISCOVER_COLUMNS = ["declared_directorate", "community", "indicator", "requirement"]
SCORE_COLUMNS = [
    "declared_directorate",
    "community",
    "status",
    "quantity",
    "release_train",
    "squad",
    "indicator",
    "requirement",
]
INGEST_COLUMNS = [
    "declared_directorate",
    "community",
    "release_train",
    "squad",
    "app_code",
    "indicator",
    "requirement",
    "status",
    "quantity",
]


class HeaderError(ValueError):
    """A landed file lacks a column that the job requires."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def missing_columns(header: str, required: Sequence[str]):
    """Array column of the ``required`` names absent from ``header``, in order."""
    # Unlike a membership test, this also works beside a null name.
    return F.array_except(
        F.array(*[F.lit(c) for c in required]),
        F.coalesce(F.col(header), F.array().cast("array<string>")),
    )


def header_report(workbooks: DataFrame) -> DataFrame:
    """Per landed file, the required columns each job would miss.

    Names compare exactly. ``extra_columns`` lists header names outside the
    nine known ones, in header order, repeats kept.
    """
    known = F.array(*[F.lit(c) for c in INGEST_COLUMNS])
    return workbooks.select(
        "file_id",
        "source_path",
        missing_columns("header", REPAIR_COLUMNS).alias("missing_for_repair"),
        missing_columns("header", DISCOVER_COLUMNS).alias("missing_for_discover"),
        missing_columns("header", SCORE_COLUMNS).alias("missing_for_score"),
        F.filter(F.col("header"), lambda c: c.isNull() | ~F.array_contains(known, c)).alias("extra_columns"),
    )


def require_headers(workbooks: DataFrame, required: Sequence[str], job: str) -> None:
    """Fail when any file's header lacks one of ``required``.

    The error has one line for each set of missing columns: how many files
    lack it, and the first of them by path with its available columns.
    """
    checked = workbooks.select("source_path", "header", missing_columns("header", required).alias("missing"))
    bad = (
        checked.where(F.size("missing") > 0)
        .groupBy("missing")
        .agg(F.count(F.lit(1)).alias("files"), F.min(F.struct("source_path", "header")).alias("first"))
        .orderBy("missing")
        .collect()
    )
    if bad:
        lines = [
            f"{r.files} file(s) missing {list(r.missing)}, such as {r.first.source_path}; available {list(r.first.header or [])}"
            for r in bad
        ]
        raise HeaderError(f"{job}: required columns are missing in landed files:\n" + "\n".join(lines))


def file_directorates(assessments: DataFrame) -> DataFrame:
    """One row per landed path with its file name, directorate and row count."""
    per_path = assessments.groupBy("source_path").agg(F.count(F.lit(1)).alias("rows"))
    return per_path.select(
        "source_path",
        file_name_of("source_path").alias("file_name"),
        directorate_of_file(file_name_of("source_path")).alias("directorate"),
        "rows",
    )


def tag_source(rows: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``directorate``, replacing columns of those names.

    The directorate always comes from the file name, never from the declared
    ``Diretoria`` cell.
    """
    name = file_name_of("source_path")
    return rows.withColumns({"source_file": name, "directorate": directorate_of_file(name)})


def listed_rows(assessments: DataFrame, workbooks: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rows of the files ``workbooks`` lists, tagged, with ``carry`` columns
    of their file; optional columns a file's header lacks are null."""
    optional = [c for c in ASSESSMENT_COLUMNS if c not in ("source_path", "sheet_row", *INGEST_COLUMNS)]
    # Flags instead of headers keep the broadcast small.
    present = {c: F.coalesce(F.array_contains("header", c), F.lit(False)) for c in optional}
    files = workbooks.select("source_path", *[f.alias(f"_has_{c}") for c, f in present.items()], *carry)
    joined = assessments.join(sized_broadcast(files), "source_path", "inner")
    masked = joined.withColumns({c: F.when(F.col(f"_has_{c}"), F.col(c)) for c in optional})
    return tag_source(masked.select(*ASSESSMENT_COLUMNS, *carry)).select(
        *ASSESSMENT_COLUMNS, "source_file", "directorate", *carry
    )


def file_columns(workbooks: DataFrame, columns: Sequence[str] = ASSESSMENT_COLUMNS) -> DataFrame:
    """Per landed path, which of ``columns`` its rows have, in the same order.

    These are all but the sheet columns that the file's header does not name.
    A path listed several times has the header of its first landing.
    """
    sheet = [c for c in ASSESSMENT_COLUMNS if c not in ("source_path", "sheet_row")]
    header = F.coalesce(F.col("header"), F.array())
    own = F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: ~c.isin(sheet) | F.array_contains(header, c))
    first = F.min_by(own, F.struct("loaded_at", "file_id"))
    return workbooks.groupBy("source_path").agg(first.alias("columns"))


def ingest(assessments: DataFrame, workbooks: DataFrame) -> DataFrame:
    """All rows of the listed files, tagged, after checking every header.

    Rows of paths that no workbooks row lists are not taken. Optional columns
    that a file's header lacks are null on its rows.
    """
    require_headers(workbooks, INGEST_COLUMNS, "ingest")
    return listed_rows(assessments, workbooks)
