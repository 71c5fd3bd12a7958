"""The repair job: repaired rows written back per source file, with audits.

All files are handled in one plan. Every header is checked before any write,
so one bad file cannot leave half of the outputs behind. The repaired rows are
written once, in a folder for each source file that holds
``<name without extension>_squads_atualizadas``. A file gets back the columns
that its own header names, and no others; beside them stand only the row's
address and the mark ``repaired``.

There is one write for each distinct set of columns, of which there are few. It
picks its files' rows as they are read and brings them together by source, so
that a small file is written by one task; rows of a large one are spread over
several. Each row is shuffled once. Both audits count the same repaired rows, but
from the input: a few columns of one table are read faster than very many files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarscore.functions import REPAIRED_SUFFIX, file_name_of, strip_extension
from pillarscore.operators.repair import (
    counts_from_audit,
    prepare_code_map,
    repair_audit,
    repair_owners,
    unmapped_from_audit,
)
from pillarscore.session import durable, sized_broadcast
from pillarscore.sources.sinks import publish, write_table
from pillarscore.sources.tables import REPAIR_COLUMNS, file_columns, require_headers


@dataclass
class RepairReport:
    rows: DataFrame
    counts: DataFrame
    unmapped: DataFrame
    lookup: DataFrame


def target_folders(path: str = "source_path") -> dict[str, Column]:
    """The two folder levels that a repaired file is written to.

    ``source`` is a hash of the whole path, which keeps files apart that differ
    in their folder or extension only, and is short however long the path is.
    """
    return {
        "source": F.sha2(F.coalesce(F.col(path), F.lit("")), 256).substr(1, 20),
        "target_file": F.concat(strip_extension(file_name_of(path)), F.lit(REPAIRED_SUFFIX)),
    }


def write_with_own_columns(rows: DataFrame, lookup: DataFrame, workbooks: DataFrame, path: str) -> DataFrame:
    """Repair ``rows`` and write each file's with the columns of its header; read all back.

    Files that ``workbooks`` does not list keep all columns. In the table read
    back, a column that a file lacks is null on its rows.
    """
    repaired = repair_owners(rows, lookup)
    every, folders = repaired.columns, target_folders()
    files = file_columns(workbooks, every).transform(durable)
    sets = sorted({tuple(every)} | {tuple(r["columns"]) for r in files.select("columns").distinct().collect()})
    # A file's set is a number and its folders are named once, so rows stay narrow.
    kinds = F.array(*[F.array(*[F.lit(c) for c in columns]) for columns in sets])
    files = files.select(
        "source_path", F.array_position(kinds, F.col("columns")).alias("_set"), *[f.alias(f"_{n}") for n, f in folders.items()]
    )
    named = {n: F.coalesce(F.col(f"_{n}"), f) for n, f in folders.items()}
    placed = rows.join(sized_broadcast(files), "source_path", "left")
    number = F.coalesce("_set", F.lit(sets.index(tuple(every)) + 1))
    for i, columns in enumerate(sets):
        chosen = placed.where(number == i + 1).select(*rows.columns, *[f.alias(n) for n, f in named.items()])
        chosen = repair_owners(chosen, lookup).select(*columns, *folders).hint("rebalance", "source")
        write_table(chosen, f"{path}/set-{i}", partition_by=list(folders))
    return rows.sparkSession.read.schema(repaired.schema).option("recursiveFileLookup", "true").parquet(path)


def run_repair_job(
    spark: SparkSession,
    assessments: DataFrame,
    workbooks: DataFrame,
    code_map: DataFrame,
    output_dir: str,
) -> RepairReport:
    require_headers(workbooks, REPAIR_COLUMNS, "repair")
    lookup = publish(spark, prepare_code_map(code_map), f"{output_dir}/lookup")
    rows = write_with_own_columns(assessments, lookup, workbooks, f"{output_dir}/files")
    audit = repair_audit(repair_owners(assessments, lookup)).transform(durable)
    counts = publish(spark, counts_from_audit(audit), f"{output_dir}/repair_counts")
    unmapped = publish(spark, unmapped_from_audit(audit), f"{output_dir}/unmapped_codes")
    return RepairReport(rows=rows, counts=counts, unmapped=unmapped, lookup=lookup)
