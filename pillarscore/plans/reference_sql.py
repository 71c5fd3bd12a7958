"""Reference SQL for the reports whose result plain SQL can state.

Each constant is DuckDB SQL over the landed tables registered as views under
their own names (``assessments``, ``workbooks``, ``code_map``,
``pillar_config``, ``run_requests``). They state the same rules as the Spark
reports from first principles and serve as an independent check of them.
``ORACLE_SQL`` maps report names to their SQL.
"""

from __future__ import annotations

from pillarscore.functions.text import WHITESPACE_RANGES

# Whitespace as a regex class and as a list of characters, in DuckDB terms.
_WS_CLASS = "[" + "".join(
    f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in WHITESPACE_RANGES
) + "]"
_WS_CHARS = "(" + " || ".join(f"chr({c})" for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1)) + ")"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def N(x: str) -> str:
    """Matching form: whitespace runs to one space, trimmed, upper-case."""
    return f"upper(trim(regexp_replace(coalesce({x}, ''), '{_WS_CLASS}+', ' ', 'g')))"


def C(x: str) -> str:
    """Listing form: whitespace trimmed from both ends."""
    return f"trim(coalesce({x}, ''), {_WS_CHARS})"


def MEASURE(x: str = "status") -> str:
    s = f"upper({C(x)})"
    return f"(CASE WHEN {s} IN ('PASSED', 'FAILED', 'PERCENTUAL OBTIDO') THEN {s} END)"


def VALUE(x: str = "quantity") -> str:
    c = C(x)
    return f"(CASE WHEN regexp_matches({c}, '{_NUMBER}') THEN CAST({c} AS DOUBLE) ELSE 0.0 END)"


def VALID(x: str = "quantity") -> str:
    return f"({x} IS NOT NULL AND regexp_matches({C(x)}, '{_NUMBER}'))"


FILE_NAME = "regexp_extract(source_path, '([^/]*)$', 1)"
DIRECTORATE = (
    f"regexp_replace(regexp_replace({FILE_NAME}, '^(.+)\\.[^.]*$', '\\1'), '_squads_atualizadas$', '')"
)
UNIDENTIFIED = f"({N('squad')} = 'SQUAD NAOIDENTIFICADA')"
IDENTIFIED = (
    f"({N('squad')} <> '' AND {N('squad')} <> 'SQUAD NAOIDENTIFICADA' AND {N('release_train')} <> '')"
)

ASSESSMENT_COLUMNS = (
    "source_path, sheet_row, declared_directorate, community, release_train, squad, app_code, "
    "indicator, requirement, status, quantity, collected_at, tool, evidence"
)

TAGGED = f"tagged AS (SELECT *, {FILE_NAME} AS source_file, {DIRECTORATE} AS directorate FROM assessments)"
FILTERED = f"filtered AS (SELECT * FROM tagged WHERE {N('community')} = 'CYBER SECURITY')"
WEIGHTS = """weights AS (
  SELECT p.pillar, coalesce(p.pillar_weight, 0.0) AS pillar_weight, i.indicator,
         coalesce(i.indicator_weight, 0.0) AS indicator_weight, r.requirement,
         coalesce(r.requirement_weight, 0.0) AS requirement_weight
  FROM pillar_config p, unnest(p.indicators) AS t(i), unnest(i.requirements) AS u(r)
)"""


def summary_cte(source: str = "filtered", extra: str = "", name: str = "summary") -> str:
    ex = f"{extra}, " if extra else ""
    return f"""{name} AS (
  SELECT {ex}release_train, squad, indicator, requirement,
         sum(CASE WHEN m = 'PASSED' THEN v ELSE 0.0 END) AS passed,
         sum(CASE WHEN m = 'FAILED' THEN v ELSE 0.0 END) AS failed,
         sum(CASE WHEN m = 'PERCENTUAL OBTIDO' THEN v ELSE 0.0 END) AS pct,
         sum(CASE WHEN m = 'PASSED' THEN v ELSE 0.0 END) + sum(CASE WHEN m = 'FAILED' THEN v ELSE 0.0 END) AS total
  FROM (SELECT *, {MEASURE()} AS m, {VALUE()} AS v FROM {source})
  WHERE m IS NOT NULL AND release_train IS NOT NULL AND squad IS NOT NULL
    AND indicator IS NOT NULL AND requirement IS NOT NULL
  GROUP BY ALL
)"""


def reqs_cte(source: str = "summary", extra: str = "", name: str = "reqs") -> str:
    ex = f"s.{extra}, " if extra else ""
    return f"""{name} AS (
  SELECT {ex}s.release_train, s.squad, s.indicator, s.requirement, s.passed, s.failed, s.pct, s.total,
         coalesce(w.pillar, 'Nao configurado') AS pillar, coalesce(w.pillar_weight, 0.0) AS pillar_weight,
         coalesce(w.indicator_weight, 0.0) AS indicator_weight,
         coalesce(w.requirement_weight, 0.0) AS requirement_weight,
         CASE WHEN s.pct > 0 THEN s.pct WHEN s.total > 0 THEN 100.0 * s.passed / s.total ELSE 0.0 END AS result
  FROM {source} s LEFT JOIN weights w ON s.indicator = w.indicator AND s.requirement = w.requirement
)"""


def inds_cte(source: str = "reqs", extra: str = "", name: str = "inds") -> str:
    ex = f"{extra}, " if extra else ""
    return f"""{name} AS (
  SELECT {ex}release_train, squad, pillar, pillar_weight, indicator, indicator_weight,
         sum(requirement_weight) AS observed_weight, sum(passed) AS passed, sum(failed) AS failed,
         sum(pct) AS pct, sum(total) AS total,
         sum(result * requirement_weight / 100.0) AS indicator_result,
         sum(result * requirement_weight / 100.0) * indicator_weight / 100.0 AS indicator_score
  FROM {source} GROUP BY {ex}release_train, squad, pillar, pillar_weight, indicator, indicator_weight
)"""


def pillars_cte(source: str = "inds", extra: str = "", name: str = "pillars") -> str:
    ex = f"{extra}, " if extra else ""
    return f"""{name} AS (
  SELECT {ex}release_train, squad, pillar, pillar_weight, sum(passed) AS passed, sum(failed) AS failed,
         sum(pct) AS pct, sum(total) AS total, sum(indicator_score) AS pillar_result,
         sum(indicator_score) * pillar_weight / 100.0 AS pillar_score
  FROM {source} GROUP BY {ex}release_train, squad, pillar, pillar_weight
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SCORE_CTES = (TAGGED, FILTERED, WEIGHTS, summary_cte(), reqs_cte(), inds_cte(), pillars_cte())
LOOKUP = f"""lookup AS (
  SELECT app_code, arg_max(squad, ordinal) AS squad, arg_max(release_train, ordinal) AS release_train,
         max(ordinal) AS ordinal
  FROM (SELECT {N('app_code')} AS app_code, {C('squad')} AS squad, {C('release_train')} AS release_train, ordinal
        FROM code_map)
  WHERE app_code <> '' AND squad <> '' AND release_train <> ''
  GROUP BY app_code
)"""
REPAIRED = f"""repaired AS (
  SELECT a.source_path, a.sheet_row, a.declared_directorate, a.community,
         CASE WHEN {UNIDENTIFIED.replace('squad', 'a.squad')} AND l.app_code IS NOT NULL THEN l.release_train ELSE a.release_train END AS release_train,
         CASE WHEN {UNIDENTIFIED.replace('squad', 'a.squad')} AND l.app_code IS NOT NULL THEN l.squad ELSE a.squad END AS squad,
         a.app_code, a.indicator, a.requirement, a.status, a.quantity, a.collected_at, a.tool, a.evidence,
         coalesce({UNIDENTIFIED.replace('squad', 'a.squad')} AND l.app_code IS NOT NULL, false) AS repaired
  FROM assessments a LEFT JOIN lookup l ON {N('a.app_code')} = l.app_code
)"""
INVENTORY = f"""inventory AS (
  SELECT DISTINCT {C('indicator')} AS indicator, {C('requirement')} AS requirement FROM filtered
)"""

STATUS_SUMMARY_SQL = _with(TAGGED, FILTERED, summary_cte()) + "SELECT * FROM summary"

FILTERED_ROWS_SQL = _with(TAGGED, FILTERED) + "SELECT * FROM filtered"

FILE_DIRECTORATES_SQL = (
    f"SELECT source_path, {FILE_NAME} AS file_name, {DIRECTORATE} AS directorate, count(*)::BIGINT AS rows "
    "FROM assessments GROUP BY source_path"
)

NORMALIZE_LABELS_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS raw_value FROM assessments"
        for c in ["community", "release_train", "squad", "app_code", "indicator", "requirement", "status"]
    )
    + f") SELECT column_name, raw_value, {N('raw_value')} AS normalized, {C('raw_value')} AS cleaned, "
    "count(*)::BIGINT AS rows FROM l GROUP BY column_name, raw_value"
)

FLATTEN_WEIGHTS_SQL = _with(WEIGHTS) + "SELECT * FROM weights"

REQUIREMENT_SCORES_SQL = (
    _with(TAGGED, FILTERED, WEIGHTS, summary_cte(), reqs_cte())
    + "SELECT *, result * requirement_weight / 100.0 AS requirement_score FROM reqs"
)

INDICATOR_SCORES_SQL = _with(TAGGED, FILTERED, WEIGHTS, summary_cte(), reqs_cte(), inds_cte()) + "SELECT * FROM inds"

SCORE_JOB_SQL = _with(*SCORE_CTES) + "SELECT * FROM pillars"

RUN_METRICS_SQL = _with(*SCORE_CTES) + (
    "SELECT (SELECT count(*) FROM workbooks)::BIGINT AS files_read, (SELECT count(*) FROM filtered)::BIGINT AS filtered_rows, "
    "(SELECT count(*) FROM summary)::BIGINT AS summary_rows, (SELECT count(*) FROM pillars)::BIGINT AS pillar_rows"
)

TOP_COMMUNITIES_SQL = f"""WITH v AS (SELECT trim(replace(coalesce(community, ''), chr(160), ' '), {_WS_CHARS}) AS community FROM assessments),
c AS (SELECT community, count(*)::BIGINT AS rows FROM v GROUP BY community)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, community) AS INTEGER) AS rank, community, rows
FROM c ORDER BY rows DESC, community LIMIT 20"""

TOP_DIRECTORATES_SQL = f"""WITH v AS (SELECT trim({DIRECTORATE}, {_WS_CHARS}) AS directorate FROM assessments),
c AS (SELECT directorate, count(*)::BIGINT AS rows FROM v GROUP BY directorate)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, directorate) AS INTEGER) AS rank, directorate, rows
FROM c ORDER BY rows DESC, directorate LIMIT 20"""

PREPARE_CODE_MAP_SQL = _with(LOOKUP) + "SELECT * FROM lookup"

REPAIR_JOB_SQL = _with(LOOKUP, REPAIRED) + "SELECT * FROM repaired"

REPAIR_COUNTS_SQL = _with(LOOKUP) + (
    "SELECT a.source_path, count(*)::BIGINT AS rows, count(*) FILTER (WHERE a.u)::BIGINT AS unidentified_rows, "
    "count(*) FILTER (WHERE a.u AND l.app_code IS NOT NULL)::BIGINT AS repaired_rows "
    f"FROM (SELECT source_path, {UNIDENTIFIED} AS u, {N('app_code')} AS k FROM assessments) a "
    "LEFT JOIN lookup l ON a.k = l.app_code GROUP BY a.source_path"
)

UNMAPPED_CODES_SQL = _with(LOOKUP) + (
    f"SELECT source_path, {C('app_code')} AS app_code, count(*)::BIGINT AS rows FROM assessments "
    f"WHERE {UNIDENTIFIED} AND app_code IS NOT NULL AND {N('app_code')} NOT IN (SELECT app_code FROM lookup) "
    "GROUP BY ALL"
)

REQUIREMENT_INVENTORY_SQL = _with(TAGGED, FILTERED, INVENTORY) + (
    "SELECT indicator, requirement, row_number() OVER (ORDER BY indicator, requirement)::BIGINT AS position FROM inventory"
)

INVENTORY_COUNTS_SQL = _with(TAGGED, FILTERED, INVENTORY) + (
    "SELECT count(DISTINCT indicator)::BIGINT AS indicators, count(*)::BIGINT AS pairs FROM inventory"
)

EQUAL_REQUIREMENT_WEIGHTS_SQL = _with(TAGGED, FILTERED, INVENTORY) + (
    "SELECT indicator, requirement, k, round(100.0 / k, 4) AS requirement_weight FROM "
    "(SELECT *, count(*) OVER (PARTITION BY indicator)::BIGINT AS k FROM inventory)"
)

PILLAR_WEIGHT_SPLIT_SQL = """WITH r AS (SELECT request_id, coalesce(pillar_count, 6) AS n FROM run_requests),
ok AS (SELECT request_id, n, i FROM r, range(1, n + 1) AS t(i) WHERE n > 0)
SELECT request_id, CAST(i AS INTEGER) AS pillar_index, 'Pilar ' || i || ' - Ajustar nome' AS pillar_name,
       CASE WHEN i < n THEN round(100.0 / n, 2) ELSE round(100.0 - round(100.0 / n, 2) * (n - 1), 2) END AS pillar_weight,
       true AS valid
FROM ok
UNION ALL
SELECT request_id, NULL::INTEGER, NULL::VARCHAR, NULL::DOUBLE, false FROM r WHERE n <= 0"""

_KNOWN = "['declared_directorate', 'community', 'release_train', 'squad', 'app_code', 'indicator', 'requirement', 'status', 'quantity']"


def _missing(cols: list[str]) -> str:
    lst = "[" + ", ".join(f"'{c}'" for c in cols) + "]"
    return f"list_filter({lst}, lambda x: NOT list_contains(header, x))"


HEADER_CHECK_SQL = (
    "SELECT file_id, source_path, "
    f"{_missing(['release_train', 'squad', 'app_code'])} AS missing_for_repair, "
    f"{_missing(['declared_directorate', 'community', 'indicator', 'requirement'])} AS missing_for_discover, "
    f"{_missing(['declared_directorate', 'community', 'status', 'quantity', 'release_train', 'squad', 'indicator', 'requirement'])} AS missing_for_score, "
    f"list_filter(header, lambda x: NOT list_contains({_KNOWN}, x)) AS extra_columns FROM workbooks"
)

INGEST_WORKBOOKS_SQL = (
    "SELECT a.source_path, a.sheet_row, a.declared_directorate, a.community, a.release_train, a.squad, a.app_code, "
    "a.indicator, a.requirement, a.status, a.quantity, "
    "CASE WHEN list_contains(w.header, 'collected_at') THEN a.collected_at END AS collected_at, "
    "CASE WHEN list_contains(w.header, 'tool') THEN a.tool END AS tool, "
    "CASE WHEN list_contains(w.header, 'evidence') THEN a.evidence END AS evidence, "
    f"{FILE_NAME.replace('source_path', 'a.source_path')} AS source_file, "
    f"{DIRECTORATE.replace('source_path', 'a.source_path')} AS directorate "
    "FROM assessments a JOIN workbooks w ON a.source_path = w.source_path"
)

TEAM_TOTALS = "totals AS (SELECT release_train, squad, sum(pillar_score) AS total_score, count(*)::BIGINT AS pillars, sum(total) AS total FROM pillars GROUP BY ALL)"
TEAM_TOTAL_SCORE_SQL = _with(*SCORE_CTES, TEAM_TOTALS) + "SELECT * FROM totals"

TEAM_RANKING_SQL = _with(*SCORE_CTES, TEAM_TOTALS) + (
    "SELECT release_train, squad, total_score, "
    "CAST(rank() OVER (PARTITION BY release_train ORDER BY round(total_score, 9) DESC) AS INTEGER) AS rank, "
    "count(*) OVER (PARTITION BY release_train)::BIGINT AS teams FROM totals"
)

SCORE_BY_DIRECTORATE_SQL = _with(
    TAGGED, FILTERED, WEIGHTS, summary_cte(extra="directorate"), reqs_cte(extra="directorate"),
    inds_cte(extra="directorate"), pillars_cte(extra="directorate"),
) + "SELECT * FROM pillars"

TOP_FAILING_REQUIREMENTS_SQL = _with(TAGGED, FILTERED, WEIGHTS, summary_cte(), reqs_cte()) + (
    "SELECT pillar, rank, indicator, requirement, failed, teams FROM ("
    "SELECT pillar, indicator, requirement, failed, teams, "
    "CAST(row_number() OVER (PARTITION BY pillar ORDER BY failed DESC, indicator, requirement) AS INTEGER) AS rank "
    "FROM (SELECT pillar, indicator, requirement, sum(failed) AS failed, "
    "count(DISTINCT (release_train, squad))::BIGINT AS teams FROM reqs GROUP BY ALL)) WHERE rank <= 10"
)

WORST_TEAMS_PER_PILLAR_SQL = _with(*SCORE_CTES) + (
    "SELECT pillar, pillar_weight, rank, release_train, squad, pillar_score FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY pillar, pillar_weight ORDER BY round(pillar_score, 9), "
    "release_train, squad) AS INTEGER) AS rank FROM pillars WHERE pillar <> 'Nao configurado') WHERE rank <= 5"
)

REQUIREMENT_PASS_RATES_SQL = _with(TAGGED, FILTERED, summary_cte()) + (
    "SELECT indicator, requirement, count(*)::BIGINT AS teams, sum(passed) AS passed, sum(failed) AS failed, "
    "sum(pct) AS pct, CASE WHEN sum(passed) + sum(failed) <> 0 THEN sum(passed) / (sum(passed) + sum(failed)) END AS pass_rate, "
    "count(*) FILTER (WHERE pct > 0)::BIGINT AS teams_with_pct FROM summary GROUP BY ALL"
)

TEAM_APP_INVENTORY_SQL = (
    f"SELECT {N('release_train')} AS release_train, {N('squad')} AS squad, "
    f"list_sort(list_distinct(list({N('app_code')}) FILTER (WHERE {N('app_code')} <> ''))) AS apps, "
    f"count(*)::BIGINT AS rows, count(*) FILTER (WHERE {N('app_code')} = '')::BIGINT AS rows_without_code "
    f"FROM assessments WHERE {IDENTIFIED} GROUP BY ALL"
)

FAILURES_BY_TOOL_SQL = _with(TAGGED, FILTERED) + (
    "SELECT tool, count(*)::BIGINT AS rows, sum(CASE WHEN m = 'PASSED' THEN v ELSE 0.0 END) AS passed, "
    "sum(CASE WHEN m = 'FAILED' THEN v ELSE 0.0 END) AS failed, "
    "sum(CASE WHEN m = 'PERCENTUAL OBTIDO' THEN v ELSE 0.0 END) AS pct, count(DISTINCT source_path)::BIGINT AS files "
    f"FROM (SELECT *, {MEASURE()} AS m, {VALUE()} AS v FROM filtered) WHERE m IS NOT NULL GROUP BY tool"
)

DROPPED_ROW_REASONS_SQL = _with(TAGGED, FILTERED) + (
    f"SELECT reason, count(*)::BIGINT AS rows, sum(v) AS quantity_sum FROM (SELECT {VALUE()} AS v, CASE "
    f"WHEN {MEASURE()} IS NULL THEN 'unknown_status' WHEN release_train IS NULL THEN 'null_release_train' "
    "WHEN squad IS NULL THEN 'null_squad' WHEN indicator IS NULL THEN 'null_indicator' "
    "WHEN requirement IS NULL THEN 'null_requirement' ELSE 'kept' END AS reason FROM filtered) GROUP BY reason"
)

QUANTITY_AUDIT_SQL = (
    f"SELECT quantity, {VALID()} AS valid, {VALUE()} AS value, count(*)::BIGINT AS rows "
    f"FROM assessments WHERE {MEASURE()} IS NOT NULL GROUP BY quantity"
)

UNKNOWN_STATUSES_SQL = (
    f"SELECT status, count(*)::BIGINT AS rows, sum({VALUE()}) AS quantity_sum FROM assessments "
    f"WHERE {MEASURE()} IS NULL GROUP BY status"
)

CROSS_DIRECTORATE_TEAMS_SQL = _with(TAGGED, FILTERED) + (
    "SELECT release_train, squad, list_sort(list_distinct(list(directorate))) AS directorates, count(*)::BIGINT AS rows "
    f"FROM filtered WHERE {MEASURE()} IS NOT NULL AND release_train IS NOT NULL AND squad IS NOT NULL "
    "AND indicator IS NOT NULL AND requirement IS NOT NULL GROUP BY ALL HAVING count(DISTINCT directorate) > 1"
)

SQUAD_TRAIN_CONFLICTS_SQL = (
    f"WITH p AS (SELECT {N('squad')} AS squad, {N('release_train')} AS t, count(*) AS n FROM assessments "
    f"WHERE {IDENTIFIED} GROUP BY ALL) "
    "SELECT squad, list_sort(list(t)) AS release_trains, sum(n)::BIGINT AS rows, "
    "arg_min(t, (-n, t)) AS main_release_train FROM p GROUP BY squad HAVING count(*) > 1"
)

FILE_PROFILE_SQL = (
    f"WITH a AS (SELECT source_path, count(*) AS rows, count(DISTINCT {N('squad')}) FILTER (WHERE {N('squad')} <> '') AS squads, "
    f"count(*) FILTER (WHERE {UNIDENTIFIED}) AS unidentified_rows, min(collected_at) AS first_collected, "
    "max(collected_at) AS last_collected FROM assessments GROUP BY source_path) "
    f"SELECT w.file_id, w.source_path, {DIRECTORATE.replace('source_path', 'w.source_path')} AS directorate, "
    "coalesce(a.rows, 0)::BIGINT AS rows, coalesce(a.squads, 0)::BIGINT AS squads, "
    "coalesce(a.unidentified_rows, 0)::BIGINT AS unidentified_rows, a.first_collected, a.last_collected, w.loaded_at "
    "FROM workbooks w LEFT JOIN a ON w.source_path = a.source_path"
)

REDELIVERED_FILES_SQL = (
    "SELECT source_path, max(c)::BIGINT AS copies, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, "
    "(sum(c) - count(*))::BIGINT AS extra_rows FROM (SELECT source_path, sheet_row, count(*) AS c FROM assessments "
    "GROUP BY ALL) GROUP BY source_path HAVING max(c) > 1"
)

LATE_ROWS_SQL = (
    "SELECT a.source_path, a.sheet_row, a.collected_at, w.loaded_at, "
    "floor((epoch_us(w.loaded_at) - epoch_us(a.collected_at)) / 86400000000.0)::BIGINT AS lag_days "
    "FROM assessments a JOIN workbooks w ON a.source_path = w.source_path "
    "WHERE a.collected_at IS NOT NULL AND epoch_us(w.loaded_at) - epoch_us(a.collected_at) > 30 * 86400000000"
)

REPAIR_COVERAGE_SQL = _with(LOOKUP) + (
    f"SELECT directorate, rows, unidentified, repairable, no_code, unidentified - repairable - no_code AS unmapped, "
    "unidentified / rows AS unidentified_share FROM ("
    f"SELECT {DIRECTORATE} AS directorate, count(*)::BIGINT AS rows, count(*) FILTER (WHERE u)::BIGINT AS unidentified, "
    "count(*) FILTER (WHERE u AND k IN (SELECT app_code FROM lookup))::BIGINT AS repairable, "
    "count(*) FILTER (WHERE u AND k = '')::BIGINT AS no_code "
    f"FROM (SELECT *, {UNIDENTIFIED} AS u, {N('app_code')} AS k FROM assessments) GROUP BY ALL)"
)

CODE_MAP_CONFLICTS_SQL = (
    f"WITH e AS (SELECT {N('app_code')} AS app_code, {C('squad')} AS s, {C('release_train')} AS t, ordinal FROM code_map), "
    "v AS (SELECT *, app_code <> '' AND s <> '' AND t <> '' AS valid FROM e) "
    "SELECT app_code, count(*)::BIGINT AS entries, count(*) FILTER (WHERE valid)::BIGINT AS valid_entries, "
    "count(DISTINCT (s, t)) FILTER (WHERE valid)::BIGINT AS targets, max(ordinal) FILTER (WHERE valid) AS winning_ordinal "
    "FROM v GROUP BY app_code HAVING count(*) > 1"
)

_OWNER_PICK = "arg_min(s, (-n, s, t)) AS s, arg_min(t, (-n, s, t)) AS t, arg_min(n, (-n, s, t))::BIGINT AS n"

STALE_CODE_MAP_ENTRIES_SQL = _with(
    LOOKUP,
    f"o AS (SELECT {N('app_code')} AS code, {N('squad')} AS s, {N('release_train')} AS t, count(*) AS n "
    f"FROM assessments WHERE {IDENTIFIED} GROUP BY ALL)",
    f"b AS (SELECT code, {_OWNER_PICK} FROM o GROUP BY code)",
) + (
    "SELECT l.app_code, l.squad AS map_squad, l.release_train AS map_release_train, b.s AS observed_squad, "
    "b.t AS observed_release_train, b.n AS support FROM lookup l JOIN b ON l.app_code = b.code "
    f"WHERE b.s <> {N('l.squad')} OR b.t <> {N('l.release_train')}"
)

SUGGEST_CODE_MAP_SQL = _with(
    LOOKUP,
    f"u AS (SELECT {N('app_code')} AS code, count(*)::BIGINT AS unresolved_rows FROM assessments "
    f"WHERE {UNIDENTIFIED} AND {N('app_code')} <> '' AND {N('app_code')} NOT IN (SELECT app_code FROM lookup) GROUP BY ALL)",
    f"o AS (SELECT {N('app_code')} AS code, {C('squad')} AS s, {C('release_train')} AS t, count(*) AS n "
    f"FROM assessments WHERE {IDENTIFIED} GROUP BY ALL)",
    f"b AS (SELECT code, {_OWNER_PICK}, sum(n) AS all_n FROM o GROUP BY code)",
) + (
    "SELECT u.code AS app_code, b.s AS squad, b.t AS release_train, b.n AS support, b.n / b.all_n AS share, "
    "u.unresolved_rows FROM u JOIN b ON u.code = b.code"
)

WEIGHT_SUM_AUDIT_SQL = """WITH p AS (SELECT row_number() OVER () AS pid, * FROM pillar_config),
lv AS (
  SELECT 'all' AS level, NULL::VARCHAR AS pillar, NULL::VARCHAR AS indicator, count(*)::INTEGER AS children,
         coalesce(sum(coalesce(pillar_weight, 0.0)), 0.0) AS weight_sum FROM p
  UNION ALL
  SELECT 'pillar', pillar, NULL, coalesce(len(indicators), 0)::INTEGER,
         coalesce(list_sum(list_transform(indicators, lambda x: coalesce(x.indicator_weight, 0.0))), 0.0) FROM p
  UNION ALL
  SELECT 'indicator', pillar, i.indicator, coalesce(len(i.requirements), 0)::INTEGER,
         coalesce(list_sum(list_transform(i.requirements, lambda x: coalesce(x.requirement_weight, 0.0))), 0.0)
  FROM p, unnest(p.indicators) AS t(i)
)
SELECT * FROM lv WHERE abs(weight_sum - 100.0) > 1e-6"""

DUPLICATE_CONFIG_PAIRS_SQL = _with(WEIGHTS) + (
    "SELECT indicator, requirement, count(*)::BIGINT AS entries, "
    "list_sort(list_distinct(list(pillar) FILTER (WHERE pillar IS NOT NULL))) AS pillars "
    "FROM weights GROUP BY ALL HAVING count(*) > 1"
)

UNCONFIGURED_PAIRS_SQL = _with(TAGGED, FILTERED, WEIGHTS, summary_cte()) + (
    "SELECT s.indicator, s.requirement, count(*)::BIGINT AS teams, sum(passed) AS passed, sum(failed) AS failed, "
    f"sum(pct) AS pct, bool_or(EXISTS (SELECT 1 FROM weights w WHERE w.indicator IS NOT NULL AND w.requirement IS NOT NULL "
    f"AND {N('w.indicator')} = {N('s.indicator')} AND {N('w.requirement')} = {N('s.requirement')})) AS near_match "
    "FROM summary s WHERE NOT EXISTS (SELECT 1 FROM weights w WHERE w.indicator = s.indicator AND w.requirement = s.requirement) "
    "GROUP BY ALL"
)

MISSING_CHECKS_PER_TEAM_SQL = _with(TAGGED, FILTERED, WEIGHTS, summary_cte()) + (
    "SELECT t.release_train, t.squad, c.* FROM (SELECT DISTINCT release_train, squad FROM summary) t, "
    "(SELECT DISTINCT * FROM weights) c WHERE NOT EXISTS (SELECT 1 FROM summary s WHERE s.release_train = t.release_train "
    "AND s.squad = t.squad AND s.indicator = c.indicator AND s.requirement = c.requirement)"
)

SCORE_WITHOUT_REDELIVERIES_SQL = _with(
    f"tagged AS (SELECT *, {DIRECTORATE} AS directorate FROM (SELECT * FROM assessments "
    "QUALIFY row_number() OVER (PARTITION BY source_path, sheet_row) = 1))",
    FILTERED, WEIGHTS, summary_cte(), reqs_cte(), inds_cte(), pillars_cte(),
) + "SELECT * FROM pillars"

SCORECARD_RUN_SQL = _with(
    LOOKUP, REPAIRED,
    f"tagged AS (SELECT *, {DIRECTORATE} AS directorate FROM repaired)",
    FILTERED, WEIGHTS, summary_cte(), reqs_cte(), inds_cte(), pillars_cte(),
) + "SELECT * FROM pillars"

_REQUEST_ROWS = f"""req AS (
  SELECT request_id,
         CASE WHEN coalesce(directorate, '') <> '' THEN {N("coalesce(directorate, '')")} END AS dk,
         CASE WHEN coalesce(community, 'CYBER SECURITY') <> '' THEN {N("coalesce(community, 'CYBER SECURITY')")} END AS ck
  FROM run_requests
),
keyed AS (SELECT *, {N('directorate')} AS nd, {N('community')} AS nc FROM tagged)"""

SCHEDULED_REPORTS_SQL = _with(
    TAGGED, _REQUEST_ROWS, WEIGHTS,
    "picked AS (SELECT r.request_id, k.* FROM req r JOIN keyed k ON (r.dk IS NULL OR k.nd = r.dk) AND (r.ck IS NULL OR k.nc = r.ck))",
    summary_cte("picked", "request_id"), reqs_cte(extra="request_id"), inds_cte(extra="request_id"),
    pillars_cte(extra="request_id"),
) + "SELECT * FROM pillars"

REQUEST_VALIDATION_SQL = _with(TAGGED, _REQUEST_ROWS) + (
    "SELECT r.request_id, (p.pillar_count IS NULL OR p.pillar_count > 0) AS pillar_count_ok, "
    "(SELECT count(*) FROM keyed k WHERE r.dk IS NULL OR k.nd = r.dk)::BIGINT AS directorate_rows, "
    "(SELECT count(*) FROM keyed k WHERE (r.dk IS NULL OR k.nd = r.dk) AND (r.ck IS NULL OR k.nc = r.ck))::BIGINT AS matched_rows, "
    "(p.pillar_count IS NULL OR p.pillar_count > 0) AND (SELECT count(*) FROM keyed k WHERE (r.dk IS NULL OR k.nd = r.dk) "
    "AND (r.ck IS NULL OR k.nc = r.ck)) > 0 AS runnable FROM req r JOIN run_requests p USING (request_id)"
)

_SUGGESTION_CTES = (
    INVENTORY,
    "p AS (SELECT i, CAST(CASE WHEN i < 6 THEN round(100.0 / 6, 2) ELSE round(100.0 - round(100.0 / 6, 2) * 5, 2) END "
    "AS DOUBLE) AS w FROM range(1, 7) t(i))",
    "pairs AS (SELECT indicator, requirement, round(100.0 / count(*) OVER (PARTITION BY indicator), 4)::DOUBLE AS rw "
    "FROM inventory)",
    "suggestion AS (SELECT 'Pilar ' || p.i || ' - Ajustar nome' AS pillar, p.w AS pillar_weight, x.indicator, "
    "CASE WHEN x.indicator IS NOT NULL THEN 100.0::DOUBLE END AS indicator_weight, x.requirement, "
    "x.rw AS requirement_weight FROM p LEFT JOIN pairs x ON p.i = 1)",
)

DISCOVER_JOB_SQL = _with(TAGGED, FILTERED, *_SUGGESTION_CTES) + "SELECT * FROM suggestion"

SCORE_WITH_SUGGESTED_WEIGHTS_SQL = _with(
    TAGGED, FILTERED, *_SUGGESTION_CTES, "weights AS (SELECT * FROM suggestion)",
    summary_cte(), reqs_cte(), inds_cte(), pillars_cte(),
) + "SELECT * FROM pillars"

UTC_DATE = "CAST(collected_at AT TIME ZONE 'UTC' AS DATE)"
MONTH = f"CAST(date_trunc('month', {UTC_DATE}) AS DATE)"
MONTHLY_CTES = (
    f"tagged AS (SELECT *, {DIRECTORATE} AS directorate, {MONTH} AS month FROM assessments "
    "WHERE collected_at IS NOT NULL)",
    FILTERED, WEIGHTS, summary_cte(extra="month"), reqs_cte(extra="month"), inds_cte(extra="month"),
    pillars_cte(extra="month"),
)
MONTHLY_PILLAR_SCORES_SQL = _with(*MONTHLY_CTES) + "SELECT * FROM pillars"

PILLAR_SCORE_CHANGE_SQL = _with(*MONTHLY_CTES) + (
    "SELECT month, release_train, squad, pillar, pillar_weight, pillar_score, "
    "lag(month) OVER w AS previous_month, lag(pillar_score) OVER w AS previous_score, "
    "pillar_score - lag(pillar_score) OVER w AS change FROM pillars "
    "WINDOW w AS (PARTITION BY release_train, squad, pillar, pillar_weight ORDER BY month)"
)

SCORE_RESTATEMENTS_SQL = _with(
    *MONTHLY_CTES,
    "landed AS (SELECT source_path, min(loaded_at) AS landed FROM workbooks GROUP BY source_path)",
    "closing_rows AS (SELECT f.* FROM filtered f JOIN landed l ON f.source_path = l.source_path "
    "WHERE l.landed AT TIME ZONE 'UTC' < f.month + INTERVAL 1 MONTH)",
    summary_cte("closing_rows", "month", "closing_summary"),
    reqs_cte("closing_summary", "month", "closing_reqs"),
    inds_cte("closing_reqs", "month", "closing_inds"),
    pillars_cte("closing_inds", "month", "closing_pillars"),
) + """SELECT p.month, p.release_train, p.squad, p.pillar, p.pillar_weight, c.pillar_score AS closing_score, p.pillar_score,
  CASE WHEN abs(p.pillar_score - c.pillar_score) < 1e-9 THEN 0.0 ELSE p.pillar_score - c.pillar_score END AS restatement
FROM pillars p LEFT JOIN closing_pillars c USING (month, release_train, squad, pillar, pillar_weight)"""

SCORE_CHANGE_DRIVERS_SQL = _with(
    *MONTHLY_CTES,
    "changes AS (SELECT month, release_train, squad, pillar, pillar_weight, lag(month) OVER (PARTITION BY release_train, "
    "squad, pillar, pillar_weight ORDER BY month) AS previous_month FROM pillars)",
    "points AS (SELECT month, release_train, squad, pillar, pillar_weight, indicator, requirement, max(result) AS result, "
    "sum(result * requirement_weight / 100.0 * indicator_weight / 100.0 * pillar_weight / 100.0) AS points FROM reqs GROUP BY ALL)",
    "now AS (SELECT c.previous_month, p.* FROM changes c JOIN points p USING (month, release_train, squad, pillar, "
    "pillar_weight) WHERE c.previous_month IS NOT NULL)",
    "before AS (SELECT c.month, c.previous_month, p.* EXCLUDE (month) FROM changes c JOIN points p ON p.month = c.previous_month "
    "AND p.release_train = c.release_train AND p.squad = c.squad AND p.pillar = c.pillar AND p.pillar_weight = c.pillar_weight)",
    "compared AS (SELECT month, release_train, squad, pillar, pillar_weight, indicator, requirement, previous_month, "
    "b.result AS previous_result, n.result, coalesce(b.points, 0.0) AS previous_points, coalesce(n.points, 0.0) AS points "
    "FROM now n FULL JOIN before b USING (month, release_train, squad, pillar, pillar_weight, indicator, requirement, previous_month))",
) + "SELECT *, points - previous_points AS change FROM compared WHERE abs(points - previous_points) >= 1e-9"

FAILING_STREAKS_SQL = _with(
    *MONTHLY_CTES[:2],
    summary_cte(extra="month"),
    "results AS (SELECT *, CASE WHEN pct > 0 THEN pct WHEN total > 0 THEN 100.0 * passed / total ELSE 0.0 END AS result FROM summary)",
    "counted AS (SELECT *, sum(CASE WHEN round(result, 9) < 100 THEN 0 ELSE 1 END) OVER (PARTITION BY release_train, squad, "
    "indicator, requirement ORDER BY month DESC) AS good_since FROM results)",
) + """SELECT release_train, squad, indicator, requirement, min(month) AS since, max(month) AS last_month,
  count(*)::BIGINT AS months, arg_max(result, month) AS result
FROM counted WHERE good_since = 0 GROUP BY ALL"""

CHECK_QUARANTINE_SQL = _with(LOOKUP, REPAIRED, WEIGHTS) + f"""SELECT * FROM (
  SELECT DISTINCT source_path, sheet_row, {DIRECTORATE} AS directorate, list_filter([
    CASE WHEN {MEASURE()} IS NULL THEN 'unknown_status' END,
    CASE WHEN release_train IS NULL THEN 'null_release_train' END,
    CASE WHEN squad IS NULL THEN 'null_squad' END,
    CASE WHEN indicator IS NULL THEN 'null_indicator' END,
    CASE WHEN requirement IS NULL THEN 'null_requirement' END,
    CASE WHEN NOT {VALID()} THEN 'invalid_quantity' END,
    CASE WHEN {UNIDENTIFIED} AND NOT repaired THEN 'unresolved_team' END,
    CASE WHEN indicator IS NOT NULL AND requirement IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM weights w WHERE w.indicator = repaired.indicator AND w.requirement = repaired.requirement
    ) THEN 'unconfigured_check' END], lambda x: x IS NOT NULL) AS reasons
  FROM repaired
) WHERE len(reasons) > 0"""

INCREMENTAL_INGEST_SQL = INGEST_WORKBOOKS_SQL.replace(
    " FROM assessments a JOIN", ", w.file_id, w.loaded_at FROM assessments a JOIN"
)

STREAM_DEDUPE_SQL = (
    f"SELECT {ASSESSMENT_COLUMNS} FROM assessments QUALIFY row_number() OVER (PARTITION BY source_path, sheet_row) = 1"
)

STREAM_UNMAPPED_CODES_SQL = _with(LOOKUP) + (
    f"SELECT {C('app_code')} AS app_code, count(*)::BIGINT AS rows, min(collected_at) AS first_collected FROM assessments "
    f"WHERE {UNIDENTIFIED} AND app_code IS NOT NULL AND {N('app_code')} NOT IN (SELECT app_code FROM lookup) GROUP BY ALL"
)

DAILY_CHECK_COUNTS_SQL = (
    f"SELECT {UTC_DATE} AS day, "
    f"{MEASURE()} AS measure, count(*)::BIGINT AS rows, sum({VALUE()}) AS quantity FROM assessments "
    f"WHERE collected_at IS NOT NULL AND {MEASURE()} IS NOT NULL GROUP BY ALL"
)

PILLAR_HEADROOM_SQL = _with(*SCORE_CTES) + (
    "SELECT p.release_train, p.squad, p.pillar, p.pillar_weight, p.pillar_score, "
    "r.reach * p.pillar_weight / 100.0 AS reachable_score, "
    "coalesce(c.mx, 0.0) * p.pillar_weight / 100.0 AS configured_max_score, "
    "r.reach * p.pillar_weight / 100.0 - p.pillar_score AS lost_to_failures, "
    "coalesce(c.mx, 0.0) * p.pillar_weight / 100.0 - r.reach * p.pillar_weight / 100.0 AS lost_to_missing_data "
    "FROM pillars p JOIN (SELECT release_train, squad, pillar, pillar_weight, "
    "sum(observed_weight * indicator_weight / 100.0) AS reach FROM inds WHERE pillar <> 'Nao configurado' "
    "GROUP BY release_train, squad, pillar, pillar_weight) r USING (release_train, squad, pillar, pillar_weight) "
    "LEFT JOIN (SELECT pillar, pillar_weight, sum(requirement_weight * indicator_weight / 100.0) AS mx FROM weights "
    "GROUP BY pillar, pillar_weight) c USING (pillar, pillar_weight) WHERE p.pillar <> 'Nao configurado'"
)

REQUIREMENT_COVERAGE_SQL = _with(TAGGED, FILTERED, WEIGHTS, summary_cte()) + (
    "SELECT c.*, coalesce(d.n, 0)::BIGINT AS teams_with_data, "
    "(SELECT count(*) FROM (SELECT DISTINCT release_train, squad FROM summary))::BIGINT AS teams, "
    "coalesce(d.n, 0) / (SELECT count(*) FROM (SELECT DISTINCT release_train, squad FROM summary)) AS coverage "
    "FROM (SELECT DISTINCT * FROM weights) c LEFT JOIN (SELECT indicator, requirement, count(*) AS n FROM summary "
    "GROUP BY ALL) d ON c.indicator = d.indicator AND c.requirement = d.requirement"
)

ORACLE_SQL: dict[str, str] = {
    "pillar_headroom": PILLAR_HEADROOM_SQL,
    "requirement_coverage": REQUIREMENT_COVERAGE_SQL,
    "normalize_labels": NORMALIZE_LABELS_SQL,
    "file_directorates": FILE_DIRECTORATES_SQL,
    "filtered_rows": FILTERED_ROWS_SQL,
    "status_summary": STATUS_SUMMARY_SQL,
    "flatten_weights": FLATTEN_WEIGHTS_SQL,
    "requirement_scores": REQUIREMENT_SCORES_SQL,
    "indicator_scores": INDICATOR_SCORES_SQL,
    "score_job": SCORE_JOB_SQL,
    "run_metrics": RUN_METRICS_SQL,
    "top_communities": TOP_COMMUNITIES_SQL,
    "top_directorates": TOP_DIRECTORATES_SQL,
    "prepare_code_map": PREPARE_CODE_MAP_SQL,
    "repair_job": REPAIR_JOB_SQL,
    "repair_counts": REPAIR_COUNTS_SQL,
    "unmapped_codes": UNMAPPED_CODES_SQL,
    "requirement_inventory": REQUIREMENT_INVENTORY_SQL,
    "inventory_counts": INVENTORY_COUNTS_SQL,
    "equal_requirement_weights": EQUAL_REQUIREMENT_WEIGHTS_SQL,
    "discover_job": DISCOVER_JOB_SQL,
    "score_with_suggested_weights": SCORE_WITH_SUGGESTED_WEIGHTS_SQL,
    "monthly_pillar_scores": MONTHLY_PILLAR_SCORES_SQL,
    "pillar_score_change": PILLAR_SCORE_CHANGE_SQL,
    "score_restatements": SCORE_RESTATEMENTS_SQL,
    "score_change_drivers": SCORE_CHANGE_DRIVERS_SQL,
    "failing_streaks": FAILING_STREAKS_SQL,
    "check_quarantine": CHECK_QUARANTINE_SQL,
    "pillar_weight_split": PILLAR_WEIGHT_SPLIT_SQL,
    "header_check": HEADER_CHECK_SQL,
    "ingest_workbooks": INGEST_WORKBOOKS_SQL,
    "team_total_score": TEAM_TOTAL_SCORE_SQL,
    "team_ranking": TEAM_RANKING_SQL,
    "score_by_directorate": SCORE_BY_DIRECTORATE_SQL,
    "top_failing_requirements": TOP_FAILING_REQUIREMENTS_SQL,
    "worst_teams_per_pillar": WORST_TEAMS_PER_PILLAR_SQL,
    "requirement_pass_rates": REQUIREMENT_PASS_RATES_SQL,
    "team_app_inventory": TEAM_APP_INVENTORY_SQL,
    "failures_by_tool": FAILURES_BY_TOOL_SQL,
    "dropped_row_reasons": DROPPED_ROW_REASONS_SQL,
    "quantity_audit": QUANTITY_AUDIT_SQL,
    "unknown_statuses": UNKNOWN_STATUSES_SQL,
    "cross_directorate_teams": CROSS_DIRECTORATE_TEAMS_SQL,
    "squad_train_conflicts": SQUAD_TRAIN_CONFLICTS_SQL,
    "file_profile": FILE_PROFILE_SQL,
    "redelivered_files": REDELIVERED_FILES_SQL,
    "late_rows": LATE_ROWS_SQL,
    "repair_coverage": REPAIR_COVERAGE_SQL,
    "code_map_conflicts": CODE_MAP_CONFLICTS_SQL,
    "stale_code_map_entries": STALE_CODE_MAP_ENTRIES_SQL,
    "suggest_code_map": SUGGEST_CODE_MAP_SQL,
    "weight_sum_audit": WEIGHT_SUM_AUDIT_SQL,
    "duplicate_config_pairs": DUPLICATE_CONFIG_PAIRS_SQL,
    "unconfigured_pairs": UNCONFIGURED_PAIRS_SQL,
    "missing_checks_per_team": MISSING_CHECKS_PER_TEAM_SQL,
    "score_without_redeliveries": SCORE_WITHOUT_REDELIVERIES_SQL,
    "scorecard_run": SCORECARD_RUN_SQL,
    "scheduled_reports": SCHEDULED_REPORTS_SQL,
    "request_validation": REQUEST_VALIDATION_SQL,
    "incremental_ingest": INCREMENTAL_INGEST_SQL,
    "scorecard_upsert": SCORE_JOB_SQL,
    "stream_status_summary": STATUS_SUMMARY_SQL,
    "stream_repair": REPAIR_JOB_SQL,
    "stream_pillar_scores": SCORE_JOB_SQL,
    "stream_unmapped_codes": STREAM_UNMAPPED_CODES_SQL,
    "daily_check_counts": DAILY_CHECK_COUNTS_SQL,
    "stream_dedupe": STREAM_DEDUPE_SQL,
}
