"""The record jobs restated as DuckDB SQL over the same tables, for testing.

Each constant computes what the Spark job of the same name returns, from
views named after the tables (``shape_records``, ``shape_sources``). The SQL
spells the numeric rule out with DuckDB's string functions, so it is an
independent statement of the rules, not a translation of the Spark plan.
Sums may differ from Spark's in the last bits because rows are added in a
different order.
"""

from __future__ import annotations

from shapemeter.functions.numbers import ASCII_DIGITS, NUMBER_WHITESPACE, UNICODE_DIGITS

_D = "[0-9](?:_?[0-9])*"
# Numeric text after trimming and digit folding (RE2 syntax, matched in full).
_NUMBER_RE = rf"[+-]?(?:(?:{_D}(?:\.(?:{_D})?)?|\.{_D})(?:[eE][+-]?{_D})?|(?i:nan|inf|infinity))"


def _number(col: str) -> str:
    norm = f"translate(trim({col}, '{NUMBER_WHITESPACE}'), '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"
    cleaned = f"CASE WHEN lower({norm}) IN ('+nan', '-nan') THEN 'nan' ELSE replace({norm}, '_', '') END"
    return f"CASE WHEN regexp_full_match({norm}, '{_NUMBER_RE}') THEN TRY_CAST({cleaned} AS DOUBLE) END"


# Python lower-cases U+0130 to "i" and a combining dot; DuckDB to a plain "i".
_KIND = "lower(replace(type, 'İ', 'i̇'))"


def _field_status(fields: list[str], extra: str = "") -> str:
    parts = []
    for f in fields:
        parts.append(f"WHEN {f} IS NULL THEN 'missing_field' WHEN v_{f} IS NULL THEN 'non_numeric'")
    non_positive = " OR ".join(f"v_{f} <= 0" for f in fields)
    return f"CASE {' '.join(parts)} {extra} WHEN {non_positive} THEN 'non_positive' ELSE 'ok' END"


def _overflow(f: str) -> str:
    return f"isfinite(v_{f}) AND isinf(v_{f} * v_{f})"


def _scored(extended: bool = False, catalog: bool = False) -> str:
    extended = extended or catalog
    fields = ["width", "height", "base", "radius"] + (["side"] if extended else [])
    numbers = ", ".join(f"{_number(f)} AS v_{f}" for f in fields)
    branches = [
        f"WHEN kind = 'rectangle' THEN {_field_status(['width', 'height'])}",
        f"WHEN kind = 'triangle' THEN {_field_status(['base', 'height'])}",
        f"WHEN kind = 'circle' THEN {_field_status(['radius'], 'WHEN ' + _overflow('radius') + ' THEN ' + chr(39) + 'math_error' + chr(39))}",
    ]
    areas = [
        "WHEN 'rectangle' THEN v_width * v_height",
        "WHEN 'triangle' THEN v_base * v_height / 2",
        "WHEN 'circle' THEN pi() * (v_radius * v_radius)",
    ]
    if extended:
        side_error = "WHEN " + _overflow("side") + " THEN 'math_error'"
        branches += [
            f"WHEN kind = 'square' THEN {_field_status(['side'], side_error)}",
            f"WHEN kind = 'hexagon' THEN {_field_status(['side'], side_error)}",
        ]
        areas += [
            "WHEN 'square' THEN v_side * v_side",
            "WHEN 'hexagon' THEN 3 * sqrt(3) / 2 * (v_side * v_side)",
        ]
    if catalog:
        radius_error = "WHEN " + _overflow("radius") + " THEN 'math_error'"
        branches += [
            f"WHEN kind = 'parallelogram' THEN {_field_status(['base', 'height'])}",
            f"WHEN kind = 'semicircle' THEN {_field_status(['radius'], radius_error)}",
        ]
        areas += [
            "WHEN 'parallelogram' THEN v_base * v_height",
            "WHEN 'semicircle' THEN pi() * (v_radius * v_radius) / 2",
        ]
    return f"""
parsed AS (
  SELECT *, {_KIND} AS kind, {numbers} FROM shape_records
),
checked AS (
  SELECT *, CASE WHEN type IS NULL THEN 'missing_type' {' '.join(branches)}
                 ELSE 'unknown_type' END AS status
  FROM parsed
),
scored AS (
  SELECT *, CASE WHEN status IN ('ok', 'non_positive') THEN CASE kind {' '.join(areas)} END
                 ELSE 0.0 END AS area
  FROM checked
)"""


SCORED = _scored()

RECORD_AREAS_SQL = f"WITH {SCORED} SELECT record_id, msg_seq, kind, status, area FROM scored"

EXTENDED_SHAPE_AREAS_SQL = (
    f"WITH {_scored(extended=True)} SELECT record_id, msg_seq, kind, status, area FROM scored")

# The seven kinds of the shape_kinds table: the basic three, square, hexagon,
# parallelogram (base * height) and semicircle (pi * radius ^ 2 / 2).
CUSTOM_SHAPE_AREAS_SQL = (
    f"WITH {_scored(catalog=True)} SELECT record_id, msg_seq, kind, status, area FROM scored")

STATUS_TOTALS_SQL = f"""WITH {SCORED}
SELECT coalesce(sum(area), 0.0) AS total_area, count(*) AS rows,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'non_positive') AS n_non_positive,
       count(*) FILTER (WHERE status NOT IN ('ok', 'non_positive')) AS n_failed
FROM scored"""

DISTINCT_MESSAGE_TOTALS_SQL = STATUS_TOTALS_SQL.replace(
    "FROM shape_records",
    "FROM (SELECT * FROM shape_records QUALIFY row_number() OVER (PARTITION BY msg_seq) = 1)")

TOTAL_AREA_SQL = f"""WITH {SCORED}
SELECT coalesce(sum(area), 0.0) AS total_area, count(*) AS rows,
       count(*) FILTER (WHERE status IN ('ok', 'non_positive')) AS n_counted
FROM scored"""

STRICT_TOTAL_AREA_SQL = f"""WITH {SCORED}
SELECT coalesce(sum(area) FILTER (WHERE status = 'ok'), 0.0) AS total_area,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status <> 'ok') AS n_rejected
FROM scored"""

TAG_CLASSIFICATION_SQL = f"""
SELECT type AS raw_type, {_KIND} AS kind,
       coalesce({_KIND} IN ('rectangle', 'triangle', 'circle'), false) AS known,
       count(*) AS rows
FROM shape_records GROUP BY type"""

DIMENSION_PARSING_SQL = f"""
WITH cells AS (
  SELECT raw_value, count(*) AS cells
  FROM (SELECT unnest([width, height, base, radius, diameter, side]) AS raw_value FROM shape_records)
  WHERE raw_value IS NOT NULL GROUP BY raw_value
)
SELECT raw_value, ({_number('raw_value')}) IS NOT NULL AS numeric, {_number('raw_value')} AS value, cells
FROM cells"""

TRIANGLE_AREAS_SQL = f"""WITH {SCORED}
SELECT record_id, msg_seq, v_base AS base, v_height AS height, v_base * v_height / 2 AS area
FROM scored WHERE kind = 'triangle' AND v_base IS NOT NULL AND v_height IS NOT NULL"""

CIRCLE_AREAS_SQL = f"""WITH {SCORED}
SELECT record_id, msg_seq, v_radius AS radius, pi() * (v_radius * v_radius) AS area
FROM scored WHERE kind = 'circle' AND v_radius IS NOT NULL AND NOT ({_overflow('radius')})"""

RECTANGLE_AREAS_SQL = f"""WITH {SCORED}
SELECT record_id, msg_seq, v_width AS width, v_height AS height, v_width * v_height AS area
FROM scored WHERE kind = 'rectangle' AND v_width IS NOT NULL AND v_height IS NOT NULL"""

SHAPE_PERIMETERS_SQL = f"""WITH {SCORED}
SELECT record_id, msg_seq, kind, status,
       CASE WHEN status IN ('ok', 'non_positive') THEN
         CASE kind WHEN 'rectangle' THEN 2 * (v_width + v_height) WHEN 'circle' THEN 2 * pi() * v_radius END
       END AS perimeter
FROM scored"""

AREA_BY_TYPE_SQL = f"""WITH {SCORED}
SELECT kind, count(*) AS rows,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'non_positive') AS n_non_positive,
       count(*) FILTER (WHERE status NOT IN ('ok', 'non_positive')) AS n_failed,
       coalesce(sum(area), 0.0) AS total_area,
       avg(area) FILTER (WHERE status = 'ok') AS mean_ok_area
FROM scored GROUP BY kind"""

AREA_BY_SOURCE_SQL = f"""WITH {SCORED},
per_source AS (
  SELECT source_id, count(*) AS rows,
         count(*) FILTER (WHERE status = 'ok') AS n_ok,
         count(*) FILTER (WHERE status = 'non_positive') AS n_non_positive,
         coalesce(sum(area), 0.0) AS total_area
  FROM scored GROUP BY source_id
),
joined AS (
  SELECT coalesce(p.source_id, s.source_id) AS source_id, s.source_name, s.source_kind,
         s.source_id IS NOT NULL AS known, coalesce(p.rows, 0) AS rows,
         coalesce(p.n_ok, 0) AS n_ok, coalesce(p.n_non_positive, 0) AS n_non_positive,
         coalesce(p.total_area, 0.0) AS total_area
  FROM per_source p FULL OUTER JOIN shape_sources s ON p.source_id = s.source_id
)
SELECT *, CASE WHEN rows > 0 THEN (rows - n_ok - n_non_positive) / rows END AS bad_share,
       CAST(CASE WHEN rows > 0 THEN rank() OVER (ORDER BY rows = 0,
            CASE WHEN rows > 0 THEN (rows - n_ok - n_non_positive) / rows END) END AS INTEGER)
         AS quality_rank
FROM joined"""

_UTC_DATE = "CAST(timezone('UTC', {}) AS DATE)"

DAILY_AREA_BY_TYPE_SQL = f"""WITH {SCORED},
daily AS (
  SELECT {_UTC_DATE.format('event_time')} AS event_date, kind, count(*) AS rows,
         count(*) FILTER (WHERE status = 'ok') AS n_ok, coalesce(sum(area), 0.0) AS total_area
  FROM scored
  WHERE event_time IS NOT NULL AND kind IN ('rectangle', 'triangle', 'circle')
  GROUP BY ALL
)
SELECT *, sum(total_area) OVER (PARTITION BY kind ORDER BY event_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_area
FROM daily"""

AREA_HISTOGRAM_SQL = f"""WITH {SCORED},
valid AS (
  SELECT kind, area, floor(log10(area)) AS guess FROM scored
  WHERE status = 'ok' AND isfinite(area) AND area > 0
    AND kind IN ('rectangle', 'triangle', 'circle')
),
bucketed AS (
  SELECT kind, area,
         CAST(CASE WHEN pow(10.0, guess) > area THEN guess - 1
                   WHEN pow(10.0, guess + 1) <= area THEN guess + 1
                   ELSE guess END AS INTEGER) AS bucket
  FROM valid
)
SELECT kind, bucket, count(*) AS rows, sum(area) AS total_area, min(area) AS min_area,
       max(area) AS max_area
FROM bucketed GROUP BY kind, bucket"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT source_id, {_UTC_DATE.format('ingested_at')} AS arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE event_time IS NULL) AS null_event,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 3600000000) AS late,
       count(*) FILTER (WHERE ingested_at < event_time) AS early,
       max((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0) AS max_delay_seconds
FROM shape_records GROUP BY ALL"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT msg_seq, any_value(record_id) AS record_id, any_value(source_id) AS source_id,
       count(*) AS copies
FROM shape_records GROUP BY msg_seq HAVING count(*) > 1"""

ORPHAN_SOURCE_RECORDS_SQL = f"""WITH {SCORED},
tagged AS (
  SELECT CASE WHEN r.source_id IS NULL THEN 'null_source'
              WHEN s.source_id IS NULL THEN 'unknown_source'
              WHEN NOT s.active THEN 'inactive_source' END AS reason,
         r.source_id, r.area
  FROM scored r LEFT JOIN shape_sources s ON r.source_id = s.source_id
)
SELECT reason, source_id, count(*) AS rows, coalesce(sum(area), 0.0) AS total_area
FROM tagged WHERE reason IS NOT NULL GROUP BY reason, source_id"""

LATEST_RECORD_AREAS_SQL = f"""WITH {SCORED},
versions AS (SELECT record_id, count(DISTINCT msg_seq) AS versions FROM shape_records GROUP BY record_id),
latest AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, msg_seq DESC) = 1
)
SELECT l.record_id, l.msg_seq, l.source_id, l.kind, l.status, l.area, l.event_time, l.ingested_at,
       v.versions
FROM latest l JOIN versions v USING (record_id)"""

MERGE_RECORD_AREAS_SQL = f"""WITH {SCORED}
SELECT record_id, msg_seq, source_id, kind, status, area, ingested_at FROM scored
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, msg_seq DESC) = 1"""

TOP_LARGEST_SHAPES_SQL = f"""WITH {SCORED},
latest AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, msg_seq DESC) = 1
),
top AS (
  SELECT record_id, source_id, kind, area FROM latest WHERE status = 'ok' AND NOT isnan(area)
  ORDER BY area DESC, record_id ASC LIMIT 100
)
SELECT CAST(row_number() OVER (ORDER BY area DESC, record_id ASC) AS INTEGER) AS rank,
       record_id, source_id, kind, area
FROM top"""

RECORD_VERSION_CHANGES_SQL = f"""WITH {SCORED},
ordered AS (
  SELECT record_id, kind, status, area,
         row_number() OVER (PARTITION BY record_id ORDER BY ingested_at, msg_seq) AS first_rank,
         row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, msg_seq DESC) AS last_rank
  FROM scored
),
versions AS (SELECT record_id, count(DISTINCT msg_seq) AS versions FROM shape_records
             GROUP BY record_id HAVING count(DISTINCT msg_seq) >= 2),
ends AS (
  SELECT record_id,
         any_value(kind) FILTER (WHERE first_rank = 1) AS first_kind,
         any_value(kind) FILTER (WHERE last_rank = 1) AS last_kind,
         any_value(status) FILTER (WHERE first_rank = 1) AS first_status,
         any_value(status) FILTER (WHERE last_rank = 1) AS last_status,
         any_value(area) FILTER (WHERE first_rank = 1) AS first_area,
         any_value(area) FILTER (WHERE last_rank = 1) AS last_area
  FROM ordered GROUP BY record_id
)
SELECT e.record_id, v.versions, first_kind, last_kind, first_status, last_status, first_area,
       last_area,
       NOT (first_kind IS NOT DISTINCT FROM last_kind AND first_status IS NOT DISTINCT FROM last_status
            AND first_area IS NOT DISTINCT FROM last_area) AS changed
FROM ends e JOIN versions v USING (record_id)"""

_RECOGNIZED_FIELDS = [("rectangle", "width"), ("rectangle", "height"), ("triangle", "base"),
                      ("triangle", "height"), ("circle", "radius")]

FIELD_CHECKS_SQL = f"WITH {SCORED} " + " UNION ALL ".join(
    f"""SELECT record_id, msg_seq, kind, '{f}' AS field, {f} IS NOT NULL AS present,
       v_{f} IS NOT NULL AS numeric, coalesce(v_{f} IS NOT NULL AND NOT v_{f} <= 0, false) AS positive
FROM scored WHERE kind = '{k}'"""
    for k, f in _RECOGNIZED_FIELDS)


def _deciding(fields: list[str]) -> str:
    return "CASE " + " ".join(
        f"WHEN {f} IS NULL OR v_{f} IS NULL THEN '{f}'" for f in fields) + f" ELSE '{fields[0]}' END"


RECORD_DIAGNOSTICS_SQL = f"""WITH {SCORED},
decided AS (
  SELECT *, CASE kind WHEN 'rectangle' THEN {_deciding(['width', 'height'])}
                      WHEN 'triangle' THEN {_deciding(['base', 'height'])}
                      WHEN 'circle' THEN 'radius' END AS field
  FROM scored
)
SELECT record_id, msg_seq, status AS reason,
       CASE WHEN status IN ('missing_type', 'unknown_type') THEN NULL ELSE field END AS field,
       CASE WHEN status = 'unknown_type' THEN type
            WHEN status IN ('non_numeric', 'math_error') THEN
              CASE field WHEN 'width' THEN width WHEN 'height' THEN height WHEN 'base' THEN base
                         WHEN 'radius' THEN radius END
       END AS value
FROM decided WHERE status NOT IN ('ok', 'non_positive')
""" + "".join(
    f"""UNION ALL
SELECT record_id, msg_seq, 'non_positive', '{f}', {f} FROM scored
WHERE status = 'non_positive' AND kind = '{k}' AND v_{f} <= 0
""" for k, f in _RECOGNIZED_FIELDS)

WINDOWED_AREA_SQL = f"""WITH {SCORED}
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start,
       date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 1 HOUR AS window_end,
       kind, count(*) AS rows, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       coalesce(sum(area), 0.0) AS total_area
FROM scored
WHERE event_time IS NOT NULL AND kind IN ('rectangle', 'triangle', 'circle')
GROUP BY ALL"""

SOURCE_DAILY_QUALITY_SQL = f"""WITH {SCORED},
daily AS (
  SELECT source_id, {_UTC_DATE.format('ingested_at')} AS ingest_date, count(*) AS rows,
         count(*) FILTER (WHERE status NOT IN ('ok', 'non_positive')) AS n_failed
  FROM scored GROUP BY ALL
),
shares AS (SELECT *, n_failed / rows AS bad_share FROM daily)
SELECT *, lag(bad_share) OVER (PARTITION BY source_id ORDER BY ingest_date) AS prev_bad_share,
       bad_share - lag(bad_share) OVER (PARTITION BY source_id ORDER BY ingest_date)
         AS bad_share_change
FROM shares"""

SOURCE_KIND_MIX_SQL = f"""WITH {SCORED}
SELECT source_id, count(*) AS rows,
       count(*) FILTER (WHERE kind = 'rectangle') / count(*) AS rectangle_share,
       count(*) FILTER (WHERE kind = 'triangle') / count(*) AS triangle_share,
       count(*) FILTER (WHERE kind = 'circle') / count(*) AS circle_share,
       count(*) FILTER (WHERE kind IS NULL OR kind NOT IN ('rectangle', 'triangle', 'circle'))
         / count(*) AS other_share
FROM scored GROUP BY source_id"""

# Jobs whose result these statements give, by job name.
ORACLE_SQL = {
    "record_areas": RECORD_AREAS_SQL,
    "extended_shape_areas": EXTENDED_SHAPE_AREAS_SQL,
    "custom_shape_areas": CUSTOM_SHAPE_AREAS_SQL,
    "total_area": TOTAL_AREA_SQL,
    "strict_total_area": STRICT_TOTAL_AREA_SQL,
    "record_diagnostics": RECORD_DIAGNOSTICS_SQL,
    "tag_classification": TAG_CLASSIFICATION_SQL,
    "dimension_parsing": DIMENSION_PARSING_SQL,
    "field_checks": FIELD_CHECKS_SQL,
    "triangle_areas": TRIANGLE_AREAS_SQL,
    "circle_areas": CIRCLE_AREAS_SQL,
    "rectangle_areas": RECTANGLE_AREAS_SQL,
    "shape_perimeters": SHAPE_PERIMETERS_SQL,
    "area_by_type": AREA_BY_TYPE_SQL,
    "area_by_source": AREA_BY_SOURCE_SQL,
    "daily_area_by_type": DAILY_AREA_BY_TYPE_SQL,
    "area_histogram": AREA_HISTOGRAM_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "orphan_source_records": ORPHAN_SOURCE_RECORDS_SQL,
    "latest_record_areas": LATEST_RECORD_AREAS_SQL,
    "top_largest_shapes": TOP_LARGEST_SHAPES_SQL,
    "record_version_changes": RECORD_VERSION_CHANGES_SQL,
    "source_daily_quality": SOURCE_DAILY_QUALITY_SQL,
    "source_kind_mix": SOURCE_KIND_MIX_SQL,
}
