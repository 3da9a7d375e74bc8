"""Shared pieces of the reference SQL (DuckDB dialect) that state what the jobs return.

The jobs themselves are DataFrame code; these SQL texts restate their results
over the landing tables registered as views under their own names
(``stage_files``, ``customer_lines``, ``order_lines``, ``load_requests``,
``task_runs``) and serve as independent checks in the tests.  Each query's
full text is a module constant beside its job, assembled from these common
table expressions.
"""

from __future__ import annotations

from wharfline.schemas import CUSTOMER, DATE, DIGIT, KEY, MONEY, ORDER, CHAR1, Entity

NUMBER_RE = r"^\s*([+-]?)([0-9]+)(?:\.([0-9]+))?\s*$"


def number_sql(col: str) -> str:
    """Whole-number value of numeric text, rounded half away from zero, as DECIMAL(38,0)."""
    pat = NUMBER_RE
    mag = (
        f"(TRY_CAST(regexp_extract({col}, '{pat}', 2) AS DECIMAL(38,0)) + "
        f"CASE WHEN substr(regexp_extract({col}, '{pat}', 3), 1, 1) >= '5' THEN 1 ELSE 0 END)"
    )
    return (
        f"(CASE WHEN regexp_matches({col}, '{pat}') THEN TRY_CAST("
        f"CASE WHEN regexp_extract({col}, '{pat}', 1) = '-' THEN -{mag} ELSE {mag} END AS DECIMAL(38,0)) END)"
    )


def typed_sql(col: str, kind: str) -> str:
    if kind == KEY:
        return f"TRY_CAST({number_sql(col)} AS BIGINT)"
    if kind == MONEY:
        return number_sql(col)
    if kind == DIGIT:
        n = number_sql(col)
        return f"(CASE WHEN {n} BETWEEN -9 AND 9 THEN CAST({n} AS DECIMAL(1,0)) END)"
    if kind == DATE:
        return f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({col} AS DATE) END)"
    return col


def valid_sql(col: str, kind: str) -> str:
    if kind == CHAR1:
        return f"({col} IS NULL OR length({col}) <= 1)"
    if kind in (KEY, MONEY, DIGIT, DATE):
        return f"({col} IS NULL OR {typed_sql(col, kind)} IS NOT NULL)"
    return "TRUE"


def cycle_sql(ts: str) -> str:
    """Load cycle of an instant: UTC+7 wall time truncated to the minute, plus one minute."""
    return f"(date_trunc('minute', ({ts} AT TIME ZONE 'UTC') + INTERVAL 7 HOUR) + INTERVAL 1 MINUTE)"


DATA_FILES_CTE = f"""
data_files AS (
  SELECT *,
         CASE WHEN starts_with(file_name, 'customer/') THEN 'customer' ELSE 'order' END AS entity,
         {cycle_sql('modified_ts')} AS load_ts
  FROM stage_files
  WHERE (starts_with(file_name, 'customer/') OR starts_with(file_name, 'order/'))
    AND (suffix(file_name, '.csv') OR suffix(file_name, '.csv.gz') OR suffix(file_name, '.csv.zst'))
    AND NOT starts_with(string_split(file_name, '/')[-1], '_')
    AND NOT starts_with(string_split(file_name, '/')[-1], '.')
)"""


def typed_cte(entity: Entity) -> str:
    """<entity>_typed: records of data files with typed fields, validity, file name and cycle."""
    lines = f"{entity.name}_lines"
    typed = ",\n         ".join(f"{typed_sql('l.' + n, k)} AS {n}" for n, k in entity.fields)
    texts = ",\n         ".join(f"l.{n} AS {n}_text" for n in entity.field_names)
    valid = " AND ".join(valid_sql("l." + n, k) for n, k in entity.fields)
    return f"""
{entity.name}_typed AS (
  SELECT l.file_id, l.record_no, l.extra_fields, d.file_name, d.modified_ts, d.load_ts,
         {typed},
         {texts},
         ({valid}) AS valid
  FROM {lines} l JOIN data_files d ON l.file_id = d.file_id AND d.entity = '{entity.name}'
)"""


def raw_cte(entity: Entity) -> str:
    """<entity>_raw: regular raw rows, with file_id and a NULL request_id."""
    cols = ", ".join(entity.field_names)
    return f"""
{entity.name}_raw AS (
  SELECT {cols}, load_ts, record_no AS load_row_number, file_name AS load_file_name,
         file_id, CAST(NULL AS BIGINT) AS request_id
  FROM {entity.name}_typed WHERE valid
)"""


RESOLVED_CTE = f"""
resolved AS (
  SELECT r.*, b.file_id, {cycle_sql('r.requested_ts')} AS reload_ts
  FROM load_requests r
  LEFT JOIN (
    SELECT r2.request_id, arg_max(d.file_id, d.modified_ts) AS file_id
    FROM load_requests r2 JOIN data_files d
      ON d.file_name = r2.file_name AND d.entity = r2.entity AND d.modified_ts <= r2.requested_ts
    GROUP BY r2.request_id
  ) b USING (request_id)
)"""


def reload_cte(entity: Entity) -> str:
    """<entity>_reload: raw rows appended by forced reload requests."""
    cols = ", ".join(f"t.{n}" for n in entity.field_names)
    return f"""
{entity.name}_reload AS (
  SELECT {cols}, r.reload_ts AS load_ts, t.record_no AS load_row_number, t.file_name AS load_file_name,
         t.file_id, r.request_id
  FROM resolved r JOIN {entity.name}_typed t ON t.file_id = r.file_id
  WHERE r.entity = '{entity.name}' AND r.force AND t.valid
)"""


def history_cte(entity: Entity, where: str = "TRUE") -> str:
    return f"""
{entity.name}_history AS (
  SELECT * FROM (SELECT * FROM {entity.name}_raw UNION ALL SELECT * FROM {entity.name}_reload) WHERE {where}
)"""


def clean_cte(entity: Entity, source: str | None = None) -> str:
    """<entity>_winners (latest row per cycle and key) and <entity>_clean (final clean table, ids included)."""
    src = source or f"{entity.name}_history"
    key = entity.key
    return f"""
{entity.name}_winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_ts, {key}
                                 ORDER BY load_file_name DESC, load_row_number DESC, request_id DESC NULLS LAST) AS rn
    FROM {src}) WHERE rn = 1
),
{entity.name}_final AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, min(load_ts) OVER (PARTITION BY {key}) AS first_ts,
           row_number() OVER (PARTITION BY {key}
                              ORDER BY load_ts DESC, load_file_name DESC, load_row_number DESC,
                                       request_id DESC NULLS LAST) AS rn
    FROM {entity.name}_winners WHERE {key} IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT *, load_ts AS first_ts FROM {entity.name}_winners WHERE {key} IS NULL
),
{entity.name}_clean AS (
  SELECT row_number() OVER (ORDER BY first_ts, {key} NULLS LAST, load_file_name, load_row_number,
                                     request_id NULLS FIRST) AS {entity.id_col}, *
  FROM {entity.name}_final
)"""


def landing_ctes(*entities: Entity, reloads: bool = True, clean: bool = False, history_where: str = "TRUE") -> str:
    parts = [DATA_FILES_CTE]
    for e in entities:
        parts.append(typed_cte(e))
        parts.append(raw_cte(e))
    if reloads:
        parts.append(RESOLVED_CTE)
        for e in entities:
            parts.append(reload_cte(e))
            parts.append(history_cte(e, history_where))
    if clean:
        for e in entities:
            parts.append(clean_cte(e, None if reloads else f"{e.name}_raw"))
    return "WITH " + ",".join(parts)


STAR_CTES = """
dim_date AS (
  SELECT row_number() OVER (ORDER BY first_ts, order_date) AS date_sg_key, order_date,
         year(order_date) AS order_year, quarter(order_date) AS order_quarter, month(order_date) AS order_month,
         weekofyear(order_date) AS order_week, dayofmonth(order_date) AS order_day
  FROM (SELECT order_date, min(load_ts) AS first_ts FROM order_winners WHERE order_date IS NOT NULL GROUP BY 1)
),
dim_priority AS (
  SELECT row_number() OVER (ORDER BY first_ts, order_priority) AS priority_sg_key, order_priority
  FROM (SELECT order_priority, min(load_ts) AS first_ts FROM order_winners WHERE order_priority IS NOT NULL GROUP BY 1)
),
dim_mkt AS (
  SELECT row_number() OVER (ORDER BY first_ts, mkt_segment) AS mkt_sg_key, mkt_segment
  FROM (SELECT mkt_segment, min(load_ts) AS first_ts FROM customer_winners WHERE mkt_segment IS NOT NULL GROUP BY 1)
),
dim_customer AS (
  SELECT c_id AS cust_sg_key, cust_key, name, address, phone FROM customer_clean
),
fact_order AS (
  SELECT row_number() OVER (ORDER BY o.o_id) AS order_sg_key, o.order_key, dc.cust_sg_key, dd.date_sg_key,
         dp.priority_sg_key, o.total_price, dm.mkt_sg_key
  FROM order_clean o
  LEFT JOIN dim_customer dc ON dc.cust_key = o.cust_key
  LEFT JOIN customer_clean cc ON cc.cust_key = o.cust_key
  LEFT JOIN dim_date dd ON dd.order_date = o.order_date
  LEFT JOIN dim_priority dp ON dp.order_priority = o.order_priority
  LEFT JOIN dim_mkt dm ON dm.mkt_segment = cc.mkt_segment
  WHERE o.order_key IS NOT NULL
)"""

__all__ = ["CUSTOMER", "ORDER", "landing_ctes", "STAR_CTES", "number_sql", "typed_sql", "valid_sql", "cycle_sql"]
