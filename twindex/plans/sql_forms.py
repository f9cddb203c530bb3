"""SQL statements of what the jobs compute, over the same tables as views.

Each constant states, in plain SQL (DuckDB dialect), the result of one job over a
tables folder whose tables are registered under their names. They are written with
joins and subqueries, independently of the DataFrame plans, so that one form can
check the other. The run instant is 2026-12-31 18:00:00 UTC, so the run date and
the publication end are both 2026-12-31.
"""

def weighted_over(rates: str) -> str:
    return f"""
weighted AS (
    SELECT r.base_iso, r.to_iso, r.date, r.rate, w.weight, r.created_at, r.updated_at
    FROM {rates} r JOIN basket_weights w ON r.base_iso = w.base_iso AND r.to_iso = w.to_iso
)"""


_WEIGHTED = weighted_over("fx_rates")

BASKET_OF_WEIGHTED = """,
basket AS (
    SELECT base_iso, date, sum(rate * weight) AS basket,
           max(created_at) AS created_at, max(updated_at) AS updated_at
    FROM weighted WHERE date IS NOT NULL GROUP BY base_iso, date
),
first_day AS (SELECT base_iso, min(date) AS base_date FROM basket GROUP BY base_iso),
base AS (
    SELECT f.base_iso, f.base_date, b.basket AS base_basket
    FROM first_day f JOIN basket b ON b.base_iso = f.base_iso AND b.date = f.base_date
)"""

_BASKET = _WEIGHTED + BASKET_OF_WEIGHTED

NULL_COUNTS = """
SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'fx_rates' AS table_name, 'base_iso' AS column_name, count(*) FILTER (WHERE base_iso IS NULL) AS failures FROM fx_rates
    UNION ALL SELECT 'fx_rates', 'to_iso', count(*) FILTER (WHERE to_iso IS NULL) FROM fx_rates
    UNION ALL SELECT 'fx_rates', 'date', count(*) FILTER (WHERE date IS NULL) FROM fx_rates
    UNION ALL SELECT 'fx_rates', 'rate', count(*) FILTER (WHERE rate IS NULL) FROM fx_rates
    UNION ALL SELECT 'fx_rates', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM fx_rates
    UNION ALL SELECT 'fx_rates', 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM fx_rates
    UNION ALL SELECT 'basket_weights', 'base_iso', count(*) FILTER (WHERE base_iso IS NULL) FROM basket_weights
    UNION ALL SELECT 'basket_weights', 'to_iso', count(*) FILTER (WHERE to_iso IS NULL) FROM basket_weights
    UNION ALL SELECT 'basket_weights', 'weight', count(*) FILTER (WHERE weight IS NULL) FROM basket_weights
) c
"""

CODES_NOT_ACCEPTED = """
SELECT 'base_iso' AS column_name, base_iso AS value, count(*) AS failures
FROM basket_weights WHERE base_iso IS NOT NULL AND base_iso NOT IN ('EUR') GROUP BY base_iso
UNION ALL
SELECT 'to_iso', to_iso, count(*)
FROM basket_weights
WHERE to_iso IS NOT NULL AND to_iso NOT IN ('GBP', 'USD', 'NZD', 'CAD', 'AUD', 'JPY', 'CNY')
GROUP BY to_iso
"""

WEIGHTS_OUT_OF_RANGE = """
SELECT line_no, weight FROM basket_weights
WHERE weight IS NOT NULL AND (isnan(weight) OR weight < 0 OR weight > 1)
"""

REPEATED_RATE_KEYS = """
SELECT base_iso, to_iso, date, count(*) AS n FROM fx_rates
GROUP BY base_iso, to_iso, date HAVING count(*) > 1
"""

REPEATED_WEIGHT_PAIRS = """
SELECT base_iso, to_iso, count(*) AS n FROM basket_weights
GROUP BY base_iso, to_iso HAVING count(*) > 1
"""

FUTURE_DATED_UPDATES = """
SELECT * FROM rate_updates WHERE date > DATE '2026-12-31'
"""

WEIGHT_TOTALS_OFF_TARGET = """
SELECT group_key, total_weight FROM (
    SELECT base_iso AS group_key, sum(weight) AS total_weight FROM basket_weights GROUP BY base_iso
) t
WHERE total_weight IS NOT NULL AND (isnan(total_weight) OR abs(total_weight - 1.0) > 0.000001)
"""

WEIGHTED_RATES = "WITH" + _WEIGHTED + "\nSELECT * FROM weighted"

DAILY_BASKETS = "WITH" + _WEIGHTED + """
SELECT base_iso, date, sum(rate * weight) AS basket, count(*) AS n_rows
FROM weighted GROUP BY base_iso, date
"""

BASKET_CONTRIBUTIONS = "WITH" + _WEIGHTED + """,
per_code AS (
    SELECT base_iso, date, to_iso, sum(rate * weight) AS contribution
    FROM weighted WHERE date IS NOT NULL GROUP BY base_iso, date, to_iso
),
day AS (
    SELECT base_iso, date, sum(rate * weight) AS basket
    FROM weighted WHERE date IS NOT NULL GROUP BY base_iso, date
)
SELECT c.base_iso, c.date, c.to_iso, c.contribution,
       CASE WHEN d.basket IS NULL OR c.contribution IS NULL OR d.basket = 0 THEN NULL
            ELSE c.contribution / d.basket END AS share
FROM per_code c JOIN day d ON d.base_iso = c.base_iso AND d.date = c.date
"""

BASE_PERIODS = "WITH" + _BASKET + "\nSELECT base_iso, base_date, base_basket FROM base"

REBASED_SERIES = "WITH" + _BASKET + """
SELECT k.base_iso, k.date, (k.basket / b.base_basket) * 100.0 AS rate
FROM basket k JOIN base b ON b.base_iso = k.base_iso
"""

TRADE_WEIGHTED_INDEX = "WITH" + _BASKET + """
SELECT k.base_iso, k.date, (k.basket / b.base_basket) * 100.0 AS rate, k.created_at, k.updated_at
FROM basket k JOIN base b ON b.base_iso = k.base_iso
"""

_CHANGED = """,
watermark AS (
    SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS w FROM published_index
),
changed AS (
    SELECT base_iso, date, max(created_at) AS created_at, max(updated_at) AS updated_at
    FROM weighted
    WHERE date IS NOT NULL AND updated_at > (SELECT w FROM watermark)
    GROUP BY base_iso, date
)"""

CHANGED_INDEX_DATES = "WITH" + _WEIGHTED + _CHANGED + "\nSELECT * FROM changed"

_FRESH_PAIRS_UPSERTED = """,
fresh AS (
    SELECT c.base_iso, c.date, (k.basket / b.base_basket) * 100.0 AS rate, c.created_at, c.updated_at
    FROM changed c
    JOIN basket k ON k.base_iso = c.base_iso AND k.date = c.date
    JOIN base b ON b.base_iso = c.base_iso
)
SELECT p.base_iso, p.date, p.rate, p.created_at, p.updated_at FROM published_index p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.base_iso = p.base_iso AND f.date = p.date)
UNION ALL
SELECT * FROM fresh
"""

INCREMENTALLY_UPDATED_INDEX = "WITH" + _BASKET + _CHANGED + _FRESH_PAIRS_UPSERTED

INDEX_CHANGE_DRIVERS = "WITH" + _BASKET + """,
per_code AS (
    SELECT base_iso, date, to_iso, coalesce(sum(rate * weight), 0) AS contribution
    FROM weighted WHERE date IS NOT NULL GROUP BY base_iso, date, to_iso
),
month_end AS (
    SELECT base_iso, CAST(date_trunc('month', date) AS DATE) AS month, max(date) AS end_date
    FROM basket GROUP BY ALL
),
span AS (
    SELECT m.base_iso, m.month, m.end_date, b.base_basket,
           coalesce((SELECT max(k.date) FROM basket k WHERE k.base_iso = m.base_iso AND k.date < m.month), b.base_date)
               AS start_date
    FROM month_end m JOIN base b ON b.base_iso = m.base_iso
),
code AS (
    SELECT DISTINCT s.base_iso, s.month, c.to_iso
    FROM span s JOIN per_code c ON c.base_iso = s.base_iso AND (c.date = s.start_date OR c.date = s.end_date)
)
SELECT s.base_iso, s.month, x.to_iso, s.start_date, s.end_date,
       (coalesce(e.contribution, 0) - coalesce(b.contribution, 0)) / s.base_basket * 100.0 AS points
FROM span s JOIN code x ON x.base_iso = s.base_iso AND x.month = s.month
LEFT JOIN per_code e ON e.base_iso = s.base_iso AND e.date = s.end_date AND e.to_iso = x.to_iso
LEFT JOIN per_code b ON b.base_iso = s.base_iso AND b.date = s.start_date AND b.to_iso = x.to_iso
"""

INCOMPLETE_BASKETS = "WITH" + _WEIGHTED + """,
present AS (SELECT DISTINCT base_iso, date, to_iso FROM weighted WHERE date IS NOT NULL),
days AS (SELECT DISTINCT base_iso, date FROM present),
expected AS (
    SELECT DISTINCT base_iso, to_iso FROM basket_weights WHERE base_iso IS NOT NULL AND to_iso IS NOT NULL
),
missing AS (
    SELECT d.base_iso, d.date, e.to_iso FROM days d JOIN expected e ON e.base_iso = d.base_iso
    WHERE NOT EXISTS (
        SELECT 1 FROM present p WHERE p.base_iso = d.base_iso AND p.date = d.date AND p.to_iso = e.to_iso
    )
),
missing_lists AS (
    SELECT base_iso, date, list_sort(list(to_iso)) AS missing FROM missing GROUP BY base_iso, date
),
n_expected AS (SELECT base_iso, count(*) AS n FROM expected GROUP BY base_iso),
n_present AS (SELECT base_iso, date, count(*) AS n FROM present GROUP BY base_iso, date)
SELECT m.base_iso, m.date, CAST(e.n AS INTEGER) AS n_expected, CAST(p.n AS INTEGER) AS n_present, m.missing
FROM missing_lists m
JOIN n_expected e ON e.base_iso = m.base_iso
JOIN n_present p ON p.base_iso = m.base_iso AND p.date = m.date
"""

INDEX_DRIFT = "WITH" + _BASKET + """,
rebuilt AS (
    SELECT k.base_iso, k.date, (k.basket / b.base_basket) * 100.0 AS rate
    FROM basket k JOIN base b ON b.base_iso = k.base_iso
),
both_sides AS (
    SELECT coalesce(p.base_iso, r.base_iso) AS base_iso, coalesce(p.date, r.date) AS date,
           p.rate AS published, r.rate AS rebuilt,
           p.base_iso IS NOT NULL AS has_p, r.base_iso IS NOT NULL AS has_r
    FROM published_index p FULL OUTER JOIN rebuilt r ON p.base_iso = r.base_iso AND p.date = r.date
),
compared AS (
    SELECT *,
        CASE
            WHEN NOT has_p THEN 'missing'
            WHEN NOT has_r THEN 'stale'
            WHEN (published IS NULL OR isnan(published)) <> (rebuilt IS NULL OR isnan(rebuilt)) THEN 'differs'
            WHEN published IS NOT NULL AND NOT isnan(published) AND rebuilt IS NOT NULL AND NOT isnan(rebuilt)
                 AND abs(published - rebuilt) > 1e-9 * abs(rebuilt) THEN 'differs'
        END AS status
    FROM both_sides
)
SELECT base_iso, date, published, rebuilt, status FROM compared WHERE status IS NOT NULL
"""

LATEST_PER_BASE = """
SELECT base_iso, date, rate FROM published_index
QUALIFY row_number() OVER (PARTITION BY base_iso ORDER BY date DESC) = 1
"""

LATEST_LOOKUP = """
SELECT base_iso, date, rate FROM published_index WHERE base_iso = 'EUR' ORDER BY date DESC LIMIT 1
"""

POINT_LOOKUP = """
SELECT base_iso, date, rate FROM published_index WHERE base_iso = 'EUR' AND date = DATE '2026-06-15' LIMIT 1
"""

RANGE_LOOKUP = """
SELECT base_iso, date, rate FROM published_index
WHERE base_iso = 'EUR' AND date BETWEEN DATE '2026-11-02' AND DATE '2026-12-31'
ORDER BY date LIMIT 20
"""

_VALIDATED = """
validated AS (
    SELECT request_id,
        CASE
            WHEN latest THEN 'latest'
            WHEN coalesce(row_limit, 100) NOT BETWEEN 1 AND 1000 THEN 'error'
            WHEN at_date IS NOT NULL AND (start_date IS NOT NULL OR end_date IS NOT NULL) THEN 'error'
            WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN 'range'
            WHEN start_date IS NOT NULL OR end_date IS NOT NULL THEN 'error'
            WHEN at_date IS NOT NULL THEN 'point'
            ELSE 'error'
        END AS mode,
        CAST(CASE
            WHEN latest THEN 200
            WHEN coalesce(row_limit, 100) NOT BETWEEN 1 AND 1000 THEN 422
            WHEN at_date IS NOT NULL AND (start_date IS NOT NULL OR end_date IS NOT NULL) THEN 400
            WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN 200
            WHEN start_date IS NOT NULL OR end_date IS NOT NULL THEN 400
            WHEN at_date IS NOT NULL THEN 200
            ELSE 400
        END AS INTEGER) AS status,
        CASE
            WHEN latest THEN NULL
            WHEN coalesce(row_limit, 100) NOT BETWEEN 1 AND 1000 THEN NULL
            WHEN at_date IS NOT NULL AND (start_date IS NOT NULL OR end_date IS NOT NULL)
                THEN 'date cannot be combined with start or end'
            WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN NULL
            WHEN start_date IS NOT NULL OR end_date IS NOT NULL THEN 'start and end must be provided together'
            WHEN at_date IS NOT NULL THEN NULL
            ELSE 'invalid parameters'
        END AS detail,
        coalesce(base_iso, 'EUR') AS base_iso,
        CAST(coalesce(row_limit, 100) AS INTEGER) AS row_limit,
        at_date, start_date, end_date
    FROM lookup_requests
)"""

VALIDATED_REQUESTS = "WITH" + _VALIDATED + """
SELECT request_id, mode, status, detail, base_iso, row_limit FROM validated
"""

ANSWERED_REQUESTS = "WITH" + _VALIDATED + """,
latest_rows AS (
    SELECT base_iso, date, rate FROM published_index
    QUALIFY row_number() OVER (PARTITION BY base_iso ORDER BY date DESC) = 1
),
ranged AS (
    SELECT v.request_id, p.base_iso, p.date, p.rate,
           row_number() OVER (PARTITION BY v.request_id ORDER BY p.date) AS k, v.row_limit
    FROM validated v JOIN published_index p
      ON p.base_iso = v.base_iso AND p.date BETWEEN v.start_date AND v.end_date
    WHERE v.mode = 'range'
)
SELECT v.request_id, l.base_iso, l.date, l.rate
FROM validated v JOIN latest_rows l ON l.base_iso = v.base_iso WHERE v.mode = 'latest'
UNION ALL
SELECT v.request_id, p.base_iso, p.date, p.rate
FROM validated v JOIN published_index p ON p.base_iso = v.base_iso AND p.date = v.at_date
WHERE v.mode = 'point'
UNION ALL
SELECT request_id, base_iso, date, rate FROM ranged WHERE k <= row_limit
"""

BASKET_CURRENCY_LISTS = """
SELECT base_iso, string_agg(to_iso, ',' ORDER BY first_line) AS symbols, CAST(count(*) AS INTEGER) AS n_symbols
FROM (
    SELECT base_iso, to_iso, min(line_no) AS first_line FROM basket_weights
    WHERE base_iso IS NOT NULL AND to_iso IS NOT NULL AND to_iso <> ''
    GROUP BY base_iso, to_iso
) t
GROUP BY base_iso
"""

_WINDOW = """
window_start AS (SELECT coalesce(max(date) + 1, DATE '2026-01-02') AS s FROM fx_rates),
window_days AS (
    SELECT CAST(d AS DATE) AS request_date
    FROM window_start, unnest(generate_series(CAST(s AS TIMESTAMP), TIMESTAMP '2026-12-31', INTERVAL 1 DAY)) AS t(d)
)"""

LOAD_WINDOW_DAYS = "WITH" + _WINDOW + "\nSELECT request_date FROM window_days"

PLANNED_REQUESTS = "WITH" + _WINDOW + """,
lists AS (""" + BASKET_CURRENCY_LISTS + """)
SELECT l.base_iso, d.request_date, l.symbols FROM lists l CROSS JOIN window_days d
"""

STAGING_ROWS_AFTER_WATERMARK = """
SELECT * FROM rate_updates
WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM fx_rates)
"""

PUBLISHED_RATES_FULL = "SELECT base_iso, to_iso, date, rate, created_at, updated_at FROM fx_rates"

FIRST_LOAD_ROWS = "SELECT base_iso, to_iso, date, rate, created_at, updated_at FROM rate_updates"

PUBLISHED_WEIGHTS = "SELECT base_iso, to_iso, weight FROM basket_weights"


def _upsert(incoming: str) -> str:
    return f"""
WITH incoming AS ({incoming}),
keyed AS (
    SELECT * FROM incoming WHERE base_iso IS NOT NULL AND to_iso IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY base_iso, to_iso, date
        ORDER BY updated_at DESC NULLS LAST, rate DESC NULLS LAST, created_at DESC NULLS LAST
    ) = 1
),
unkeyed AS (
    SELECT * FROM incoming WHERE base_iso IS NULL OR to_iso IS NULL OR date IS NULL
)
SELECT base_iso, to_iso, date, rate, created_at, updated_at FROM fx_rates t
WHERE NOT EXISTS (
    SELECT 1 FROM keyed k WHERE k.base_iso = t.base_iso AND k.to_iso = t.to_iso AND k.date = t.date
)
UNION ALL SELECT base_iso, to_iso, date, rate, created_at, updated_at FROM keyed
UNION ALL SELECT base_iso, to_iso, date, rate, created_at, updated_at FROM unkeyed
"""


UPSERTED_RATES = _upsert("SELECT * FROM rate_updates")

PUBLISHED_RATES_INCREMENTAL = _upsert(STAGING_ROWS_AFTER_WATERMARK)

REPLAYED_INDEX = "WITH" + _WEIGHTED + """,
rows AS (SELECT * FROM weighted WHERE date IS NOT NULL AND updated_at IS NOT NULL),
pairs AS (SELECT base_iso, date, max(updated_at) AS u FROM rows GROUP BY base_iso, date),
pair_values AS (
    SELECT p.base_iso, p.date, p.u, sum(r.rate * r.weight) AS basket,
           max(r.created_at) FILTER (WHERE r.updated_at = p.u) AS created_at
    FROM pairs p JOIN rows r ON r.base_iso = p.base_iso AND r.date = p.date AND r.updated_at <= p.u
    GROUP BY p.base_iso, p.date, p.u
),
loads AS (SELECT DISTINCT base_iso, u AS t FROM pairs),
base_dates AS (
    SELECT l.base_iso, l.t, min(r.date) AS d0
    FROM loads l JOIN rows r ON r.base_iso = l.base_iso AND r.updated_at <= l.t
    GROUP BY l.base_iso, l.t
),
base_values AS (
    SELECT b.base_iso, b.t, sum(r.rate * r.weight) AS base_basket
    FROM base_dates b JOIN rows r ON r.base_iso = b.base_iso AND r.date = b.d0 AND r.updated_at <= b.t
    GROUP BY b.base_iso, b.t
)
SELECT v.base_iso, v.date, (v.basket / b.base_basket) * 100.0 AS rate, v.created_at, v.u AS updated_at
FROM pair_values v JOIN base_values b ON b.base_iso = v.base_iso AND b.t = v.u
"""


def _count_of(statement: str) -> str:
    return f"(SELECT count(*) FROM ({statement}) q)"


_NULL_CHECKS = "\n".join(
    f"    UNION ALL SELECT 'not_null.{table}.{col}', count(*) FILTER (WHERE {col} IS NULL) FROM {table}"
    for table, cols in (
        ("fx_rates", ("base_iso", "to_iso", "date", "rate", "created_at", "updated_at")),
        ("basket_weights", ("base_iso", "to_iso", "weight")),
    )
    for col in cols
)

CHECK_REPORT = f"""
WITH counts(unique_id, failures) AS (
    SELECT 'unique_key.fx_rates', {_count_of(REPEATED_RATE_KEYS)}
{_NULL_CHECKS}
    UNION ALL SELECT 'no_future_dates.fx_rates.date', count(*) FILTER (WHERE date > DATE '2026-12-31') FROM fx_rates
    UNION ALL SELECT 'accepted_values.basket_weights.base_iso',
        (SELECT count(DISTINCT value) FROM ({CODES_NOT_ACCEPTED}) v WHERE column_name = 'base_iso')
    UNION ALL SELECT 'accepted_values.basket_weights.to_iso',
        (SELECT count(DISTINCT value) FROM ({CODES_NOT_ACCEPTED}) v WHERE column_name = 'to_iso')
    UNION ALL SELECT 'accepted_range.basket_weights.weight', {_count_of(WEIGHTS_OUT_OF_RANGE)}
    UNION ALL SELECT 'unique_key.basket_weights', {_count_of(REPEATED_WEIGHT_PAIRS)}
    UNION ALL SELECT 'weights_sum.basket_weights', {_count_of(WEIGHT_TOTALS_OFF_TARGET)}
)
SELECT unique_id,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       failures,
       CASE WHEN failures = 0 THEN NULL
            ELSE 'Got ' || CAST(failures AS VARCHAR) || ' results, configured to fail if != 0' END AS message
FROM counts
"""


# Landed responses, each payload_id once, with the first failing reason (NULL when
# valid), and the quoted entries of every response whose rates are an object.
def classified_over(landed: str) -> str:
    return _CLASSIFIED.replace("FROM rate_payloads", f"FROM {landed}")


_CLASSIFIED = r"""
landed AS (
    SELECT * FROM rate_payloads QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) = 1
),
parsable AS (
    SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS doc FROM landed
),
shaped AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object FROM parsable
),
fields AS (
    SELECT *,
        json_type(doc, '$.base') AS base_type,
        CASE WHEN json_type(doc, '$.date') = 'VARCHAR' THEN json_extract_string(doc, '$.date') END AS date_text,
        json_type(doc, '$.rates') AS rates_type
    FROM shaped
),
entries AS (
    SELECT payload_id, e['key'] AS to_iso, e['value'] AS v FROM (
        SELECT payload_id,
               unnest(map_entries(json_transform(json_extract(doc, '$.rates'), '"MAP(VARCHAR, JSON)"'))) AS e
        FROM fields WHERE is_object AND rates_type = 'OBJECT'
    ) m
),
typed_entries AS (
    SELECT payload_id, to_iso,
        CASE WHEN v IS NULL THEN false
             WHEN json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN true
             WHEN json_type(v) = 'VARCHAR' THEN regexp_full_match(json_extract_string(v, '$'),
                 '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             ELSE false END AS ok,
        TRY_CAST(json_extract_string(v, '$') AS DOUBLE) AS rate
    FROM entries
),
bad_entries AS (SELECT DISTINCT payload_id FROM typed_entries WHERE NOT ok),
classified AS (
    SELECT f.*,
        CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
             WHEN NOT is_object THEN 'unparsable'
             WHEN base_type IS DISTINCT FROM 'VARCHAR'
               OR NOT coalesce(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
               OR try_strptime(date_text, '%Y-%m-%d') IS NULL
               OR rates_type IS DISTINCT FROM 'OBJECT' THEN 'missing_field'
             WHEN payload_id IN (SELECT payload_id FROM bad_entries) THEN 'bad_rate'
        END AS reason
    FROM fields f
),
parsed AS (
    SELECT c.payload_id, c.request_base, c.request_date, c.fetched_at,
           json_extract_string(c.doc, '$.base') AS base_iso, t.to_iso,
           CAST(c.date_text AS DATE) AS date, t.rate
    FROM classified c JOIN typed_entries t ON t.payload_id = c.payload_id
    WHERE c.reason IS NULL
),
last_wins AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (
        PARTITION BY base_iso, to_iso, date ORDER BY fetched_at DESC, request_date DESC, payload_id DESC
    ) = 1
)"""

QUARANTINED_PAYLOADS = "WITH" + _CLASSIFIED + "\nSELECT payload_id, reason FROM classified WHERE reason IS NOT NULL"

PARSED_PAYLOADS = "WITH" + _CLASSIFIED + """
SELECT payload_id, request_base, request_date, fetched_at, base_iso, to_iso, date, rate FROM parsed"""

LAST_WINS_RATES = "WITH" + _CLASSIFIED + "\nSELECT base_iso, to_iso, date, rate, payload_id FROM last_wins"

LOAD_COUNTS = "WITH" + _CLASSIFIED + """
SELECT (SELECT count(*) FROM last_wins) AS loaded_rows,
       (SELECT count(*) FROM classified WHERE reason IS NULL) AS valid_payloads,
       (SELECT count(*) FROM classified WHERE reason IS NOT NULL) AS quarantined"""

RETRY_LIST = "WITH" + _CLASSIFIED + """
SELECT request_base, request_date, count(*) AS attempts, max(fetched_at) AS last_fetched_at,
       arg_max(reason, (fetched_at, payload_id)) AS last_reason
FROM classified
GROUP BY request_base, request_date
HAVING count(*) FILTER (WHERE reason IS NULL) = 0"""

QUARANTINING_LOAD = _upsert("WITH" + _CLASSIFIED + """
SELECT base_iso, to_iso, date, rate,
       TIMESTAMPTZ '2026-12-31 18:00:00+00' AS created_at, TIMESTAMPTZ '2026-12-31 18:00:00+00' AS updated_at
FROM last_wins""")

# The daily run: the staging rates after the quarantining load are published as
# they are, and the stored index is updated incrementally over them.
DAILY_INDEX = (
    "WITH staged AS (" + QUARANTINING_LOAD + "),"
    + weighted_over("staged") + BASKET_OF_WEIGHTED + _CHANGED + _FRESH_PAIRS_UPSERTED
)

# The updates without rows that break a check of stored rates, merged, and the index updated from them.
CHECKED_INDEX = (
    "WITH checked AS (" + _upsert("""
    SELECT * FROM rate_updates
    WHERE base_iso IS NOT NULL AND to_iso IS NOT NULL AND date <= DATE '2026-12-31'
      AND rate IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL""") + "),"
    + weighted_over("checked") + BASKET_OF_WEIGHTED + _CHANGED + _FRESH_PAIRS_UPSERTED
)


def linked_over(rates: str, later_weight: str = "weight") -> str:
    """The index linked from day to day, over the used rates named; ``later_weight`` is the weight
    of a currency in a change that ends on the day ``date``."""
    return f"""
weights AS (
    SELECT base_iso, to_iso, sum(weight) AS weight, count(*) OVER (PARTITION BY base_iso) AS n FROM basket_weights
    WHERE weight > 0 AND weight <= 1 AND base_iso IS NOT NULL AND to_iso IS NOT NULL GROUP BY base_iso, to_iso
),
quotes AS (SELECT r.*, w.weight, w.n FROM {rates} r JOIN weights w ON w.base_iso = r.base_iso AND w.to_iso = r.to_iso),
days AS (
    SELECT *, row_number() OVER (PARTITION BY base_iso ORDER BY date) AS k FROM (SELECT DISTINCT base_iso, date FROM quotes) d
),
levels AS (
    SELECT d.base_iso, d.date, d.k, q.to_iso, q.weight, q.n, q.rate, q.date AS quoted
    FROM days d JOIN quotes q ON q.base_iso = d.base_iso AND q.date BETWEEN d.date - 7 AND d.date
    QUALIFY row_number() OVER (PARTITION BY d.base_iso, d.date, q.to_iso ORDER BY q.date DESC) = 1
),
changes AS (
    SELECT l.base_iso, l.k, sum(l.rate * l.{later_weight}) / sum(p.rate * l.{later_weight}) AS change
    FROM levels l JOIN levels p ON p.base_iso = l.base_iso AND p.to_iso = l.to_iso AND p.k = l.k - 1 GROUP BY l.base_iso, l.k
),
carried AS (SELECT base_iso, k, CAST(count(*) FILTER (WHERE quoted < date) AS INTEGER) AS n_carried FROM levels GROUP BY base_iso, k),
linked AS (
    SELECT d.base_iso, d.date, 100 * product(coalesce(c.change, 1)) OVER (PARTITION BY d.base_iso ORDER BY d.k) AS rate, x.n_carried
    FROM days d JOIN carried x ON x.base_iso = d.base_iso AND x.k = d.k
    LEFT JOIN changes c ON c.base_iso = d.base_iso AND c.k = d.k
)"""


_USED_RATES = """
used AS (
    SELECT base_iso, to_iso, date, rate FROM fx_rates
    WHERE base_iso IS NOT NULL AND to_iso IS NOT NULL AND date IS NOT NULL AND isfinite(rate) AND rate > 0
    QUALIFY row_number() OVER (PARTITION BY base_iso, to_iso, date ORDER BY updated_at DESC NULLS LAST, rate DESC) = 1
),"""

LINKED_INDEX = "WITH" + _USED_RATES + linked_over("used") + " SELECT base_iso, date, rate, n_carried FROM linked"

LINKED_INDEX_FROM_DOLLARS = "WITH" + _USED_RATES + """
others AS (SELECT base_iso AS code, date, rate AS price FROM used WHERE to_iso = 'USD' AND base_iso <> 'USD'),
prices AS (SELECT * FROM others UNION ALL SELECT DISTINCT 'USD', date, 1.0 FROM others),
crossed AS (
    SELECT b.code AS base_iso, q.code AS to_iso, b.date, b.price / q.price AS rate
    FROM prices b JOIN prices q ON q.date = b.date AND q.code <> b.code
    WHERE (b.code, q.code) IN (SELECT (base_iso, to_iso) FROM basket_weights)
),""" + linked_over("crossed") + " SELECT base_iso, date, rate, n_carried FROM linked"

INDEX_REVISIONS = "WITH" + _CLASSIFIED + """,
first_wins AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (
        PARTITION BY base_iso, to_iso, date ORDER BY fetched_at, request_date, payload_id
    ) = 1
),
both_answers AS (
    SELECT l.base_iso, l.to_iso, l.date, f.rate AS early, l.rate AS late, w.weight
    FROM last_wins l JOIN first_wins f ON f.base_iso = l.base_iso AND f.to_iso = l.to_iso AND f.date = l.date
    JOIN basket_weights w ON w.base_iso = l.base_iso AND w.to_iso = l.to_iso
),
baskets AS (
    SELECT base_iso, date, sum(early * weight) AS early, sum(late * weight) AS late,
           CAST(count(DISTINCT to_iso) FILTER (WHERE early <> late) AS INTEGER) AS n_revised
    FROM both_answers GROUP BY base_iso, date
)
SELECT b.base_iso, b.date, b.early / z.early * 100.0 AS first_rate, b.late / z.late * 100.0 AS latest_rate, b.n_revised
FROM baskets b JOIN baskets z ON z.base_iso = b.base_iso AND z.date = (SELECT min(date) FROM baskets m WHERE m.base_iso = b.base_iso)
"""
