"""DuckDB reference SQL for the named filing queries, written for readability over performance."""

from bursalens.filings.charts import PAIR_PLOT_RATIOS
from bursalens.filings.indicators import INDICATORS, RATIOS
from bursalens.filings.measures import (
    CASH_CHANGE,
    FINANCING,
    FLOWS,
    INVESTING,
    MEASURES,
    OPERATING,
    PRETAX,
    REVENUE,
)
from bursalens.filings.reports import CORRELATED_RATIOS

_MEASURES, _RATIOS, _INDICATORS = (
    ", ".join(columns) for columns in (MEASURES, RATIOS, INDICATORS)
)


def _parse_number_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    return f"""(SELECT filing_id, IsProfitable, unnest({list(columns)}) AS name,
                       unnest([{", ".join(columns)}]) AS value FROM filings)"""


FILINGS = rf"""
objects AS (
    SELECT filing_id, ingested_at, try_cast(filing_json AS JSON) AS doc FROM xbrl_filings
    WHERE json_type(try_cast(filing_json AS JSON)) = 'OBJECT'),
typed AS (
    SELECT *, doc->>'EntityCode' AS EntityCode, doc->>'EntityName' AS EntityName,
           doc->>'Sector' AS Sector, doc->>'CurrentPeriodEndDate' AS period_text,
           {", ".join(_parse_number_sql(f"(doc->>'{name}')") + f" AS {name}" for name in MEASURES)}
    FROM objects WHERE list_has_any(json_keys(doc), {list(MEASURES)})),
filled AS (
    SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)}) FROM typed),
filings AS (
    SELECT *, {OPERATING} + {INVESTING} + {FINANCING} AS TotalNetCashFlow,
           {PRETAX} / nullif({REVENUE} + 1e-9, 0) AS ProfitMargin,
           {OPERATING} / nullif({REVENUE} + 1e-9, 0) AS OperatingCashFlowRatio,
           {FINANCING} / nullif(TotalNetCashFlow + 1e-9, 0) AS FinancingDependenceRatio,
           {INVESTING} / nullif({OPERATING} + 1e-9, 0) AS InvestingToOperatingRatio,
           (GeneralAndAdministrativeExpenses + OtherOperatingExpenses) / nullif({REVENUE} + 1e-9, 0)
               AS OperatingExpenseRatio,
           CommissionIncome - CommissionExpenses AS NetCommission,
           Cash / nullif(Assets + 1e-9, 0) AS CashToAssetRatio,
           if({PRETAX} > 0, 'Untung', 'Rugi') AS IsProfitable
    FROM filled)"""

CURRENT_FILINGS = rf"""{FILINGS},
keyed AS (
    SELECT *, upper(EntityCode) AS entity_code, try_cast(period_text AS DATE) AS period_end
    FROM filings WHERE EntityCode <> '' AND regexp_full_match(period_text, '\d{{4}}-\d\d-\d\d')),
latest AS (
    SELECT *, count(*) OVER w AS versions FROM keyed WHERE period_end IS NOT NULL
    WINDOW w AS (PARTITION BY entity_code, period_end)
    QUALIFY row_number() OVER (w ORDER BY ingested_at DESC, filing_id DESC) = 1)"""

_ENRICHED = f"EntityCode, EntityName, {_MEASURES}, {_INDICATORS}"
ENRICHED_FILINGS = f"WITH {FILINGS} SELECT {_ENRICHED} FROM filings"
ENRICHED_FILINGS_WITH_ID = f"WITH {FILINGS} SELECT filing_id, {_ENRICHED} FROM filings"
FILING_INDICATORS = f"WITH {FILINGS} SELECT filing_id, {_INDICATORS} FROM filings"
TYPED_FILINGS = (
    f"WITH {FILINGS} SELECT filing_id, EntityCode, EntityName, {_MEASURES} FROM typed"
)
PREVIEW = f"{TYPED_FILINGS} ORDER BY filing_id LIMIT 10"

LATEST_FILINGS = f"""WITH {CURRENT_FILINGS}
SELECT entity_code, period_end, filing_id, versions, {_INDICATORS} FROM latest"""

SCHEMA_REPORT = f"""WITH {FILINGS}
SELECT 'raw' AS stage, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS field_type,
       count(*) AS row_count
FROM (SELECT key, json_type(doc->key) AS type
      FROM (SELECT doc, unnest(json_keys(doc)) AS key FROM objects))
GROUP BY ALL
UNION ALL
SELECT 'clean', unnest(['EntityCode', 'EntityName']), 'string', count(*) FROM typed
UNION ALL
SELECT 'clean', unnest({list(MEASURES)}), 'double', count(*) FROM typed"""

MEASURE_AUDIT = f"""WITH {FILINGS},
cells AS (
    SELECT measure, json_type(doc->measure) AS type, {_parse_number_sql("(doc->>measure)")} AS number
    FROM (SELECT doc, unnest({list(MEASURES)}) AS measure FROM typed))
SELECT measure, count(*) - count(type) AS n_absent, count(*) FILTER (type = 'NULL') AS n_null,
       count(number) AS n_numeric, count(*) - n_absent - n_null - n_numeric AS n_unreadable,
       count(*) FILTER (number = 0) AS n_zero
FROM cells GROUP BY measure"""

REJECTED_DOCUMENTS = f"""WITH {FILINGS}
SELECT filing_id,
       CASE WHEN filing_json IS NULL THEN 'no_document'
            WHEN filing_id IN (SELECT filing_id FROM objects) THEN 'no_measure'
            ELSE 'not_a_json_object' END AS reason
FROM xbrl_filings ANTI JOIN typed USING (filing_id)"""

CASH_FLOW_MISMATCHES = f"""WITH {FILINGS}
SELECT filing_id, f.EntityCode, TotalNetCashFlow, t.{CASH_CHANGE} AS reported,
       TotalNetCashFlow - reported AS difference
FROM filings f JOIN typed t USING (filing_id) WHERE abs(difference) > 1"""

RATIO_REPORT = f"WITH {FILINGS} SELECT EntityName, IsProfitable, {_RATIOS}, NetCommission FROM filings"

RATIOS_WITHOUT_EPSILON = f"""WITH {FILINGS.replace(" + 1e-9", "")}
SELECT filing_id, EntityCode, {_RATIOS} FROM filings"""

_LOW_CASH = "FROM filings WHERE CashToAssetRatio <> 0 AND CashToAssetRatio < 0.05"
LOW_CASH = f"""WITH {FILINGS}
SELECT filing_id, EntityCode, EntityName, Cash, Assets, CashToAssetRatio {_LOW_CASH}"""

_SUMMARY = """name AS column_name, count(value) AS n, avg(value) AS mean,
    stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value"""

FILING_STATISTICS = f"""WITH {FILINGS}
SELECT {_SUMMARY} FROM {_unpivot_sql(MEASURES)} GROUP BY name
UNION ALL BY NAME
SELECT name AS column_name, count(value) AS n, min(value) AS min_text, max(value) AS max_text
FROM {_unpivot_sql(("EntityCode", "EntityName"))} GROUP BY name"""

RATIO_STATISTICS = f"""WITH {FILINGS}
SELECT {_SUMMARY} FROM {_unpivot_sql((*RATIOS, "NetCommission"))} GROUP BY name"""

PROFITABILITY_COUNTS = f"""WITH {FILINGS}
SELECT IsProfitable, count(*) AS filings FROM filings GROUP BY ALL"""

PROFITABILITY_TALLY = f"""WITH {CURRENT_FILINGS}
SELECT period_end, IsProfitable, count(*) AS companies FROM latest GROUP BY ALL"""

CORRELATION_MATRIX = f"""WITH {FILINGS},
cells AS (FROM {_unpivot_sql(CORRELATED_RATIOS)} WHERE isfinite(value))
SELECT x.name AS x_name, y.name AS y_name, count(*) AS n,
       nullif(corr(x.value, y.value), 'NaN'::DOUBLE) AS correlation
FROM cells x JOIN cells y USING (filing_id) GROUP BY ALL"""


def _histogram_sql(values_query: str, num_bins: int) -> str:
    return f"""WITH {FILINGS},
    spans AS (
        SELECT x, if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS margin,
               min(x) OVER () - margin AS lo, max(x) OVER () + margin AS hi
        FROM ({values_query}) WHERE isfinite(x)),
    placed AS (SELECT x, least(floor((x - lo) / (hi - lo) * {num_bins}), {num_bins} - 1) AS bin FROM spans),
    bins AS (SELECT *, unnest(range({num_bins}))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM spans))
    SELECT bins.bin, lo + (hi - lo) * bins.bin / {num_bins} AS lower_edge,
           lo + (hi - lo) * (bins.bin + 1) / {num_bins} AS upper_edge, count(x) AS filings
    FROM bins LEFT JOIN placed USING (bin) GROUP BY ALL"""


MARGIN_HISTOGRAM = _histogram_sql(
    "SELECT ln(1 + ProfitMargin) AS x FROM filings WHERE ProfitMargin > -1", 20
)
CASH_HISTOGRAM = _histogram_sql(f"SELECT CashToAssetRatio AS x {_LOW_CASH}", 15)

SCATTER_POINTS = f"""WITH {FILINGS}
SELECT filing_id, ProfitMargin, OperatingCashFlowRatio FROM filings
WHERE isfinite(ProfitMargin) AND isfinite(OperatingCashFlowRatio)"""

_PAIR_PLOT_CTES = (
    f"{FILINGS}, cells AS (FROM {_unpivot_sql(PAIR_PLOT_RATIOS)} WHERE isfinite(value))"
)

PAIR_POINTS = f"""WITH {_PAIR_PLOT_CTES}
SELECT filing_id, a.name AS x_name, b.name AS y_name, a.value AS x, b.value AS y, a.IsProfitable
FROM cells a JOIN cells b USING (filing_id) WHERE a.name <> b.name"""

DENSITY_CURVES = f"""WITH {_PAIR_PLOT_CTES},
curves AS (
    SELECT name, IsProfitable, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lo,
           max(value) AS hi, sum(count(*)) OVER (PARTITION BY name) AS total
    FROM cells GROUP BY name, IsProfitable),
grid AS (
    SELECT *, lo - 3 * h + (hi - lo + 6 * h) * point_no / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves WHERE lo < hi)),
sums AS (
    SELECT name AS ratio_name, IsProfitable, point_no, x,
           sum(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi())) / total) AS density
    FROM grid JOIN cells USING (name, IsProfitable) GROUP BY ALL)
SELECT * REPLACE (if(density < 1e-200, 0, density) AS density) FROM sums"""

_FENCE_CTES = f"""{FILINGS},
fenced AS (
    SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS lo, q[3] + 1.5 * (q[3] - q[1]) AS hi,
           ProfitMargin BETWEEN lo AND hi AS inside
    FROM (SELECT *, quantile_cont(ProfitMargin, [0.25, 0.5, 0.75]) OVER (PARTITION BY IsProfitable) AS q
          FROM filings WHERE isfinite(ProfitMargin)))"""

MARGIN_BOXES = f"""WITH {_FENCE_CTES}
SELECT IsProfitable, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(ProfitMargin) FILTER (inside) AS whisker_low,
       max(ProfitMargin) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL"""

MARGIN_OUTLIERS = f"""WITH {_FENCE_CTES}
SELECT filing_id, EntityCode, IsProfitable, ProfitMargin,
       if(ProfitMargin < lo, 'low', 'high') AS side, if(ProfitMargin < lo, lo, hi) AS fence
FROM fenced WHERE NOT inside"""

PROFIT_TREND = f"""WITH {CURRENT_FILINGS},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY entity_code ORDER BY period_end)
              - row_number() OVER (PARTITION BY entity_code, IsProfitable ORDER BY period_end) AS run
    FROM latest)
SELECT r.entity_code, r.period_end, r.{PRETAX} AS pretax, r.IsProfitable, p.{PRETAX} AS prior_pretax,
       pretax - prior_pretax AS pretax_change,
       row_number() OVER (PARTITION BY r.entity_code, r.IsProfitable, run ORDER BY r.period_end)
           AS streak
FROM runs r LEFT JOIN latest p ON p.entity_code = r.entity_code
    AND year(p.period_end) = year(r.period_end) - 1 AND p.period_text[5:] = r.period_text[5:]"""

SECTOR_BENCHMARKS = f"""WITH {CURRENT_FILINGS}
SELECT coalesce(nullif(Sector, ''), 'unknown') AS sector, period_end, count(*) AS companies,
       count(*) FILTER ({PRETAX} > 0) AS profitable,
       median(ProfitMargin) FILTER ({REVENUE} > 0) AS median_margin,
       median(CashToAssetRatio) FILTER (Assets > 0 AND Cash <> 0) AS median_cash_ratio
FROM latest GROUP BY 1, 2"""

IDENTITY_GROUPS = f"""WITH RECURSIVE {FILINGS},
names AS (
    SELECT upper(EntityCode) AS code, nullif(upper(EntityName), '') AS name, count(*) AS n
    FROM filings WHERE EntityCode <> '' GROUP BY ALL),
reach(code, other) AS (
    SELECT code, code FROM names
    UNION
    SELECT r.code, b.code FROM reach r JOIN names a ON a.code = r.other JOIN names b USING (name)),
members AS (
    FROM (SELECT code, min(other) AS group_code FROM reach GROUP BY code)
    JOIN (SELECT code, sum(n) AS n FROM names GROUP BY code) USING (code))
SELECT code AS entity_code, group_code, count(*) OVER w AS group_codes,
       (sum(n) OVER w)::BIGINT AS group_filings
FROM members WINDOW w AS (PARTITION BY group_code)"""

QUARTERLY_FLOWS = f"""WITH {CURRENT_FILINGS},
quarters AS (
    SELECT entity_code, period_end, quarter(period_end)::INT AS quarter_no, typed.*
    FROM latest JOIN typed USING (filing_id) WHERE strftime(period_end, '%m%d') IN ('0331', '0630', '0930', '1231'))
SELECT q.entity_code, q.period_end, q.quarter_no, q.filing_id, p.filing_id AS previous_filing_id,
       {", ".join(f"if(q.quarter_no = 1, q.{name}, q.{name} - p.{name}) AS {name}" for name in FLOWS)}
FROM quarters q LEFT JOIN quarters p ON p.entity_code = q.entity_code
    AND year(p.period_end) = year(q.period_end) AND p.quarter_no = q.quarter_no - 1"""

_MEASURE_CHANGE_STRUCTS = ", ".join(
    f"struct_pack(measure := '{name}', old_value := lag({name}) OVER w, new_value := {name})"
    for name in sorted(MEASURES)
)
RESTATEMENT_HISTORY = f"""WITH {CURRENT_FILINGS},
compared AS (
    SELECT entity_code, period_end, filing_id, ingested_at, row_number() OVER w AS place,
           count(*) OVER (PARTITION BY entity_code, period_end) AS places,
           [step FOR step IN [{_MEASURE_CHANGE_STRUCTS}] IF step.old_value <> step.new_value] AS changes
    FROM keyed WHERE period_end IS NOT NULL
    WINDOW w AS (PARTITION BY entity_code, period_end ORDER BY ingested_at, filing_id))
SELECT entity_code, period_end, (row_number() OVER w)::INT AS version_no, filing_id, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to, coalesce(lead(place) OVER w, places + 1) - place AS filings, changes
FROM compared WHERE place = 1 OR len(changes) > 0 WINDOW w AS (PARTITION BY entity_code, period_end ORDER BY place)"""
