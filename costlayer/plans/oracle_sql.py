"""Plain-SQL statements of what the named jobs return, for DuckDB.

Each constant is a self-contained query over the landing tables registered as
views under their own names (``base_data``, ``options_data``,
``vehicle_line_mapping``, ``landed_files``). They restate the rules in the
most direct SQL, independently of the Spark plans, and serve as an
executable specification in the test suite. Timestamps come out as naive
UTC values, as a UTC Spark session returns them. Money is ``DECIMAL(28,9)``;
means are computed exactly in integers and rounded half away from zero,
since DuckDB's ``avg`` on decimals returns a double.
"""

from __future__ import annotations

from costlayer.functions.text import UNICODE_WHITESPACE

# The Unicode white-space characters as a DuckDB string expression.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _first(x: str) -> str:
    return f"nullif(regexp_extract({x}, '[^\\n]+'), '')"


def _text(x: str) -> str:
    return f"trim({_first(x)}, {WHITESPACE_SQL})"


def _exact_mean(x: str) -> str:
    s = f"CAST(sum({x}) * 1000000000 AS HUGEINT)"
    n = f"count({x})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(28,0))"
        f" * 0.000000001 AS DECIMAL(28,9)) END"
    )


_INTEGER_RE = "[+-]?[0-9]+"
_DECIMAL_RE = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _junk(x: str, pattern: str) -> str:
    return f"({_first(x)} IS NOT NULL AND NOT regexp_full_match({_first(x)}, '{pattern}'))"


# A kept record with number text that is not a number fails the statement.
_SALES_KEEP = f"""CASE
    WHEN {_first('VIN')} IS NULL OR {_first('Sales_Price')} IS NULL THEN false
    WHEN {_junk('Option_Quantities', _INTEGER_RE)} OR {_junk('Sales_Price', _DECIMAL_RE)}
      THEN CAST(error('invalid number text in a kept sales line') AS BOOLEAN)
    ELSE true END"""
_CATALOG_KEEP = f"""CASE
    WHEN {_junk('Material_Cost', _DECIMAL_RE)} THEN CAST(error('invalid number text in a catalog row') AS BOOLEAN)
    ELSE true END"""

SALES_CTE = f"""
sales AS (
  SELECT
    {_text('VIN')} AS vin,
    CAST({_first('Option_Quantities')} AS BIGINT) AS option_quantities,
    {_text('Options_Code')} AS options_code,
    {_text('Option_Desc')} AS option_desc,
    {_text('Model_Text')} AS model_text,
    CAST({_first('Sales_Price')} AS DECIMAL(28,9)) AS sales_price
  FROM base_data
  WHERE {_SALES_KEEP}
)"""

CATALOG_CTE = f"""
catalog AS (
  SELECT
    {_text('Model')} AS model,
    {_text('Option_Code')} AS option_code,
    trim(replace(Option_Desc, chr(10), ' '), {WHITESPACE_SQL}) AS option_desc,
    CAST({_first('Material_Cost')} AS DECIMAL(28,9)) AS material_cost
  FROM options_data
  WHERE {_CATALOG_KEEP}
)"""

MAPPING_CTE = f"""
mapping AS (
  SELECT
    {_text('nameplate_code')} AS nameplate_code,
    {_text('brand')} AS brand,
    {_text('platform')} AS platform,
    {_text('nameplate_display')} AS nameplate_display
  FROM vehicle_line_mapping
  WHERE {_first('nameplate_code')} IS NOT NULL AND {_first('brand')} IS NOT NULL
    AND {_first('platform')} IS NOT NULL AND {_first('nameplate_display')} IS NOT NULL
)"""

MEANS_CTE = f"""
means AS (
  SELECT option_code, {_exact_mean('material_cost')} AS avg_cost
  FROM (SELECT DISTINCT model, option_code, option_desc, material_cost FROM catalog)
  GROUP BY option_code
)"""

TIERS_CTE = """
paired AS (
  SELECT s.*, c.option_code IS NOT NULL AS matched, c.material_cost
  FROM sales s LEFT JOIN catalog c ON s.options_code = c.option_code AND s.model_text = c.model
),
tiers AS (
  SELECT p.*,
    CAST(CASE
      WHEN sales_price <= 0 THEN 1
      WHEN matched THEN 2
      WHEN options_code IN (SELECT option_code FROM catalog) THEN 3
      WHEN options_code NOT IN (SELECT option_code FROM catalog) THEN 4
    END AS INTEGER) AS tier
  FROM paired p
),
priced AS (
  SELECT t.*, m.avg_cost,
    CAST(CASE tier
      WHEN 1 THEN 0
      WHEN 2 THEN t.material_cost
      WHEN 3 THEN m.avg_cost
      WHEN 4 THEN sales_price * 0.45
    END AS DECIMAL(28,9)) AS production_costs
  FROM tiers t LEFT JOIN means m ON t.options_code = m.option_code
),
profit AS (
  SELECT vin, option_quantities, options_code, option_desc, model_text, sales_price, production_costs,
    CAST(sales_price - production_costs AS DECIMAL(28,9)) AS profit, tier, matched, material_cost, avg_cost
  FROM priced
)"""

COSTING_WITH = f"WITH {SALES_CTE},{CATALOG_CTE},{MEANS_CTE},{TIERS_CTE}"

STRUCTURE_SALES_SQL = f"WITH {SALES_CTE} SELECT * FROM sales"
STRUCTURE_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"
STRUCTURE_MAPPING_SQL = f"WITH {MAPPING_CTE} SELECT * FROM mapping"

KNOWN_OPTION_CODES_SQL = f"WITH {CATALOG_CTE} SELECT DISTINCT option_code FROM catalog"
DISTINCT_CATALOG_ROWS_SQL = f"WITH {CATALOG_CTE} SELECT DISTINCT model, option_code, option_desc, material_cost FROM catalog"
AVERAGE_COST_PER_CODE_SQL = f"WITH {CATALOG_CTE},{MEANS_CTE} SELECT option_code, avg_cost FROM means"

CATALOG_DUPLICATE_KEYS_SQL = f"""WITH {CATALOG_CTE}
SELECT model, option_code, count(*) AS catalog_rows, count(DISTINCT material_cost) AS distinct_costs
FROM catalog WHERE model IS NOT NULL AND option_code IS NOT NULL
GROUP BY model, option_code HAVING count(*) >= 2"""

CATALOG_CONFLICTING_COSTS_SQL = f"""WITH {CATALOG_CTE}
SELECT model, option_code, count(DISTINCT material_cost) AS distinct_costs,
  min(material_cost) AS min_cost, max(material_cost) AS max_cost
FROM catalog WHERE model IS NOT NULL AND option_code IS NOT NULL
GROUP BY model, option_code HAVING count(DISTINCT material_cost) >= 2"""

CATALOG_NEWLINE_REPAIRS_SQL = f"""SELECT {_text('Model')} AS model, {_text('Option_Code')} AS option_code,
  Option_Desc AS original_desc, trim(replace(Option_Desc, chr(10), ' '), {WHITESPACE_SQL}) AS option_desc
FROM options_data WHERE contains(Option_Desc, chr(10))"""

PRODUCTION_COST_AND_PROFIT_SQL = f"""{COSTING_WITH}
SELECT vin, option_quantities, options_code, option_desc, model_text, sales_price, production_costs, profit
FROM profit ORDER BY vin"""

EXACT_CATALOG_MATCHES_SQL = f"""{COSTING_WITH}
SELECT vin, options_code, model_text, sales_price, matched, material_cost FROM paired"""

CODE_MEMBERSHIP_SQL = f"""WITH {SALES_CTE},{CATALOG_CTE}
SELECT vin, options_code, model_text,
  options_code IN (SELECT option_code FROM catalog) AS in_catalog,
  options_code NOT IN (SELECT option_code FROM catalog) AS not_in_catalog
FROM sales"""

ATTACH_AVERAGE_COST_SQL = f"""WITH {SALES_CTE},{CATALOG_CTE},{MEANS_CTE}
SELECT s.vin, s.options_code, s.model_text, s.sales_price, m.avg_cost
FROM sales s JOIN means m ON s.options_code = m.option_code"""

COST_TIER_PER_LINE_SQL = f"""{COSTING_WITH}
SELECT vin, options_code, model_text, sales_price, production_costs, tier FROM profit"""

TIER_COUNTS_SQL = f"""{COSTING_WITH}
SELECT tier, count(*) AS line_count, CAST(sum(production_costs) AS DECIMAL(38,9)) AS total_cost,
  CAST(sum(profit) AS DECIMAL(38,9)) AS total_profit
FROM profit GROUP BY tier"""

UNPRICED_LINES_SQL = f"""{COSTING_WITH}
SELECT vin, options_code, model_text, sales_price,
  CASE WHEN tier = 2 THEN 'matched row has no cost'
       WHEN tier = 3 THEN 'code has no cost'
       WHEN options_code IS NULL THEN 'no code'
       ELSE 'catalog has a null code' END AS reason
FROM profit WHERE production_costs IS NULL"""

LOSS_MAKING_LINES_SQL = f"""{COSTING_WITH}
SELECT vin, option_quantities, options_code, option_desc, model_text, sales_price, production_costs, profit
FROM profit WHERE profit < 0"""

CATALOG_COVERAGE_BY_MODEL_SQL = f"""{COSTING_WITH}
SELECT model_text, count(*) AS lines,
  count(*) FILTER (WHERE tier = 1) AS tier1_lines, count(*) FILTER (WHERE tier = 2) AS tier2_lines,
  count(*) FILTER (WHERE tier = 3) AS tier3_lines, count(*) FILTER (WHERE tier = 4) AS tier4_lines,
  count(*) FILTER (WHERE tier IS NULL) AS no_tier_lines,
  count(*) FILTER (WHERE production_costs IS NULL) AS unpriced_lines
FROM profit GROUP BY model_text"""


def _totals_sql(key: str) -> str:
    return f"""{COSTING_WITH}
SELECT {key}, count(*) AS lines, count(production_costs) AS priced_lines,
  CAST(sum(sales_price) AS DECIMAL(38,9)) AS total_sales,
  CAST(sum(production_costs) AS DECIMAL(38,9)) AS total_cost,
  CAST(sum(profit) AS DECIMAL(38,9)) AS total_profit
FROM profit GROUP BY {key}"""


PROFIT_BY_MODEL_SQL = _totals_sql("model_text")
PROFIT_BY_OPTION_CODE_SQL = _totals_sql("options_code")

TOP_PROFIT_OPTION_CODES_SQL = f"""{COSTING_WITH},
by_code AS (SELECT options_code, CAST(sum(profit) AS DECIMAL(38,9)) AS total_profit FROM profit GROUP BY options_code)
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, options_code ASC) AS INTEGER) AS rank,
  options_code, total_profit
FROM by_code WHERE options_code IS NOT NULL AND total_profit IS NOT NULL
ORDER BY total_profit DESC, options_code ASC LIMIT 20"""

PROFIT_PER_VEHICLE_SQL = f"""{COSTING_WITH}
SELECT vin, count(*) AS lines, count(*) FILTER (WHERE production_costs IS NULL) AS unpriced_lines,
  CAST(sum(sales_price) AS DECIMAL(38,9)) AS total_sales, CAST(sum(profit) AS DECIMAL(38,9)) AS total_profit
FROM profit GROUP BY vin"""

SALES_LINE_DUPLICATES_SQL = """SELECT VIN, Option_Quantities, Options_Code, Option_Desc, Model_Text, Sales_Price,
  source_file, timezone('UTC', landed_at) AS landed_at, count(*) AS copies
FROM base_data
GROUP BY VIN, Option_Quantities, Options_Code, Option_Desc, Model_Text, Sales_Price, source_file, landed_at
HAVING count(*) >= 2"""

_SALES_KEPT = f"({_first('VIN')} IS NOT NULL AND {_first('Sales_Price')} IS NOT NULL)"

UNPARSEABLE_NUMBERS_SQL = f"""
SELECT 'base_data' AS dataset, 'Option_Quantities' AS field, {_first('Option_Quantities')} AS value, {_SALES_KEPT} AS kept
FROM base_data
WHERE {_first('Option_Quantities')} IS NOT NULL AND NOT regexp_full_match({_first('Option_Quantities')}, '{_INTEGER_RE}')
UNION ALL
SELECT 'base_data', 'Sales_Price', {_first('Sales_Price')}, {_SALES_KEPT}
FROM base_data
WHERE {_first('Sales_Price')} IS NOT NULL AND NOT regexp_full_match({_first('Sales_Price')}, '{_DECIMAL_RE}')
UNION ALL
SELECT 'options_data', 'Material_Cost', {_first('Material_Cost')}, true
FROM options_data
WHERE {_first('Material_Cost')} IS NOT NULL AND NOT regexp_full_match({_first('Material_Cost')}, '{_DECIMAL_RE}')"""

_SALES_BAD = f"({_first('VIN')} IS NULL OR {_first('Sales_Price')} IS NULL)"
_CATALOG_BAD = "coalesce(contains(Option_Desc, chr(10)), false)"
_MAPPING_BAD = (
    f"({_first('nameplate_code')} IS NULL OR {_first('brand')} IS NULL"
    f" OR {_first('platform')} IS NULL OR {_first('nameplate_display')} IS NULL)"
)

FLAGGED_CTE = f"""
flagged AS (
  SELECT 'base_data' AS dataset, source_file, landed_at, NOT {_SALES_BAD} AS structured, {_SALES_BAD} AS reported
  FROM base_data
  UNION ALL
  SELECT 'options_data', source_file, landed_at, true, {_CATALOG_BAD} FROM options_data
  UNION ALL
  SELECT 'vehicle_line_mapping', source_file, landed_at, NOT {_MAPPING_BAD}, {_MAPPING_BAD} FROM vehicle_line_mapping
)"""

ERROR_COUNTS_BY_REASON_SQL = f"""WITH {FLAGGED_CTE}
SELECT dataset,
  CASE dataset WHEN 'base_data' THEN 'single col or multiple cols having null'
               WHEN 'options_data' THEN 'column contains newline char'
               ELSE 'masterdata row contains null column' END AS reason,
  count(*) AS error_rows
FROM flagged WHERE reported GROUP BY dataset"""

ERROR_COUNTS_BY_FILE_SQL = f"""WITH {FLAGGED_CTE}
SELECT dataset, source_file, count(*) AS raw_rows, count(*) FILTER (WHERE structured) AS structured_rows,
  count(*) FILTER (WHERE reported) AS error_rows
FROM flagged GROUP BY dataset, source_file"""

LANDING_VOLUME_BY_DAY_SQL = f"""WITH {FLAGGED_CTE}
SELECT dataset, CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, count(*) AS raw_rows,
  count(*) FILTER (WHERE reported) AS error_rows
FROM flagged GROUP BY dataset, landing_date"""

# Structured counts come from the typed tables, so junk number text in a kept
# row fails the statement exactly as it fails the structured job.
INGEST_ALL_DATASETS_SQL = f"""WITH {SALES_CTE},{CATALOG_CTE},{MAPPING_CTE},{FLAGGED_CTE},
counted AS (
  SELECT dataset, count(*) AS raw_rows, count(*) FILTER (WHERE reported) AS error_rows
  FROM flagged GROUP BY dataset
),
structured AS (
  SELECT 'base_data' AS dataset, count(*) AS structured_rows FROM sales
  UNION ALL SELECT 'options_data', count(*) FROM catalog
  UNION ALL SELECT 'vehicle_line_mapping', count(*) FROM mapping
)
SELECT c.dataset, 'raw' AS layer, raw_rows AS row_count FROM counted c
UNION ALL SELECT dataset, 'structured', structured_rows FROM structured
UNION ALL SELECT dataset, 'error', error_rows FROM counted"""

_DATASET_OF_FILE = """CASE
  WHEN starts_with(file_name, 'base_data') AND ends_with(file_name, '.csv') THEN 'base_data'
  WHEN starts_with(file_name, 'options_data') AND ends_with(file_name, '.csv') THEN 'options_data'
  WHEN starts_with(file_name, 'vehicle_line_mapping') AND ends_with(file_name, '.csv') THEN 'vehicle_line_mapping'
END"""

DATASET_READINESS_SQL = f"""WITH names(dataset) AS (VALUES ('base_data'), ('options_data'), ('vehicle_line_mapping')),
files AS (SELECT {_DATASET_OF_FILE} AS dataset, arrived_at FROM landed_files)
SELECT n.dataset, count(f.arrived_at) AS files, timezone('UTC', min(f.arrived_at)) AS first_arrived_at,
  timezone('UTC', max(f.arrived_at)) AS last_arrived_at, count(f.arrived_at) > 0 AS ready
FROM names n LEFT JOIN files f ON f.dataset = n.dataset GROUP BY n.dataset"""

SELECT_LANDING_FILES_SQL = """SELECT file_name FROM landed_files
WHERE starts_with(file_name, 'base_data') AND ends_with(file_name, '.csv')
  AND length(file_name) >= length('base_data') + length('.csv')"""

DELIVERY_LATENESS_SQL = """WITH files AS (
  SELECT 'base_data' AS dataset, source_file, landed_at FROM base_data
  UNION ALL SELECT 'options_data', source_file, landed_at FROM options_data
  UNION ALL SELECT 'vehicle_line_mapping', source_file, landed_at FROM vehicle_line_mapping
),
per_file AS (
  SELECT dataset, source_file, count(*) AS rows, min(landed_at) AS first_landed_at,
    min(CAST(timezone('UTC', landed_at) AS DATE)) AS landing_date
  FROM files GROUP BY dataset, source_file
),
named AS (
  SELECT *, CAST(try_strptime(nullif(regexp_extract(source_file, '_([0-9]{8})(_|[.])', 1), ''), '%Y%m%d') AS DATE) AS name_date
  FROM per_file
)
SELECT dataset, source_file, name_date, landing_date, timezone('UTC', first_landed_at) AS first_landed_at,
  CAST(landing_date - name_date AS INTEGER) AS days_late, landing_date > name_date AS late, rows
FROM named"""

UNKNOWN_OPTION_CODES_SQL = f"""WITH {SALES_CTE},{CATALOG_CTE},
codes AS (SELECT DISTINCT option_code FROM catalog WHERE option_code IS NOT NULL),
unknown AS (
  SELECT options_code, count(*) AS lines, count(DISTINCT vin) AS vehicles,
    CAST(sum(sales_price) AS DECIMAL(38,9)) AS total_sales
  FROM sales WHERE options_code IS NOT NULL AND options_code NOT IN (SELECT option_code FROM codes)
  GROUP BY options_code
),
variants AS (SELECT lower(option_code) AS folded, min(option_code) AS case_variant FROM codes GROUP BY 1)
SELECT u.options_code, u.lines, u.vehicles, u.total_sales, v.case_variant
FROM unknown u LEFT JOIN variants v ON lower(u.options_code) = v.folded"""

LAYER_RECONCILIATION_SQL = f"""WITH layers AS ({INGEST_ALL_DATASETS_SQL}),
wide AS (
  SELECT dataset, CAST(sum(row_count) FILTER (WHERE layer = 'raw') AS BIGINT) AS raw_rows,
    CAST(sum(row_count) FILTER (WHERE layer = 'structured') AS BIGINT) AS structured_rows,
    CAST(sum(row_count) FILTER (WHERE layer = 'error') AS BIGINT) AS error_rows
  FROM layers GROUP BY dataset
)
SELECT *, CASE WHEN dataset = 'options_data' THEN structured_rows = raw_rows
               ELSE structured_rows + error_rows = raw_rows END AS balanced
FROM wide"""

VEHICLE_OPTION_COUNTS_SQL = f"""WITH {SALES_CTE},
repeated AS (
  SELECT vin, count(*) AS repeated_codes FROM (
    SELECT vin, options_code FROM sales WHERE options_code <> '' GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY vin
)
SELECT vin, count(*), count(DISTINCT nullif(options_code, '')), coalesce(any_value(repeated_codes), 0),
  count(*) FILTER (WHERE coalesce(options_code, '') = ''), sum(CAST(option_quantities AS DECIMAL(38,0)))
FROM sales LEFT JOIN repeated USING (vin) GROUP BY vin"""

FALLBACK_RATE_CHECK_SQL = f"""WITH {SALES_CTE},{CATALOG_CTE},{MEANS_CTE},{TIERS_CTE},
known AS (
  SELECT *, CAST(sales_price * 0.45 AS DECIMAL(28,9)) AS assumed
  FROM priced WHERE tier = 2 AND production_costs IS NOT NULL
)
SELECT model_text, count(*), sum(sales_price), sum(production_costs), sum(assumed),
  CAST(sum(production_costs) AS DOUBLE) / CAST(sum(sales_price) AS DOUBLE),
  CAST(sum(abs(production_costs - assumed)) AS DOUBLE) / count(*)
FROM known GROUP BY model_text"""


def _updated(statement: str, table: str, updates: str, extra: str) -> str:
    """A structuring statement over a table's first and later deliveries, with ``extra`` columns."""
    both = f"(SELECT * FROM {table} UNION ALL BY NAME SELECT * FROM {updates})"
    return statement.replace(f"FROM {table}", f"FROM {both}").replace("SELECT\n", f"SELECT {extra},\n", 1)


PROFIT_BY_BRAND_SQL = f"""WITH {SALES_CTE},{CATALOG_CTE},{MEANS_CTE},{TIERS_CTE},
{_updated(MAPPING_CTE, "vehicle_line_mapping", "nameplate_updates", "landed_at")},
nameplates AS (
  SELECT nameplate_code, CASE WHEN count(DISTINCT brand) = 1 THEN min(brand) END AS brand,
    CASE WHEN count(DISTINCT platform) = 1 THEN min(platform) END AS platform
  FROM mapping m
  WHERE landed_at = (SELECT max(landed_at) FROM mapping n WHERE n.nameplate_code = m.nameplate_code)
  GROUP BY nameplate_code
)
SELECT brand, platform, count(*), count(*) FILTER (WHERE nameplate_code IS NULL),
  sum(sales_price), sum(production_costs), sum(profit)
FROM profit LEFT JOIN nameplates ON nameplate_code = model_text GROUP BY brand, platform"""

CATALOG_COST_HISTORY_SQL = f"""WITH {_updated(CATALOG_CTE, "options_data", "catalog_updates", "source_file, landed_at")},
history AS (
  SELECT model, option_code, landed_at, source_file, material_cost, count(*) AS catalog_rows
  FROM catalog WHERE model IS NOT NULL AND option_code IS NOT NULL AND material_cost IS NOT NULL GROUP BY ALL
)
SELECT model, option_code, timezone('UTC', landed_at), source_file, material_cost, catalog_rows,
  NOT EXISTS (SELECT 1 FROM history e WHERE e.model = h.model AND e.option_code = h.option_code
    AND e.material_cost = h.material_cost AND e.landed_at < h.landed_at)
  AND EXISTS (SELECT 1 FROM history e WHERE e.model = h.model AND e.option_code = h.option_code
    AND e.material_cost <> h.material_cost AND e.landed_at <= h.landed_at)
FROM history h"""

RESTATE_PROFIT_SQL = f"""WITH {SALES_CTE.replace("SELECT", "SELECT source_file, landed_at,", 1)},
{_updated(CATALOG_CTE, "options_data", "catalog_updates", "landed_at")},
lines AS (
  SELECT *, landed_at AS t, 0 AS restated FROM sales
  UNION ALL SELECT *, TIMESTAMPTZ '2999-01-01 00:00:00+00', 1 FROM sales
),
times AS (SELECT DISTINCT t FROM lines),
in_force AS (
  SELECT t, c.* FROM times JOIN catalog c ON c.landed_at <= t
  WHERE NOT EXISTS (SELECT 1 FROM catalog n WHERE n.model IS NOT DISTINCT FROM c.model
    AND n.option_code IS NOT DISTINCT FROM c.option_code AND n.landed_at > c.landed_at AND n.landed_at <= t)
),
means AS (
  SELECT t, option_code, {_exact_mean('material_cost')} AS avg_cost
  FROM (SELECT DISTINCT t, model, option_code, option_desc, material_cost FROM in_force) GROUP BY t, option_code
),
facts AS (SELECT t, count(f.t) AS catalog_rows, count(f.t) FILTER (WHERE f.option_code IS NULL) AS without_code FROM times LEFT JOIN in_force f USING (t) GROUP BY t),
priced AS (
  SELECT l.*, CAST(CASE
      WHEN sales_price <= 0 THEN 0
      WHEN c.option_code IS NOT NULL THEN c.material_cost
      WHEN m.option_code IS NOT NULL THEN avg_cost
      WHEN catalog_rows = 0 OR (options_code IS NOT NULL AND without_code = 0) THEN sales_price * 0.45
    END AS DECIMAL(28,9)) AS cost
  FROM lines l JOIN facts USING (t)
  LEFT JOIN in_force c ON c.t = l.t AND c.option_code = l.options_code AND c.model = l.model_text
  LEFT JOIN means m ON m.t = l.t AND m.option_code = l.options_code
),
totals AS (
  SELECT source_file, landed_at, restated, count(*) FILTER (WHERE cost IS NULL) AS unpriced, sum(cost) AS cost, sum(sales_price - cost) AS profit
  FROM priced GROUP BY ALL
)
SELECT a.source_file, timezone('UTC', a.landed_at), (SELECT count(*) FROM sales s WHERE s.source_file = a.source_file AND s.landed_at = a.landed_at),
  a.unpriced, a.cost, a.profit, b.unpriced, b.cost, b.profit, b.profit - a.profit
FROM totals a JOIN totals b USING (source_file, landed_at) WHERE a.restated = 0 AND b.restated = 1"""

OPTIONS_SOLD_TOGETHER_SQL = f"""WITH {SALES_CTE},
codes AS (SELECT DISTINCT vin, options_code FROM sales WHERE vin <> '' AND options_code <> ''),
pairs AS (
  SELECT a.options_code, b.options_code AS companion_code, count(*) AS shared_vehicles
  FROM codes a JOIN codes b ON a.vin = b.vin AND a.options_code <> b.options_code GROUP BY ALL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY options_code ORDER BY shared_vehicles DESC, companion_code) AS INTEGER) AS rank FROM pairs)
SELECT options_code, rank, companion_code, shared_vehicles, (SELECT count(*) FROM codes c WHERE c.options_code = r.options_code)
FROM ranked r WHERE rank <= 5"""

NAMEPLATE_HISTORY_SQL = f"""WITH {_updated(MAPPING_CTE, "vehicle_line_mapping", "nameplate_updates", "landed_at")},
told AS (
  SELECT nameplate_code, landed_at, CASE WHEN count(DISTINCT brand) = 1 THEN min(brand) END AS brand,
    CASE WHEN count(DISTINCT platform) = 1 THEN min(platform) END AS platform
  FROM mapping GROUP BY ALL
),
starts AS (
  SELECT * FROM told t WHERE NOT EXISTS (
    SELECT 1 FROM told b WHERE b.nameplate_code = t.nameplate_code
      AND b.landed_at = (SELECT max(landed_at) FROM told p WHERE p.nameplate_code = t.nameplate_code AND p.landed_at < t.landed_at)
      AND b.brand IS NOT DISTINCT FROM t.brand AND b.platform IS NOT DISTINCT FROM t.platform)
),
periods AS (SELECT *, (SELECT min(landed_at) FROM starts n WHERE n.nameplate_code = s.nameplate_code AND n.landed_at > s.landed_at) AS valid_to FROM starts s)
SELECT nameplate_code, timezone('UTC', landed_at), timezone('UTC', valid_to), brand, platform,
  (SELECT count(*) FROM told t WHERE t.nameplate_code = p.nameplate_code AND t.landed_at >= p.landed_at AND (p.valid_to IS NULL OR t.landed_at < p.valid_to))
FROM periods p"""

DELIVERY_GAPS_SQL = """WITH landed AS (
  SELECT 'base_data' AS dataset, landed_at FROM base_data
  UNION ALL SELECT 'options_data', landed_at FROM options_data UNION ALL SELECT 'options_data', landed_at FROM catalog_updates
  UNION ALL SELECT 'vehicle_line_mapping', landed_at FROM vehicle_line_mapping UNION ALL SELECT 'vehicle_line_mapping', landed_at FROM nameplate_updates
),
days AS (SELECT DISTINCT dataset, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM landed),
missing AS (
  SELECT dataset, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY)) AS DATE) AS day
  FROM days GROUP BY dataset EXCEPT SELECT * FROM days
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY dataset ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT dataset, min(day), max(day), CAST(count(*) AS INTEGER), max(day) = (SELECT max(day) FROM days) FROM runs GROUP BY dataset, run"""

# DuckDB compares bytes, which are characters here as long as the codes are ASCII.
NEAREST_CATALOG_CODES_SQL = f"""WITH {SALES_CTE},{CATALOG_CTE},
known AS (SELECT DISTINCT option_code AS catalog_code FROM catalog WHERE option_code <> ''),
unknown AS (SELECT options_code, count(*) AS lines, CAST(sum(sales_price) AS DECIMAL(38,9)) AS total_sales FROM sales
  WHERE options_code <> '' AND options_code NOT IN (SELECT catalog_code FROM known) GROUP BY ALL),
near AS (
  SELECT options_code, catalog_code, CAST(levenshtein(upper(options_code), upper(catalog_code)) AS INTEGER) AS distance
  FROM unknown, known WHERE levenshtein(upper(options_code), upper(catalog_code)) <= 1
),
nearest AS (SELECT * FROM near n WHERE distance = (SELECT min(distance) FROM near m WHERE m.options_code = n.options_code))
SELECT options_code, catalog_code, distance, lines, total_sales, CASE WHEN catalog_code IS NOT NULL THEN (
    SELECT count(*) FROM sales s WHERE s.options_code = u.options_code
      AND s.model_text IN (SELECT model FROM catalog c WHERE c.option_code = catalog_code AND model IS NOT NULL)) END
FROM unknown u LEFT JOIN nearest USING (options_code)"""
