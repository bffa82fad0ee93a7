"""Reference SQL (DuckDB dialect) for the ingest queries, used by tests to verify the Spark jobs."""

FILE_VALIDATION_CTE = r"""
expected(dataset, columns) AS (VALUES
    ('products', ['id', 'sku', 'cost', 'category', 'name', 'brand', 'retail_price', 'department']),
    ('orders', ['order_id', 'user_id', 'status', 'created_at', 'returned_at', 'shipped_at',
                'delivered_at', 'num_of_item']),
    ('order_items', ['id', 'order_id', 'user_id', 'product_id', 'status', 'created_at',
                     'shipped_at', 'delivered_at', 'returned_at', 'sale_price'])
),
listed AS (
    SELECT f.*, e.*, regexp_replace(content, '^\x{FEFF}', '') AS body
    FROM staged_files f JOIN expected e ON split_part(path, '/', 2) = dataset
    WHERE starts_with(path, 'staging/' || dataset || '/') AND ends_with(path, '.csv')
),
split AS (
    SELECT *, regexp_extract_all(body, '(?:"[^"]*"?|[^"\r\n])+') AS texts FROM listed
),
parsed AS (
    SELECT *, list_transform(texts, lambda record: list_transform(
               regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
               lambda field: CASE WHEN starts_with(field, '"')
                                  THEN replace(field[2:-2], '""', '"') ELSE field END)) AS records,
           coalesce(len(regexp_extract_all(texts[1], '"')) % 2 = 0, false) AS readable
    FROM split
),
files AS (
    SELECT *, CASE WHEN readable THEN records[1] END AS header,
           CASE WHEN NOT readable THEN 'error'
                WHEN list_sort(records[1]) = list_sort(columns) THEN 'validated'
                ELSE 'rejected' END AS status,
           CASE status WHEN 'validated' THEN 'raw' WHEN 'rejected' THEN 'rejected' END AS "zone",
           "zone" || path[8:] AS target,
           CASE WHEN status = 'validated' THEN len(records) - 1 END AS record_count
    FROM parsed
)"""

CELLS_CTE = rf"""{FILE_VALIDATION_CTE},
data_records AS (
    SELECT path, dataset, uploaded_at, header,
           unnest(records[2:]) AS fields, unnest(range(1, len(records))) AS record_no
    FROM files WHERE status = 'validated'
),
raw_cells AS (
    SELECT path, dataset, uploaded_at, record_no, unnest(header) AS column_name,
           nullif(unnest(fields[:len(header)]), '') AS raw_value
    FROM data_records
),
cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_value, '-?\d+')
                THEN try_cast(raw_value AS BIGINT) END AS as_integer,
           CASE WHEN regexp_full_match(raw_value, '-?\d+(\.\d\d?)?')
                THEN try_cast(raw_value AS DECIMAL(18,2)) END AS as_money,
           CASE WHEN regexp_full_match(
                         raw_value,
                         '\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(regexp_replace(raw_value, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(regexp_extract(raw_value, '[+-]\d\d:\d\d$'), '+')
                                         AS INTERVAL), INTERVAL 0 HOUR) END AS as_time,
           raw_value IS NOT NULL AND CASE
               WHEN column_name IN ('id', 'order_id', 'user_id', 'product_id', 'num_of_item')
                   THEN as_integer IS NULL
               WHEN column_name IN ('cost', 'retail_price', 'sale_price') THEN as_money IS NULL
               WHEN ends_with(column_name, '_at') THEN as_time IS NULL
               ELSE false END AS bad
    FROM raw_cells
)"""


def _pivot_columns_sql(value_column: str, *column_names: str) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (column_name = '{name}') AS {name}"
        for name in column_names
    )


TYPED_ROWS_CTE = f"""{CELLS_CTE},
typed AS (
    SELECT path, dataset, uploaded_at,
           {_pivot_columns_sql("as_integer", "id", "order_id", "user_id", "product_id", "num_of_item")},
           {_pivot_columns_sql("as_money", "cost", "retail_price", "sale_price")},
           {_pivot_columns_sql("as_time", "created_at", "shipped_at", "delivered_at", "returned_at")},
           {_pivot_columns_sql("raw_value", "sku", "category", "name", "brand", "department", "status")}
    FROM cells GROUP BY path, dataset, uploaded_at, record_no
)"""

FILE_INVENTORY = f"""
WITH {FILE_VALIDATION_CTE}
SELECT path, dataset, split_part(path, '/', -1) AS file_name, strlen(content) AS size_bytes,
       uploaded_at
FROM listed
"""

DUPLICATE_UPLOADS = f"""
WITH {FILE_VALIDATION_CTE}
SELECT path, dataset, uploaded_at,
       first(path) OVER (PARTITION BY dataset, content ORDER BY uploaded_at, path) AS original_path,
       count(*) OVER (PARTITION BY dataset, content) AS copies
FROM listed WHERE content <> '' QUALIFY path <> original_path
"""

CSV_HEADER_SCAN = f"""
WITH {FILE_VALIDATION_CTE}
SELECT path, dataset, readable, len(header)::INT AS column_count,
       array_to_string(header, '|') AS column_names
FROM files
"""

SCHEMA_CONTRACT_CHECK = (
    f"WITH {FILE_VALIDATION_CTE} SELECT path, dataset, status FROM files"
)

FILE_ROUTING = f"""
WITH {FILE_VALIDATION_CTE}
SELECT path, dataset, "zone", target FROM files WHERE readable
"""

SCHEMA_COLUMN_DIFF = f"""
WITH {FILE_VALIDATION_CTE},
numbered AS (
    SELECT *, list_transform(header, lambda name, i: concat_ws(
               '.', name, nullif(len(list_filter(header[:i], lambda other: other = name)) - 1, 0)
           )) AS names
    FROM files WHERE status = 'rejected'
)
SELECT path, dataset,
       coalesce(array_to_string(list_sort(list_filter(columns, lambda name: name NOT IN names)),
                                '|'), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           list_filter(names, lambda name: name NOT IN columns))), '|'), '') AS extra_columns
FROM numbered
"""

CSV_DATASET_SCAN = f"""
WITH {TYPED_ROWS_CTE}
SELECT path, id, sku, cost, category, name, brand, retail_price, department
FROM typed WHERE dataset = 'products'
"""

UNION_FILES_BY_NAME = f"""
WITH {TYPED_ROWS_CTE}
SELECT id, order_id, user_id, product_id, status, created_at, shipped_at, delivered_at,
       returned_at, sale_price
FROM typed WHERE dataset = 'order_items'
"""

REJECTED_FILE_QUARANTINE = rf"""
WITH {FILE_VALIDATION_CTE},
lines AS (
    SELECT path, generate_subscripts(lines, 1) AS line_no, dataset, target,
           unnest(lines) AS line_text
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM files)
    WHERE status = 'rejected'
)
SELECT * FROM lines WHERE line_text <> ''
"""

VALIDATION_SUMMARY = f"""
WITH {FILE_VALIDATION_CTE}
SELECT dataset, count(path) AS files_found,
       count(*) FILTER (status = 'validated') AS files_validated,
       count(*) FILTER (status = 'rejected') AS files_rejected,
       count(*) FILTER (status = 'error') AS files_error,
       count(path) = 0 AS no_files_found,
       EXISTS (FROM files) AS validated,
       EXISTS (FROM files WHERE status = 'validated') AS has_valid_files
FROM expected LEFT JOIN files USING (dataset) GROUP BY dataset
"""

WORKFLOW_RUN_OUTCOMES = f"""
WITH {FILE_VALIDATION_CTE},
runs AS (
    SELECT s.uploaded_at, count(f.path) AS listed_files,
           count(*) FILTER (status = 'validated') AS valid_files,
           count(f.path) > 0 AS validated,
           flatten(list(list(DISTINCT dataset) FILTER (record_count > 0))
                   OVER (ORDER BY s.uploaded_at)) AS arrived
    FROM staged_files s LEFT JOIN files f USING (path) GROUP BY s.uploaded_at
)
SELECT * EXCLUDE (arrived),
       coalesce(array_to_string(list_filter(['products', 'orders', 'order_items'],
                                            lambda name: name NOT IN arrived), ','), '')
           AS missing_datasets,
       CASE WHEN listed_files = 0 THEN 'no_files' WHEN valid_files = 0 THEN 'no_valid_files'
            WHEN len(list_distinct(arrived)) < 3 THEN 'not_ready' ELSE 'transformed' END AS outcome
FROM runs
"""

CSV_BAD_VALUE_REPORT = f"""
WITH {CELLS_CTE}
SELECT path, record_no, column_name, 'bad_value' AS problem, raw_value FROM cells WHERE bad
UNION ALL
SELECT path, record_no, NULL,
       CASE WHEN len(fields) < len(header) THEN 'too_few_fields' ELSE 'too_many_fields' END, NULL
FROM data_records WHERE len(fields) <> len(header)
"""

CSV_TYPE_INFERENCE = f"""
WITH {CELLS_CTE}
SELECT path, column_name, count(raw_value) AS value_count,
       CASE count(raw_value) WHEN 0 THEN 'empty' WHEN count(as_integer) THEN 'integer'
            WHEN count(as_money) THEN 'money' WHEN count(as_time) THEN 'time'
            ELSE 'text' END AS inferred_type,
       coalesce(bool_or(bad), false) AS drifted
FROM (SELECT path, unnest(columns) AS column_name FROM files WHERE status = 'validated')
LEFT JOIN cells USING (path, column_name)
GROUP BY path, column_name
"""
