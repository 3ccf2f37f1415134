-- Every record of txn_messages with its twelve decoded fields and a
-- "rejected" flag, by the strict decoding rules, in DuckDB SQL.
-- An independent statement of the rules used to test the Spark decoder, for
-- messages without repeated names or text after the object.
-- Times are UTC wall-clock TIMESTAMPs.
WITH raw AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival_ts, "key", "value",
           CASE WHEN "value" IS NOT NULL THEN decode("value") END AS txt
    FROM txn_messages
),
parsed AS (
    SELECT *,
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                THEN txt END AS j
    FROM raw
),
typed AS (
    SELECT *,
           json_type(j, '$.transactionId') AS t_id,
           json_type(j, '$.productPrice') AS t_price,
           json_type(j, '$.productQuantity') AS t_qty,
           json_type(j, '$.totalCost') AS t_total,
           json_type(j, '$.transactionDate') AS t_date,
           json_extract_string(j, '$.productQuantity') AS s_qty,
           json_extract_string(j, '$.productPrice') AS s_price,
           json_extract_string(j, '$.totalCost') AS s_total,
           json_extract_string(j, '$.transactionDate') AS s_date,
           list_filter(json_keys(j), lambda k: NOT list_contains(
               ['transactionId', 'productId', 'productName', 'productCategory',
                'productPrice', 'productQuantity', 'productBrand', 'totalCost',
                'currency', 'customerId', 'transactionDate', 'paymentMethod'], k)) AS unknown,
           list_filter(
               [json_type(j, '$.transactionId'), json_type(j, '$.productId'),
                json_type(j, '$.productName'), json_type(j, '$.productCategory'),
                json_type(j, '$.productPrice'), json_type(j, '$.productQuantity'),
                json_type(j, '$.productBrand'), json_type(j, '$.totalCost'),
                json_type(j, '$.currency'), json_type(j, '$.customerId'),
                json_type(j, '$.transactionDate'), json_type(j, '$.paymentMethod')],
               lambda t: t IN ('OBJECT', 'ARRAY')) AS containers
    FROM parsed
),
checked AS (
    SELECT *,
           CASE
               WHEN "value" IS NULL THEN TRUE
               WHEN j IS NULL THEN TRUE
               WHEN len(unknown) > 0 THEN TRUE
               WHEN len(containers) > 0 THEN TRUE
               WHEN t_id IS NULL OR t_id = 'NULL' THEN TRUE
               WHEN t_qty = 'BOOLEAN' THEN TRUE
               WHEN t_qty = 'VARCHAR' AND NOT (regexp_full_match(s_qty, '[+-]?[0-9]+')
                                               AND try_cast(s_qty AS INTEGER) IS NOT NULL) THEN TRUE
               WHEN t_qty IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND try_cast(trunc(CAST(s_qty AS DOUBLE)) AS INTEGER) IS NULL THEN TRUE
               WHEN t_price = 'BOOLEAN' OR t_total = 'BOOLEAN' THEN TRUE
               WHEN t_price = 'VARCHAR' AND NOT regexp_full_match(
                    s_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRUE
               WHEN t_total = 'VARCHAR' AND NOT regexp_full_match(
                    s_total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRUE
               WHEN t_date IN ('BOOLEAN', 'DOUBLE') THEN TRUE
               WHEN t_date = 'VARCHAR' AND NOT (
                    regexp_full_match(s_date,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                    AND try_cast(s_date AS TIMESTAMPTZ) IS NOT NULL) THEN TRUE
               ELSE FALSE
           END AS rejected
    FROM typed
)
SELECT "partition", "offset", arrival_ts, "key", "value",
       json_extract_string(j, '$.transactionId') AS "transactionId",
       json_extract_string(j, '$.productId') AS "productId",
       json_extract_string(j, '$.productName') AS "productName",
       json_extract_string(j, '$.productCategory') AS "productCategory",
       CASE WHEN rejected THEN NULL
            WHEN t_price IS NULL OR t_price = 'NULL' THEN 0.0
            ELSE CAST(s_price AS DOUBLE) END AS "productPrice",
       CASE WHEN rejected THEN NULL
            WHEN t_qty IS NULL OR t_qty = 'NULL' THEN 0
            WHEN t_qty = 'VARCHAR' THEN CAST(s_qty AS INTEGER)
            ELSE CAST(trunc(CAST(s_qty AS DOUBLE)) AS INTEGER) END AS "productQuantity",
       json_extract_string(j, '$.productBrand') AS "productBrand",
       CASE WHEN rejected THEN NULL
            WHEN t_total IS NULL OR t_total = 'NULL' THEN 0.0
            ELSE CAST(s_total AS DOUBLE) END AS "totalCost",
       json_extract_string(j, '$.currency') AS "currency",
       json_extract_string(j, '$.customerId') AS "customerId",
       CASE WHEN rejected THEN NULL
            WHEN t_date IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(s_date AS BIGINT))
            WHEN t_date = 'VARCHAR' AND regexp_matches(s_date, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                THEN date_trunc('millisecond', timezone('UTC', CAST(s_date AS TIMESTAMPTZ)))
            WHEN t_date = 'VARCHAR' THEN date_trunc('millisecond', CAST(s_date AS TIMESTAMP))
       END AS "transactionDate",
       json_extract_string(j, '$.paymentMethod') AS "paymentMethod",
       rejected
FROM checked
