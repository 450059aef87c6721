-- Typed cafe sales without placeholders or repeated rows; one missing amount is worked out from the other two.
WITH tidy AS (
  SELECT lower(replace(trim(regexp_replace(COLUMNS(*), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' '), 'İ', 'i' || chr(775)))
  FROM cafe_sales),
known AS (
  SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'na', 'n/a', 'null', 'none', 'unknown', 'error') THEN COLUMNS(*) END FROM tidy),
typed AS (
  SELECT transaction_id, item, payment_method, location,
         CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS q,
         TRY_CAST(price_per_unit AS DOUBLE) AS p, TRY_CAST(total_spent AS DOUBLE) AS t,
         CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date
  FROM known)
SELECT DISTINCT transaction_id, item,
       coalesce(q, CASE WHEN p <> 0 AND t / p = floor(t / p) THEN CAST(t / p AS INTEGER) END) AS quantity,
       coalesce(p, CASE WHEN q <> 0 THEN t / q END) AS price_per_unit,
       coalesce(t, q * p) AS total_spent, payment_method, location, transaction_date
FROM typed
