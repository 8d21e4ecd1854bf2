-- Per source_system: classes of the landing records' data['value'] text, first match: missing,
-- empty, 'n/a', thousands separators, other unreadable text; readable values with an exponent
-- or below zero; and the unreadable share.
WITH v AS (
  SELECT source_system, data['value'] AS raw, trim(data['value']) AS t FROM landing_records
), c AS (
  SELECT source_system, t,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(t AS DECIMAL(38, 9)) END AS num,
         CASE WHEN raw IS NULL THEN 'missing'
              WHEN t = '' THEN 'empty'
              WHEN lower(t) = 'n/a' THEN 'not_applicable'
              WHEN regexp_full_match(t, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?') THEN 'thousands_separator'
              WHEN NOT regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR TRY_CAST(t AS DECIMAL(38, 9)) IS NULL THEN 'other_text'
         END AS cls
  FROM v
)
SELECT source_system, count(*) AS records,
       count(*) FILTER (WHERE cls IS NULL) AS readable,
       count(*) FILTER (WHERE num IS NOT NULL AND lower(t) LIKE '%e%') AS exponent_form,
       count(*) FILTER (WHERE num < 0) AS negative,
       count(*) FILTER (WHERE cls = 'missing') AS missing,
       count(*) FILTER (WHERE cls = 'empty') AS empty,
       count(*) FILTER (WHERE cls = 'not_applicable') AS not_applicable,
       count(*) FILTER (WHERE cls = 'thousands_separator') AS thousands_separator,
       count(*) FILTER (WHERE cls = 'other_text') AS other_text,
       (count(*) - count(*) FILTER (WHERE cls IS NULL))::DOUBLE / count(*) AS unreadable_share
FROM c
GROUP BY source_system
