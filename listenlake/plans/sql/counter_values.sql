-- Telemetry counters as whole numbers, halves to even, bad or missing as zero.
SELECT run_id, file_path,
  CAST(coalesce(CASE WHEN regexp_matches(tokenUsage.totalTokens, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(tokenUsage.totalTokens, E' \t\n\r') AS DOUBLE), 0) END, 0) AS BIGINT) AS tokens,
  CAST(coalesce(CASE WHEN regexp_matches(commentCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(commentCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS BIGINT) AS comments,
  CAST(coalesce(CASE WHEN regexp_matches(loopCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(loopCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS BIGINT) AS loops
FROM telemetry_records
