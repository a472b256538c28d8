-- Report text per repository from its weekly summary.
WITH repos AS (SELECT repo FROM issues UNION SELECT repo FROM workflow_runs),
tracked(label, w, k) AS (VALUES ('bot:helpful', 2, 1), ('bot:needs-work', -2, 2), ('bot:wrong-category', -2, 3),
                                ('bot:off-topic-correct', 1, 4), ('bot:off-topic-wrong', -1, 5), ('bot:resolved', 2, 6),
                                ('bot:escalated', 0, 7)),
win AS (SELECT * FROM issues WHERE pull_request IS NULL AND updated_at >= TIMESTAMP '2025-12-21 00:00:00'),
hits AS (SELECT repo, lower(l.name) AS label FROM (SELECT repo, unnest(labels) AS l FROM win)),
counts AS (
  SELECT r.repo, t.label, t.w, t.k, count(h.label) AS n
  FROM repos r CROSS JOIN tracked t LEFT JOIN hits h ON h.repo = r.repo AND h.label = t.label
  GROUP BY r.repo, t.label, t.w, t.k
),
lab AS (
  SELECT repo, sum(n * w) AS score, string_agg(label || ': ' || n, chr(10) ORDER BY k) AS lines FROM counts GROUP BY repo
),
ic AS (SELECT r.repo, count(i.repo) AS issue_count FROM repos r LEFT JOIN win i ON i.repo = r.repo GROUP BY r.repo),
runs AS (
  SELECT DISTINCT w.repo, w.run_id FROM workflow_runs w
  WHERE w.workflow = 'supportbot.yml' AND w.created_at >= TIMESTAMP '2025-12-21 00:00:00'
    AND EXISTS (SELECT 1 FROM run_artifacts a WHERE a.repo = w.repo AND a.run_id = w.run_id
                AND lower(a.name) = 'supportbot-telemetry')
),
vals AS (
  SELECT t.repo,
    coalesce(CASE WHEN regexp_matches(tokenUsage.totalTokens, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(tokenUsage.totalTokens, E' \t\n\r') AS DOUBLE), 0) END, 0) AS tokens,
    coalesce(CASE WHEN regexp_matches(commentCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(commentCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS comments,
    coalesce(CASE WHEN regexp_matches(loopCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(loopCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS loops
  FROM telemetry_records t JOIN runs r ON t.repo = r.repo AND t.run_id = r.run_id
),
tot AS (
  SELECT r.repo, count(v.repo) AS recs, CAST(coalesce(sum(v.tokens), 0) AS HUGEINT) AS t,
         CAST(coalesce(sum(v.comments), 0) AS HUGEINT) AS c, CAST(coalesce(sum(v.loops), 0) AS HUGEINT) AS l
  FROM repos r LEFT JOIN vals v ON v.repo = r.repo GROUP BY r.repo
),
ratio AS (
  SELECT repo, recs, t,
    CASE WHEN c > 0 THEN (t * 100) // c + CASE WHEN 2 * ((t * 100) % c) > c OR (2 * ((t * 100) % c) = c AND ((t * 100) // c) % 2 = 1) THEN 1 ELSE 0 END ELSE 0 END AS pc,
    CASE WHEN l > 0 THEN (t * 100) // l + CASE WHEN 2 * ((t * 100) % l) > l OR (2 * ((t * 100) % l) = l AND ((t * 100) // l) % 2 = 1) THEN 1 ELSE 0 END ELSE 0 END AS pl
  FROM tot
)
SELECT r.repo,
  '# Support bot report for ' || r.repo || chr(10) ||
  'Window: last 7 days up to 2025-12-28T00:00:00Z' || chr(10) ||
  'Issues: ' || ic.issue_count || chr(10) ||
  'Score: ' || lab.score || chr(10) ||
  lab.lines || chr(10) ||
  'Telemetry records: ' || r.recs || chr(10) ||
  'Tokens: ' || r.t || chr(10) ||
  'Tokens per comment: ' || (r.pc // 100) || '.' || lpad(CAST(r.pc % 100 AS VARCHAR), 2, '0') || chr(10) ||
  'Tokens per loop: ' || (r.pl // 100) || '.' || lpad(CAST(r.pl % 100 AS VARCHAR), 2, '0') || chr(10) ||
  'Summary: perf/bot_performance_summary.json' AS body
FROM ratio r JOIN ic ON ic.repo = r.repo JOIN lab ON lab.repo = r.repo
