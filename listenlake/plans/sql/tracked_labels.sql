-- Tracked feedback label elements of in-window issues.
WITH i AS (
  SELECT repo, number, unnest(labels) AS l FROM issues
  WHERE pull_request IS NULL AND updated_at >= TIMESTAMP '2025-12-21 00:00:00'
)
SELECT repo, number, lower(l.name) AS label, l.name AS raw FROM i
WHERE lower(l.name) IN ('bot:helpful', 'bot:needs-work', 'bot:wrong-category', 'bot:off-topic-correct',
                        'bot:off-topic-wrong', 'bot:resolved', 'bot:escalated')
