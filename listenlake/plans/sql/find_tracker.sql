-- Highest open issue per repository titled and labelled as the performance tracker.
SELECT repo, max(number) AS issue_number FROM issues
WHERE lower(state) = 'open' AND lower(title) = 'bot performance summary'
  AND len(list_filter(labels, lambda x: lower(x.name) = 'bot:performance')) > 0
GROUP BY repo
