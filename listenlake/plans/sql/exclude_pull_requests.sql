-- Issue rows that are not pull requests; repeated rows stay repeated.
SELECT repo, number, title, state, updated_at FROM issues WHERE pull_request IS NULL
