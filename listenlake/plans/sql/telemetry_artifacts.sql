-- Artifacts named supportbot-telemetry, ignoring case.
SELECT repo, run_id, artifact_id, name, archive_download_url FROM run_artifacts
WHERE lower(name) = 'supportbot-telemetry'
