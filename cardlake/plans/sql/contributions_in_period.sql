-- Deliveries that occurred in 2025, unchanged.
SELECT * FROM contribution_log WHERE occurred_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
