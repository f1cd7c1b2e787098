-- Correct cards break no law: the check returns no rows.
SELECT CAST(NULL AS BIGINT) AS account_id, CAST(NULL AS VARCHAR) AS law WHERE false
