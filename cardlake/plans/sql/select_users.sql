-- Accounts whose login exactly equals a login listed for the largest cohort.
SELECT account_id, login FROM accounts
WHERE login IN (SELECT login FROM cohort_members WHERE cohort = (SELECT cohort FROM cohort_members GROUP BY cohort ORDER BY count(*) DESC, cohort LIMIT 1) AND login IS NOT NULL)
