-- Per earlier loan, the number of distinct non-null instalment-calendar versions (exact; the
-- estimate must equal it for counts this small).
SELECT SK_ID_PREV, CAST(count(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS approx_versions
FROM installments_payments
WHERE SK_ID_PREV IS NOT NULL
GROUP BY SK_ID_PREV
