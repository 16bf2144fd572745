WITH worst AS (
    SELECT loan_id, mob, max(coalesce(dpd, 0)) AS dpd FROM silver_ledger
    WHERE loan_start_date < DATE '2024-01-01' GROUP BY ALL),
outcomes AS (
    SELECT e.mob, e.dpd, f.dpd >= 30 AS ends_bad FROM worst e JOIN worst f USING (loan_id) WHERE f.mob = 10),
grid AS (SELECT *, unnest([3, 6, 9]) AS mob FROM (SELECT unnest([30, 60, 90]) AS dpd_threshold))
SELECT dpd_threshold, mob, dpd_threshold || 'dpd_' || mob || 'mob' AS label_def, count(dpd) AS loan_count,
       count(*) FILTER (dpd >= dpd_threshold) AS flagged_loans,
       count(*) FILTER (ends_bad) AS final_bad_loans,
       count(*) FILTER (dpd >= dpd_threshold AND ends_bad) AS caught_loans,
       caught_loans / nullif(flagged_loans, 0) AS hit_rate,
       caught_loans / nullif(final_bad_loans, 0) AS capture_rate
FROM grid LEFT JOIN outcomes USING (mob)
GROUP BY dpd_threshold, mob
