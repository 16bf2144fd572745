SELECT * EXCLUDE late,
       tenure - installment_num AS remaining_installments,
       loan_amt / nullif(tenure, 0) AS monthly_installment,
       CASE WHEN tenure > 0 THEN 100 * installment_num / tenure ELSE 0 END AS installment_completion_pct,
       CASE WHEN loan_amt > 0 THEN 100 * (loan_amt - balance) / loan_amt ELSE 0 END
           AS payment_completion_pct,
       if(dpd > 0, 1, 0) AS has_missed_payment,
       if(overdue_amt > 0, 1, 0) AS has_overdue_amt,
       CASE WHEN due_amt > 0 THEN paid_amt / due_amt ELSE 1 END AS paid_to_due_ratio,
       CASE WHEN loan_amt > 0 THEN 100 * monthly_installment / loan_amt ELSE 0 END AS debt_burden_pct,
       10 - if(overdue_amt > 0, 3, 0)
          - CASE WHEN dpd > 30 THEN 4 WHEN dpd > 15 THEN 2 WHEN dpd > 0 THEN 1 ELSE 0 END
          - CASE WHEN paid_to_due_ratio < 0.5 THEN 3 WHEN paid_to_due_ratio < 0.8 THEN 1 ELSE 0 END
           AS loan_health_score,
       CASE WHEN loan_health_score >= 8 THEN 'Low' WHEN loan_health_score >= 5 THEN 'Medium'
            ELSE 'High' END AS risk_level
FROM ledger_delinquency
WHERE NOT late AND snapshot_date <= DATE '2024-12-01'
