-- What-if uplift of moving single payments to 4-6 installments.
-- needs: mart_installment_impact
SELECT round(s, 2)::DOUBLE AS current_single_aov, round(t, 2)::DOUBLE AS target_installment_aov,
       round(t - s, 2)::DOUBLE AS aov_lift_per_customer,
       round(c * 0.10 * (t - s), 2)::DOUBLE AS uplift_10pct_conversion,
       round(c * 0.25 * (t - s), 2)::DOUBLE AS uplift_25pct_conversion
FROM (SELECT CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)) AS s, total_transactions AS c
      FROM mart_installment_impact WHERE installment_bucket = '1')
CROSS JOIN (SELECT CAST(CAST(avg_payment_value AS VARCHAR) AS DECIMAL(38,18)) AS t
            FROM mart_installment_impact WHERE installment_bucket = '4-6')
