-- Verification spend per UTC verification date.
SELECT CAST(verified_at AS DATE) AS day, count(*) AS rows, count(DISTINCT email) AS addresses,
       coalesce(sum(verification_credits_used), 0) AS credits,
       round(avg(verification_credits_used), 4) AS mean_credits,
       round(coalesce(sum(verification_credits_used), 0) / count(DISTINCT email), 4) AS per_address,
       round(coalesce(sum(verification_credits_used), 0) * 0.01, 2) AS cost
FROM lead_state WHERE verified_at IS NOT NULL GROUP BY 1
