-- Current state columns of a state table that already has them all: values unchanged, credits as double.
SELECT email, status, verification_attempts, deletion_attempts,
       CAST(verification_credits_used AS DOUBLE) AS verification_credits_used, last_drain_check
FROM lead_state
