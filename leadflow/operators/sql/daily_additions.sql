-- Additions per UTC date of the last fourteen days by campaign segment, every date present.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-01-18', TIMESTAMP '2024-02-01', INTERVAL 1 DAY) t(d)
), rows AS (
  SELECT CAST(s.added_at AS DATE) AS day, c.segment
  FROM lead_state s LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id
)
SELECT days.day,
       count(*) FILTER (WHERE r.segment = 'SMB') AS smb,
       count(*) FILTER (WHERE r.segment = 'Midsize') AS midsize,
       count(r.day) FILTER (WHERE r.segment IS NULL OR r.segment NOT IN ('SMB', 'Midsize')) AS other
FROM days LEFT JOIN rows r ON r.day = days.day GROUP BY days.day
