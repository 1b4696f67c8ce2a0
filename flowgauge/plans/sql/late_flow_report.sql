-- Flows by the minutes between their end and the opening of their log.
-- uses: timed_records
WITH delays AS (
    SELECT *, try_strptime(regexp_extract(filename, '[0-9]{12}'), '%Y%m%d%H%M') AS opened,
        greatest(date_diff('minute', end_minute, opened), 0) AS minutes_late
    FROM timed_records
)
SELECT minutes_late, count(*) AS flow_count, coalesce(sum(bytes), 0)::BIGINT AS bytes,
    count(DISTINCT filename) AS file_count,
    sum(count(*)) OVER (ORDER BY minutes_late) / sum(count(*)) OVER () AS arrived_share
FROM delays WHERE opened IS NOT NULL GROUP BY minutes_late
