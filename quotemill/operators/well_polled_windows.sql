-- The 10-minute windows on arrival time that hold ten files with text or more.
SELECT date_trunc('minute', landed_at) - to_minutes(back) AS window_start
FROM poll_files, range(10) AS steps(back)
WHERE file_text <> ''
GROUP BY 1
HAVING count(*) >= 10
