SELECT * FROM feed_rows
WHERE created_date > (SELECT mark FROM saved) AND created_date <= TIMESTAMP '2025-04-15'
