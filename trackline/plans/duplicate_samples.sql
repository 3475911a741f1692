-- Telemetry rows stored more than once, with the number of copies.
SELECT *, count(*) AS copies
FROM race
GROUP BY ALL
HAVING count(*) > 1
