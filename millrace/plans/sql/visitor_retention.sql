-- Clients of each first week that made requests in it and in later weeks.
WITH seen AS (
    SELECT DISTINCT client, CAST(date_trunc('week', request_time) AS DATE) AS week FROM requests
), placed AS (
    SELECT week, min(week) OVER (PARTITION BY client) AS first_week FROM seen
), counted AS (
    SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS clients FROM placed GROUP BY 1, 2
)
SELECT c.first_week, c.weeks_later, c.clients, c.clients / f.clients AS share
FROM counted c JOIN counted f ON f.first_week = c.first_week AND f.weeks_later = 0
