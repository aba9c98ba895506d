SELECT agent, count(*) AS requests, count(DISTINCT client) AS clients FROM requests GROUP BY 1
