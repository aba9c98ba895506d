-- Revenue by region, nation and month with subtotals; lines that can't be assigned are left out.
SELECT r_name AS region, n_name AS nation, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
       count(DISTINCT l_orderkey) AS orders, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
WHERE o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY ROLLUP (r_name, n_name, CAST(date_trunc('month', o_orderdate) AS DATE))
HAVING count(*) > 0
