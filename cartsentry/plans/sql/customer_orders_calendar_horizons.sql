SELECT x.o_orderkey,
  count(CASE WHEN y.o_orderdate >= x.o_orderdate - INTERVAL 12 MONTH THEN y.o_orderkey END) AS num_orders_1_year,
  sum(CASE WHEN y.o_orderdate >= x.o_orderdate - INTERVAL 12 MONTH THEN y.o_totalprice END) AS value_1_year,
  count(y.o_orderkey) AS num_orders_18_months,
  sum(y.o_totalprice) AS value_18_months
FROM orders x
LEFT JOIN orders y ON x.o_custkey = y.o_custkey
  AND y.o_orderdate BETWEEN x.o_orderdate - INTERVAL 18 MONTH AND x.o_orderdate - INTERVAL 1 MINUTE
GROUP BY x.o_orderkey
