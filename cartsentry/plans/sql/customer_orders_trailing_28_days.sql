SELECT x.o_orderkey, x.o_custkey, x.o_orderdate,
  count(y.o_orderkey) AS num_orders_28_days,
  avg(y.o_totalprice) AS avg_totalprice_28_days
FROM orders x
LEFT JOIN orders y ON x.o_custkey = y.o_custkey
  AND y.o_orderdate BETWEEN x.o_orderdate - INTERVAL 28 DAY AND x.o_orderdate - INTERVAL 1 MINUTE
GROUP BY x.o_orderkey, x.o_custkey, x.o_orderdate
