WITH counted (check_number, table_name, check_type, violation_count) AS (
    SELECT 1, 'customer', 'not_empty', (count(*) = 0)::BIGINT FROM customer
    UNION ALL
    SELECT 2, 'orders', 'not_empty', (count(*) = 0)::BIGINT FROM orders
    UNION ALL
    SELECT 3, 'lineitem', 'not_empty', (count(*) = 0)::BIGINT FROM lineitem
    UNION ALL
    SELECT 4, 'orders', 'not_null', count(*)
    FROM orders WHERE o_custkey IS NULL OR o_orderdate IS NULL OR o_totalprice IS NULL
    UNION ALL
    SELECT 5, 'lineitem', 'not_null', count(*)
    FROM lineitem WHERE l_linenumber IS NULL OR l_quantity IS NULL OR l_extendedprice IS NULL
    UNION ALL
    SELECT 6, 'orders', 'unique', count(*)
    FROM (SELECT 1 FROM orders GROUP BY o_orderkey HAVING count(*) > 1)
    UNION ALL
    SELECT 7, 'lineitem', 'unique', count(*)
    FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)
    UNION ALL
    SELECT 8, 'orders', 'foreign_key', count(*)
    FROM (SELECT DISTINCT o_custkey FROM orders ANTI JOIN customer ON o_custkey = c_custkey)
    UNION ALL
    SELECT 9, 'lineitem', 'foreign_key', count(*)
    FROM (SELECT DISTINCT l_orderkey FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey)
    UNION ALL
    SELECT 10, 'customer', 'non_negative', count(*) FROM customer WHERE c_acctbal < 0
    UNION ALL
    SELECT 11, 'lineitem', 'non_negative', count(*)
    FROM lineitem WHERE l_quantity < 0 OR l_extendedprice < 0
)
SELECT *, violation_count = 0 AS passed FROM counted
