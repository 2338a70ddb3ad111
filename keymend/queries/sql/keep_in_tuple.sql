-- The order lines of a part and supplier that had a return.
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_returnflag
FROM lineitem SEMI JOIN (FROM lineitem WHERE l_returnflag = 'R') USING (l_partkey, l_suppkey)
