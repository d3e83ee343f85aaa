-- Orders whose header cost is missing or differs from the sum of their line costs.
WITH li AS (SELECT purchase_pk, unnest(line_items) AS li FROM purchase_orders),
t AS (SELECT purchase_pk, sum(li.cost) AS s, count(*) FILTER (WHERE li.cost IS NULL) AS null_lines
      FROM li GROUP BY purchase_pk),
o AS (SELECT p.purchase_pk, p.order_no, p.cost, CAST(coalesce(t.s, 0) AS DECIMAL(28,2)) AS line_total,
             coalesce(t.null_lines, 0) AS null_lines
      FROM purchase_orders p LEFT JOIN t USING (purchase_pk))
SELECT purchase_pk, order_no, cost, line_total, CAST(cost - line_total AS DECIMAL(29,2)) AS difference
FROM o WHERE cost IS NULL OR null_lines > 0 OR cost <> line_total
