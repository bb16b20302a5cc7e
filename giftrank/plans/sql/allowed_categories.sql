SELECT DISTINCT category FROM (SELECT item, arg_max_null(category, line_no) AS category FROM catalog GROUP BY item)
WHERE category IS NOT NULL AND NOT contains(category, '培養')
