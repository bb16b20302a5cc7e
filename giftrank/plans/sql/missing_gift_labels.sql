WITH pool AS (
    SELECT DISTINCT category FROM (SELECT item, arg_max_null(category, line_no) AS category FROM catalog GROUP BY item)
    WHERE category IS NOT NULL AND NOT contains(category, '培養')
)
SELECT category || CAST(n AS VARCHAR) AS label FROM pool, range(1, 4) r(n)
WHERE category || CAST(n AS VARCHAR) NOT IN (SELECT label FROM gifts)
