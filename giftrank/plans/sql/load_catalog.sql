SELECT item, arg_max_null(category, line_no) AS category FROM catalog GROUP BY item
