SELECT label, arg_min_null(gift_id, line_no) AS gift_id FROM gifts GROUP BY label
