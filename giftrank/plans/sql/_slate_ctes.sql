audience AS (
    SELECT DISTINCT account_id FROM {audience_table} WHERE account_id IS NOT NULL
),
scores AS (
    SELECT a.account_id, i.item, list_dot_product(f.factors, i.factors) + f.bias + i.bias AS score
    FROM audience a JOIN account_factors f USING (account_id) CROSS JOIN item_factors i
),
unseen AS (
    SELECT s.* FROM scores s ANTI JOIN weights w ON s.account_id = w.account_id AND s.item = w.item
),
candidates AS (
    SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY score DESC, item) AS INTEGER) AS rank, item, score
    FROM unseen QUALIFY rank <= 50
),
categorized AS (
    SELECT c.account_id, c.rank, c.item, c.score, CASE WHEN d.item IS NOT NULL THEN d.category ELSE c.item END AS category
    FROM candidates c LEFT JOIN catalog_dim d ON c.item = d.item
),
allowed AS (
    SELECT * FROM categorized WHERE NOT contains(category, '培養')
),
top_slate AS (
    SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY rank) AS INTEGER) AS slot, item, category, score
    FROM allowed QUALIFY slot <= 3
),
pool AS (
    SELECT DISTINCT category FROM catalog_dim WHERE category IS NOT NULL AND NOT contains(category, '培養')
),
slate_sizes AS (
    SELECT account_id, count(*) AS n FROM top_slate GROUP BY account_id
),
fillers AS (
    SELECT s.account_id,
           CAST(s.n + row_number() OVER (
               PARTITION BY s.account_id
               ORDER BY CAST('0x' || substr(md5('0|' || CAST(s.account_id AS VARCHAR) || '|' || p.category), 1, 8) AS BIGINT), p.category
           ) AS INTEGER) AS slot,
           '隨機補商品' AS item, p.category, CAST(0.0 AS DOUBLE) AS score
    FROM slate_sizes s CROSS JOIN pool p WHERE s.n < 3 QUALIFY slot <= 3
),
slate AS (
    SELECT * FROM top_slate UNION ALL SELECT * FROM fillers
),
means AS (
    SELECT account_id, sum(greatest(score, 0.0)) / 3.0 AS mean FROM slate GROUP BY account_id
),
edges AS (
    SELECT quantile_cont(mean, 1.0 / 3.0) AS e1, quantile_cont(mean, 2.0 / 3.0) AS e2 FROM means
),
tiers AS (
    SELECT m.account_id, m.mean,
           CASE WHEN m.mean <= e.e1 THEN 'low' WHEN m.mean <= e.e2 THEN 'medium' ELSE 'high' END AS tier
    FROM means m, edges e
),
occurrences AS (
    SELECT account_id, slot, category,
           row_number() OVER (PARTITION BY account_id, category ORDER BY slot) AS occ,
           count(*) OVER (PARTITION BY account_id, category) AS total,
           min(slot) OVER (PARTITION BY account_id, category) AS first_slot
    FROM slate
),
label_rows AS (
    SELECT account_id, category || CAST(occ AS VARCHAR) AS label,
           occ = total AS is_final, CASE WHEN occ = total THEN first_slot ELSE occ END AS k2, first_slot
    FROM occurrences
),
labels AS (
    SELECT account_id, list(label ORDER BY is_final, k2, first_slot) AS labels FROM label_rows GROUP BY account_id
),
gift_dim AS (
    SELECT label, arg_min_null(gift_id, line_no) AS gift_id FROM gifts GROUP BY label
),
gift_lists AS (
    SELECT r.account_id, list(g.gift_id ORDER BY r.is_final, r.k2, r.first_slot) AS gift_ids
    FROM label_rows r LEFT JOIN gift_dim g USING (label) GROUP BY r.account_id
),
offers AS (
    SELECT CAST(t.account_id AS VARCHAR) AS account_id, g.gift_ids,
           CAST(round_even(CAST(CAST(t.mean AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_score,
           t.tier, 'A' AS "group"
    FROM tiers t JOIN gift_lists g USING (account_id)
)
