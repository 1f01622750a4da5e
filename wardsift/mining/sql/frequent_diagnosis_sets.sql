WITH RECURSIVE s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
),
items AS (
  SELECT DISTINCT dad_id, left(code, 3) AS item
  FROM (SELECT dad_id, unnest([*COLUMNS('^diag_code_')]) AS code FROM s)
  WHERE length(code) >= 3
),
weighed AS (
  SELECT *, count(*) OVER (PARTITION BY item) / (SELECT count(*) FROM s) AS item_share FROM items
),
subsets(dad_id, categories, chance) AS (
  SELECT dad_id, [item], item_share FROM weighed
  UNION ALL
  SELECT dad_id, list_append(categories, item), chance * item_share
  FROM subsets JOIN weighed USING (dad_id)
  WHERE item > categories[-1] AND len(categories) < 4
)
SELECT categories, count(*) AS stay_count,
  count(*) / (SELECT count(*) FROM s) / any_value(chance) AS lift
FROM subsets
WHERE len(categories) >= 2
GROUP BY categories
HAVING count(*) >= 5 AND 500 * count(*) >= (SELECT count(*) FROM s)
