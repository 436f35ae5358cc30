WITH links(child_table, parent_table) AS (
    VALUES ('trades', 'app_users'), ('app_events', 'app_users'), ('deposits', 'app_users'),
           ('user_labels', 'app_users'), ('trades', 'instruments')
),
children(child_table, parent_table, own_key, link) AS (
    SELECT 'trades', 'app_users', trade_id, user_id FROM trades
    UNION ALL SELECT 'app_events', 'app_users', event_id, user_id FROM app_events
    UNION ALL SELECT 'deposits', 'app_users', deposit_id, user_id FROM deposits
    UNION ALL SELECT 'user_labels', 'app_users', user_id, user_id FROM user_labels
    UNION ALL SELECT 'trades', 'instruments', trade_id, instrument_id FROM trades
),
parents(parent_table, link) AS (
    SELECT 'app_users', user_id FROM app_users
    UNION ALL SELECT 'instruments', instrument_id FROM instruments
),
matched AS (
    SELECT c.*, p.link AS parent,
           count(*) OVER (PARTITION BY child_table, c.parent_table, own_key) AS copies,
           count(p.link) OVER (PARTITION BY child_table, c.parent_table, p.link) AS family
    FROM children c
    LEFT JOIN parents p ON p.parent_table = c.parent_table AND p.link = c.link
)
SELECT l.child_table, l.parent_table,
       count(copies) AS child_rows,
       count(DISTINCT own_key) FILTER (copies > 1) AS repeated_keys,
       count(copies) FILTER (link IS NULL) AS null_links,
       count(link) FILTER (parent IS NULL) AS orphan_rows,
       (SELECT count(*) FROM parents p WHERE p.parent_table = l.parent_table)
           - count(DISTINCT parent) AS childless_parents,
       coalesce(max(family), 0) AS largest_family
FROM links l
LEFT JOIN matched USING (child_table, parent_table)
GROUP BY l.child_table, l.parent_table
