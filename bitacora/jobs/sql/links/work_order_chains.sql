WITH RECURSIVE parents AS (
    SELECT o.site, o.ot, p.ot AS parent_ot
    FROM work_order_upsert o
    LEFT JOIN work_order_upsert p
        ON p.site = o.site AND p.ot = regexp_extract(upper(o.problema), 'OT ([0-9]+)', 1) AND p.opened < o.opened
), chains AS (
    SELECT *, ot AS root_ot, 0 AS chain_depth FROM parents WHERE parent_ot IS NULL
    UNION ALL
    SELECT p.*, root_ot, chain_depth + 1 FROM parents p JOIN chains c ON c.site = p.site AND c.ot = p.parent_ot
)
SELECT *, count(*) OVER (PARTITION BY site, root_ot) AS chain_size FROM chains
