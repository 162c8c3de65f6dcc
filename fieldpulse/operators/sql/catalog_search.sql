-- Best matches for 'health facilities' among KEN packages.
WITH q AS (
    SELECT id, name, title, metadata_modified,
        CAST((CASE WHEN contains(lower(COALESCE(title, '')) || ' ' || lower(name), 'facilities') THEN 1 ELSE 0 END)
           + (CASE WHEN contains(lower(COALESCE(title, '')) || ' ' || lower(name), 'health') THEN 1 ELSE 0 END) AS INTEGER) AS score
    FROM catalog_packages WHERE len(list_filter(groups, lambda g: g.name = 'ken')) > 0
), r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY score DESC, metadata_modified DESC NULLS LAST, id) AS INTEGER) AS rank FROM q WHERE score > 0)
SELECT rank, id, name, title, score FROM r WHERE rank <= 10
