-- One manifest row per catalogue resource.
WITH r AS (SELECT id, name, title, organization, unnest(resources) AS res FROM catalog_packages)
SELECT id AS package_id, name AS package_name, title AS package_title, organization.title AS organisation, res.id AS resource_id,
    res.name AS resource_name, res.format AS format, res.url AS url, COALESCE(res.size, 0) AS size, res.last_modified AS last_modified,
    COALESCE(upper(res.format) IN ('CSV', 'XLSX', 'XLS'), false) AS loadable
FROM r
