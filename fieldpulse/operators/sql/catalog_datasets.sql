-- One summary row per catalogue package.
SELECT id, name, title, organization.title AS organisation, metadata_modified,
    CAST(COALESCE(len(resources), 0) AS INTEGER) AS num_resources FROM catalog_packages
