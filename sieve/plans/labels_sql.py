"""Reference SQL (DuckDB dialect) for the label-store jobs, over tables
registered as views under their names. Used by the tests."""

# Stored cells: empty family reads as 'default', null values ignored, the
# highest write_seq (then the greatest value) wins per coordinate+version.
STORED = """
writes AS (
  SELECT row_key, CASE WHEN family = '' THEN 'default' ELSE family END AS family,
         qualifier, version, value, write_seq
  FROM label_cells WHERE value IS NOT NULL
), stored AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version
                                 ORDER BY write_seq DESC, value DESC) AS rn FROM writes)
  WHERE rn = 1
), newest AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
    FROM stored)
  WHERE rn = 1
), resolved AS (
  SELECT row_key, version, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, version, qualifier ORDER BY family DESC) AS rn
    FROM stored)
  WHERE rn = 1
), entities AS (
  SELECT row_key, version, map_from_entries(list({'k': qualifier, 'v': value})) AS row_data
  FROM resolved GROUP BY row_key, version
)"""

NEW_ENTITY_CELLS = """
new_cells AS (
  SELECT row_key, 'default' AS family, qualifier, version, max(value) AS value FROM (
    SELECT row_key, version, unnest(map_keys(entity)) AS qualifier, unnest(map_values(entity)) AS value
    FROM label_entities WHERE entity IS NOT NULL)
  WHERE value IS NOT NULL GROUP BY row_key, qualifier, version
)"""

PROFILE_CELLS = """
profile_cells AS (
  SELECT row_key, 'default' AS family, qualifier, version, value FROM (
    SELECT phone_id AS row_key, epoch_ms(updated_at) AS version, tag, city, carrier,
           CAST(score AS VARCHAR) AS score FROM phone_profiles)
  UNPIVOT (value FOR qualifier IN (tag, city, carrier, score))
)"""

SCAN_CELLS_SQL = f"WITH {STORED} SELECT * FROM newest"

GET_ROW_HISTORY_SQL = f"""WITH {STORED.replace("FROM label_cells WHERE", "FROM label_cells WHERE row_key = '8609999999999' AND family IN ('default', '') AND")}
SELECT * FROM entities"""

GET_LATEST_COLUMN_SQL = f"""WITH {STORED}
SELECT n.row_key AS phone_id, n.version, n.value FROM newest n
WHERE n.family = 'default' AND n.qualifier = 'city'
  AND n.row_key IN (SELECT phone_id FROM phone_profiles)"""

SELECT_CELL_COLUMNS_SQL = f"""WITH {STORED}
SELECT * FROM newest
WHERE (family = 'default' AND qualifier = 'tag') OR (family = 'stats' AND qualifier = 'score')"""

SCAN_ROW_RANGE_SQL = f"""WITH {STORED}
SELECT * FROM newest WHERE row_key >= '8600000' AND row_key < '8600001'"""

SCAN_AT_VERSION_SQL = f"WITH {STORED} SELECT * FROM stored WHERE version = 1768953600000"

SCAN_VERSION_RANGE_SQL = f"""WITH {STORED}
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
  FROM stored WHERE version >= 0 AND version < 1775001600000)
WHERE rn = 1"""

CELLS_TO_ENTITIES_SQL = f"WITH {STORED} SELECT * FROM entities"

KEYS_EXIST_SQL = f"""WITH {STORED}
SELECT phone_id, phone_id IN (SELECT row_key FROM stored) AS has_cells FROM phone_profiles"""

MULTI_GET_SQL = f"""WITH {STORED.replace("FROM label_cells WHERE", "FROM label_cells WHERE family IN ('default', '') AND row_key IN (SELECT phone_id FROM phone_profiles) AND")}
SELECT * FROM entities"""

SEARCH_ENTITIES_SQL = f"WITH {STORED} SELECT * FROM entities WHERE row_data['tag'] = 'VIP'"

PAGE_BY_KEY_SQL = f"""WITH {STORED},
keys AS (
  SELECT row_key, row_number() OVER (ORDER BY row_key) AS rn
  FROM (SELECT DISTINCT row_key FROM stored WHERE row_key >= '8600')
), page AS (
  SELECT row_key, (SELECT row_key FROM keys WHERE rn = 1001) AS next_start_row
  FROM keys WHERE rn <= 1000
)
SELECT e.row_key, e.version, e.row_data, p.next_start_row FROM entities e JOIN page p USING (row_key)"""

PAGE_SEARCH_HITS_SQL = f"""WITH {STORED}
SELECT * FROM entities WHERE map_contains(row_data, 'city')
ORDER BY row_key, version LIMIT 100 OFFSET 100"""

TERM_COUNTS_SQL = f"""WITH {STORED}
SELECT row_data['tag'] AS term, count(*) AS entities FROM entities
WHERE map_contains(row_data, 'tag') GROUP BY 1"""

LATEST_LABELS_SQL = f"""WITH {STORED}
SELECT row_key, map_from_entries(list({{'k': qualifier, 'v': value}})) AS labels, max(version) AS last_version
FROM newest WHERE family = 'default' GROUP BY row_key"""

PAIRS_TO_CELLS_SQL = """SELECT phone_id AS row_key, 'default' AS family, 'carrier' AS qualifier,
       epoch_ms(updated_at) AS version, carrier AS value
FROM phone_profiles WHERE carrier IS NOT NULL"""

ENTITIES_TO_CELLS_SQL = f"WITH {NEW_ENTITY_CELLS} SELECT * FROM new_cells"

DELETE_VERSION_SQL = """SELECT * FROM label_cells c
WHERE NOT (c.family IN ('default', '')
           AND EXISTS (SELECT 1 FROM label_entities e WHERE e.row_key = c.row_key AND e.version = c.version))"""

UPSERT_CELLS_SQL = f"""WITH {STORED}, {NEW_ENTITY_CELLS}
SELECT * FROM new_cells
UNION ALL
SELECT s.* FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM new_cells n WHERE n.row_key = s.row_key AND n.family = s.family
    AND n.qualifier = s.qualifier AND n.version = s.version)"""

TABLE_TO_CELLS_SQL = f"WITH {PROFILE_CELLS} SELECT * FROM profile_cells"

PROFILE_LABEL_SYNC_SQL = f"""WITH {STORED}, {PROFILE_CELLS}
SELECT * FROM profile_cells
UNION ALL
SELECT s.* FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM profile_cells n WHERE n.row_key = s.row_key AND n.family = s.family
    AND n.qualifier = s.qualifier AND n.version = s.version)"""

LABEL_TO_CELLS_SQL = """SELECT phone_id AS row_key, 'default' AS family, 'label' AS qualifier,
       1782864000000 AS version, tag AS value
FROM phone_profiles WHERE tag IS NOT NULL"""

SETS_TO_CELLS_SQL = """SELECT phone_id AS row_key, 'default' AS family, 'labels' AS qualifier,
       1782864000000 AS version,
       array_to_string(list_sort(list_distinct(list_filter(labels, lambda x: x IS NOT NULL))), ',') AS value
FROM phone_profiles WHERE labels IS NOT NULL"""

REWRITE_FAMILY_SQL = f"""WITH {STORED}
SELECT row_key, 'archive' AS family, qualifier, 1782864000000 AS version, value
FROM newest WHERE family = 'stats'"""

EXPIRE_CELLS_SQL = "SELECT * FROM label_cells WHERE version + 5184000000 >= 1782864000000"

RETAIN_VERSIONS_SQL = f"""WITH {STORED}
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
  FROM stored)
WHERE rn <= 100"""

COMPACT_LABEL_STORE_SQL = f"""WITH {STORED}
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
  FROM stored WHERE version + 5184000000 >= 1782864000000)
WHERE rn <= 100"""

LABEL_CHANGES_SQL = f"""WITH {STORED}, old AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS old_value
  FROM stored WHERE version < 1775001600000 GROUP BY ALL
), new AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS new_value, max(version) AS version
  FROM stored WHERE version < 1782864000000 GROUP BY ALL
)
SELECT row_key, family, qualifier, old_value, new_value, version
FROM new LEFT JOIN old USING (row_key, family, qualifier)
WHERE old_value IS DISTINCT FROM new_value"""

ENTITY_SEARCH_INDEX_SQL = f"""WITH {STORED}, {NEW_ENTITY_CELLS}, merged AS (
  SELECT * FROM new_cells
  UNION ALL SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM new_cells n
    WHERE n.row_key = s.row_key AND n.family = s.family AND n.qualifier = s.qualifier AND n.version = s.version)
)
SELECT qualifier AS attribute, arg_max(value, family) AS value, row_key, version FROM merged
GROUP BY qualifier, row_key, version"""
