"""Reference SQL for the exact analytic jobs (views named after the input tables)."""

from __future__ import annotations

from spendcat.plans.reference_sql import VALID_TRANSACTIONS_SQL

# Families: every node reaches the least id of its component through the links.
CONTRACT_FAMILY_COMPONENTS_SQL = f"""
WITH RECURSIVE t AS ({VALID_TRANSACTIONS_SQL}),
nodes AS (SELECT award_id_piid AS id FROM t WHERE award_id_piid IS NOT NULL
          UNION SELECT parent_award_id_piid FROM t WHERE length(parent_award_id_piid) >= 3),
links AS (SELECT award_id_piid AS a, parent_award_id_piid AS b FROM t
          WHERE award_id_piid IS NOT NULL AND length(parent_award_id_piid) >= 3),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
reach(id, comp) AS (SELECT id, id FROM nodes UNION SELECT e.dst, r.comp FROM reach r JOIN edges e ON r.id = e.src),
fam AS (SELECT id, min(comp) AS family_id FROM reach GROUP BY id)
SELECT id AS piid, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM fam
"""

# Every archive row with amount and action date typed, other text unchanged.
TYPED_ARCHIVE_SQL = """
SELECT contract_transaction_unique_key, award_or_idv_flag, parent_award_id_piid, award_id_piid, idv_type,
       modification_number, product_or_service_code, naics_code, award_description,
       TRY_CAST(federal_action_obligation AS DOUBLE) AS federal_action_obligation, recipient_name,
       CAST(TRY_STRPTIME(action_date, '%Y-%m-%d') AS DATE) AS action_date, funding_agency_name,
       awarding_agency_name, last_modified_date, archive_part
FROM spend_archive
"""

# Vendor clusters: raw names linked by equal normal form or a shared award id; the cluster id is
# the least normal form among its names.
VENDOR_NAME_RESOLUTION_SQL = r"""
WITH RECURSIVE named AS (
  SELECT DISTINCT recipient_name AS name, award_id_piid AS award,
         regexp_replace(regexp_replace(upper(recipient_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS norm
  FROM spend_archive WHERE recipient_name IS NOT NULL),
links AS (
  SELECT a.name AS src, b.name AS dst FROM named a JOIN named b ON a.norm = b.norm
  UNION SELECT a.name, b.name FROM named a JOIN named b ON a.award = b.award),
reach(name, other) AS (
  SELECT DISTINCT name, name FROM named
  UNION SELECT l.dst, r.other FROM reach r JOIN links l ON r.name = l.src),
clusters AS (SELECT name, min(other) AS cluster_key FROM reach GROUP BY name),
norms AS (SELECT DISTINCT name, norm FROM named)
SELECT c.name AS recipient_name,
       min(n.norm) OVER (PARTITION BY c.cluster_key) AS cluster_id,
       count(*) OVER (PARTITION BY c.cluster_key) AS cluster_size
FROM clusters c JOIN norms n ON c.name = n.name
"""
