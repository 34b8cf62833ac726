-- Staged VINs grouped by shared (plate, state), to the transitive closure.
WITH RECURSIVE nodes AS (SELECT DISTINCT vin FROM auction_list_staging WHERE vin IS NOT NULL),
links AS (
  SELECT DISTINCT a.vin AS src, b.vin AS dst
  FROM auction_list_staging a JOIN auction_list_staging b
    ON a.license_plate = b.license_plate AND a.state = b.state
  WHERE a.vin IS NOT NULL AND b.vin IS NOT NULL),
reach(vin, other) AS (
  SELECT vin, vin FROM nodes
  UNION
  SELECT r.vin, l.dst FROM reach r JOIN links l ON l.src = r.other)
SELECT vin, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY vin
