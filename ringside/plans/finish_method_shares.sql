-- uses: combat_catalogue
-- Share of fights by finish family per organization.
WITH f AS (
  SELECT organization, trim(split_part(method, ' (', 1), ' ') AS family FROM combat_catalogue WHERE method IS NOT NULL
), c AS (
  SELECT organization, family, count(*)::BIGINT AS fights FROM f GROUP BY organization, family
)
SELECT organization, family, fights, fights / sum(fights) OVER (PARTITION BY organization) AS share FROM c
