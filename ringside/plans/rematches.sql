-- uses: combat_catalogue
-- Fighter pairs who met at least twice.
WITH m AS (
  SELECT nullif(regexp_replace(replace(winner, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS w, nullif(regexp_replace(replace(loser, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS l, date FROM combat_catalogue
)
SELECT least(w, l) AS fighter_a, greatest(w, l) AS fighter_b, count(*)::BIGINT AS meetings,
    min(date) AS first_date, max(date) AS last_date
FROM m WHERE w IS NOT NULL AND l IS NOT NULL AND w <> l
GROUP BY 1, 2 HAVING count(*) >= 2
