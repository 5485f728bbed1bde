-- uses: combat_catalogue
-- Each dated bout with what both fighters had done before that day, counted pair by pair.
WITH bouts AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT organization, event, date, method,
      nullif(regexp_replace(replace(winner, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS w,
      nullif(regexp_replace(replace(loser, chr(160), ' '), '^\s+|\s+$', '', 'g'), '') AS l,
      NOT coalesce(starts_with(method, 'Draw') OR starts_with(method, 'No Contest'), false) AS decided
    FROM combat_catalogue WHERE date IS NOT NULL
  ) WHERE w <> l
), seen AS (
  SELECT b.id, b.w AS fighter, e.* EXCLUDE (id) FROM bouts b JOIN bouts e ON e.date < b.date AND (e.w = b.w OR e.l = b.w)
), seen_by_loser AS (
  SELECT b.id, b.l AS fighter, e.* EXCLUDE (id) FROM bouts b JOIN bouts e ON e.date < b.date AND (e.w = b.l OR e.l = b.l)
), first_side AS (
  SELECT id, count(*) FILTER (WHERE decided AND w = fighter) AS wins, count(*) FILTER (WHERE decided AND l = fighter) AS losses, max(date) AS latest
  FROM seen GROUP BY id
), second_side AS (
  SELECT id, count(*) FILTER (WHERE decided AND w = fighter) AS wins, count(*) FILTER (WHERE decided AND l = fighter) AS losses, max(date) AS latest
  FROM seen_by_loser GROUP BY id
), met AS (
  SELECT b.id, count(*) AS n FROM bouts b JOIN bouts e ON e.date < b.date AND least(e.w, e.l) = least(b.w, b.l) AND greatest(e.w, e.l) = greatest(b.w, b.l) GROUP BY b.id
)
SELECT b.organization, b.event, b.date, b.method, b.w AS winner, b.l AS loser,
  coalesce(f.wins, 0) AS winner_wins, coalesce(f.losses, 0) AS winner_losses,
  coalesce(s.wins, 0) AS loser_wins, coalesce(s.losses, 0) AS loser_losses,
  (b.date - f.latest)::INT AS winner_days_off, (b.date - s.latest)::INT AS loser_days_off,
  coalesce(m.n, 0) AS earlier_meetings
FROM bouts b LEFT JOIN first_side f USING (id) LEFT JOIN second_side s USING (id) LEFT JOIN met m USING (id)
