-- Raw event rows whose location does not split into three comma parts.
SELECT promotion, len(string_split(location, ','))::INT AS parts, count(*)::BIGINT AS rows
FROM event_rows WHERE location IS NOT NULL AND len(string_split(location, ',')) <> 3
GROUP BY 1, 2
