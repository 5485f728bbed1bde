-- Non-NULL and NULL counts of every raw fight column.
SELECT 'promotion' AS column_name, count(promotion)::BIGINT AS non_null, (count(*) - count(promotion))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'source_url' AS column_name, count(source_url)::BIGINT AS non_null, (count(*) - count(source_url))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'link' AS column_name, count(link)::BIGINT AS non_null, (count(*) - count(link))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'event_name' AS column_name, count(event_name)::BIGINT AS non_null, (count(*) - count(event_name))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'table_idx' AS column_name, count(table_idx)::BIGINT AS non_null, (count(*) - count(table_idx))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'row_idx' AS column_name, count(row_idx)::BIGINT AS non_null, (count(*) - count(row_idx))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'weight_class' AS column_name, count(weight_class)::BIGINT AS non_null, (count(*) - count(weight_class))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'weight' AS column_name, count(weight)::BIGINT AS non_null, (count(*) - count(weight))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'winner' AS column_name, count(winner)::BIGINT AS non_null, (count(*) - count(winner))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'loser' AS column_name, count(loser)::BIGINT AS non_null, (count(*) - count(loser))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'method' AS column_name, count(method)::BIGINT AS non_null, (count(*) - count(method))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'round' AS column_name, count(round)::BIGINT AS non_null, (count(*) - count(round))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'time' AS column_name, count(time)::BIGINT AS non_null, (count(*) - count(time))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'notes' AS column_name, count(notes)::BIGINT AS non_null, (count(*) - count(notes))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'fight_card' AS column_name, count(fight_card)::BIGINT AS non_null, (count(*) - count(fight_card))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'event' AS column_name, count(event)::BIGINT AS non_null, (count(*) - count(event))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'unnamed_8' AS column_name, count(unnamed_8)::BIGINT AS non_null, (count(*) - count(unnamed_8))::BIGINT AS nulls FROM fight_rows
UNION ALL
SELECT 'scraped_at' AS column_name, count(scraped_at)::BIGINT AS non_null, (count(*) - count(scraped_at))::BIGINT AS nulls FROM fight_rows
