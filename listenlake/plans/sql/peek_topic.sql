-- First five records of each topic by offset, ties by partition.
SELECT topic, CAST(rank AS INTEGER) AS rank, partition, "offset", key, value FROM (
  SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY "offset", partition) AS rank, partition, "offset",
         decode(key) AS key, decode(value) AS value
  FROM topic_records)
WHERE rank <= 5
