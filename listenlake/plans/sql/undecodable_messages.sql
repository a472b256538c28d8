-- Records whose value is missing, not UTF-8 JSON, or JSON that is not an object.
WITH r AS (
  SELECT topic, partition, "offset", key, value, try(decode(value)) AS txt FROM topic_records
)
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN txt IS NULL OR NOT json_valid(txt) THEN 'not_json'
            ELSE 'not_object' END AS problem,
       try(decode(key)) AS key, txt AS raw
FROM r
WHERE value IS NULL OR txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT'
