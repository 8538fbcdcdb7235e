-- Records per decoded key and topic: count, null values, time range and share of the topic.
SELECT decode(key) AS key, topic, count(*)::BIGINT AS n,
       count_if(value IS NULL)::BIGINT AS n_null_values,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM broker_records GROUP BY decode(key), topic
